"""License scan: find license phrases and notices in texts by diagonal voting.

Each run of two words of a document is looked up among the same runs of the
license templates.  A match at word i of the document and word j of a template
votes for the diagonal i - j, the word at which the template would begin.  A
copied notice gives many votes on one diagonal; an inserted or missing word
shifts the rest to a neighbouring one, so close diagonals are merged before the
share of the notice's runs that were matched decides whether the span is the notice.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names that must stand word for word: (phrase, label).
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Opening sentences of common license notices, which may be slightly changed: (text, label).
NOTICES = (
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("unless required by applicable law or agreed to in writing software distributed under the "
     "license is distributed on an as is basis", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", "bsd"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)

# Diagonals at most this many words apart belong to one copy of a notice.
MERGE_WORDS = 3

# Share of a notice's two-word runs that must be found.
MIN_COVERAGE = 0.6


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pair_hash(words: Column, i: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, i + 1))


def _template_pairs(spark, phrases, notices) -> DataFrame:
    """One row per two-word run of each template: pair, template, label, exact, runs, offset."""
    rows = [(n, text, label, n < len(phrases))
            for n, (text, label) in enumerate([*phrases, *notices])]
    words = F.split("text", " ")
    return (spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
            .select("template", "label", "exact", words.alias("w"))
            .select("template", "label", "exact", (F.size("w") - 1).alias("runs"),
                    F.posexplode(F.transform(F.sequence(F.lit(0), F.size("w") - 2),
                                             lambda i: _pair_hash(F.col("w"), i)))
                    .alias("offset", "pair")))


def scan_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES,
                  merge_words: int = MERGE_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Find license phrases and notices in `documents` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, n_words, n_base (places where a
    phrase stands), first_word and last_word (smallest and largest word at which
    a phrase begins, from 0; null without one), base_labels and labels (distinct,
    sorted, comma-joined; of phrases, and of phrases and notices), score (the
    best matched share, 0 to 1) and spans (label, first_word, end_word, coverage
    of everything found).  Null and empty texts have no words; repeated rows
    each keep a row.  Phrases and notices need two words or more.
    """
    templates = _template_pairs(documents.sparkSession, phrases, notices)
    w = F.col("w")
    leading = (F.get(w, F.lit(0)) == "").cast("int")
    trailing = ((F.size(w) > 1) & (F.get(w, F.size(w) - 1) == "")).cast("int")
    # Splitting leaves an empty first word where a text begins with a separator.
    pairs = (documents
             .select("doc_id", F.monotonically_increasing_id().alias("row"),
                     F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS).alias("w"))
             .select("doc_id", "row", (F.size(w) - leading - trailing).alias("n_words"),
                     leading.alias("skip"),
                     F.posexplode(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))),
                                              lambda i: _pair_hash(w, i))).alias("at", "pair")))
    # The templates are constants of the caller, so broadcasting them is bounded.  The row of a
    # text's first run stays even without a match, so that every document is in the result.
    votes = (pairs.join(F.broadcast(templates), "pair", "left")
             .where((F.col("at") == 0) | F.col("template").isNotNull())
             .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs",
                      (F.col("at") - F.col("skip") - F.col("offset")).alias("diagonal"))
             .agg(F.collect_set("offset").alias("offsets"), F.max("offset").alias("last_offset")))
    # Phrases must match word for word; their diagonals are never merged.
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_template) > merge_words)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("copy", F.sum("apart").over(by_template))
             .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "copy")
             .agg(F.min("diagonal").alias("first_word"),
                  F.max(F.col("diagonal") + F.col("last_offset") + 2).alias("end_word"),
                  # A run of the template counts once, however often the text repeats it.
                  (F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))) / F.col("runs")).alias("coverage")))
    found = F.col("template").isNotNull() & (
        F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(min_coverage))
    base = found & F.col("exact")

    def joined(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("first_word"))).alias("first_word"),
                 F.max(F.when(base, F.col("first_word"))).alias("last_word"),
                 joined(base).alias("base_labels"), joined(found).alias("labels"),
                 F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
                 F.sort_array(F.collect_list(F.when(found, F.struct(
                     "first_word", "end_word", "label", "coverage")))).alias("spans"))
            .select("doc_id", F.col("n_words").cast("long"), "n_base",
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    "base_labels", "labels", "score", "spans"))
