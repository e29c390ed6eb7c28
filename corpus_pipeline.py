"""Prepare a text corpus for training: five stages from raw documents to tokens.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before
it kept, and returns a DataFrame.  `run` stores the result of each stage and reads
it back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.llm import languages, phrases, secrets, similarity, tokens
from travel_analytics.llm.storage import stored
from travel_analytics.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date after a change of the texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and those without a letter; where lang is null, fill in the language found.

    Without any labelled document no language is known, and lang stays null.
    """
    lettered = docs.where(languages.has_letter("text"))
    if "lang" not in docs.columns:
        return lettered
    found = languages.identify(lettered, languages.fit(docs))
    language = F.when(F.col("language") != languages.UNKNOWN, F.col("language"))
    return found.withColumn("lang", F.coalesce("lang", language)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its id is repeated."""
    found = similarity.near_duplicates(docs).where("n_shingles > 0")
    copies = stored(found.groupBy("doc_id").agg(F.max(F.expr("doc_id != component_id")).alias("copy"),
                                                F.count(F.lit(1)).alias("rows"))
                    .where("copy or rows > 1"), "copies")
    single = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = copies.where("not copy")
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    # Texts without words are no copies of each other.
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    one = (rows.where(worded).groupBy("doc_id")
           .agg(F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text")).alias("row")).select("row.*"))
    return single.union(one).union(rows.where(~worded))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _measured(phrases.remove_phrases(docs, read_table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts by a mark."""
    return _measured(secrets.redact(docs, secrets.fit(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens, tokens, and the text that they decode to."""
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.encode_documents(docs, ranks).select(
        "doc_id", F.size("tokens").alias("n_tokens"), "tokens",
        tokens.decode(F.col("tokens"), ranks).cast("string").alias("text"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
