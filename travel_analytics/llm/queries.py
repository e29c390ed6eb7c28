"""Corpus jobs over a folder of tables: documents, labels, pages, embeddings, benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.llm import (collocations, fluency, languages, licenses, phrases, pieces, quality,
                                  secrets, similarity, tokens, vectors, warc, whitening)
from travel_analytics.llm.storage import stored
from travel_analytics.sources.tables import read_table


def _held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    stats = stored(quality.document_statistics(read_table(spark, sf_dir, "documents")), "statistics")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(stats.join(labels.where(~_held_out("doc_id", 3, 1)), "doc_id"))
    return quality.score_quality(stats, model).select(
        "doc_id", _held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back, copies stored once."""
    return warc.archive_pages(spark, read_table(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(documents.where(~_held_out("doc_id", 4, 2)))
    return languages.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out("doc_id", 4, 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of each pattern, and all spans as text."""
    documents = read_table(spark, sf_dir, "documents")
    found = secrets.scan_secrets(documents, secrets.fit(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words those are."""
    found = phrases.find_phrases(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return similarity.near_duplicates(read_table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between vectors of one label with a cosine of at least 0.98, and their groups."""
    return vectors.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def fluency_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under the n-gram counts of the rest of the corpus."""
    return fluency.score_fluency(read_table(spark, sf_dir, "documents")).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def token_digests(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document as tokens: their number, and digests of the ids and of the decoded text.

    `ranks` is the address of a rank file, by default that of the folder TOKENIZER_DIR.
    """
    table = tokens.load_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = tokens.encode_documents(read_table(spark, sf_dir, "documents"), table)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("tokens"), table), 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids: their number, and digests of the ids and of the decoded text.

    `model` is the address of a model file, by default that of the folder TOKENIZER_DIR.
    """
    loaded = pieces.load_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_documents(read_table(spark, sf_dir, "documents"), loaded)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("tokens"), loaded), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the four main components of the distinct ones, each with a variance of one.

    `deviation` is null where it needs more than 64 bits.
    """
    points = stored(whitening.grid_points(read_table(spark, sf_dir, "embeddings")), "grid-points")
    model = whitening.fit(points)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitening.whiten(points, model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(model.error).cast("double").alias("identity_error"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    phrases_found = stored(collocations.frequent_phrases(read_table(spark, sf_dir, "documents")), "frequent-phrases")
    return collocations.first_of_each_language(collocations.collocations(phrases_found), 2000).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
