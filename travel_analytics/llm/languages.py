"""Language identification: sparse multinomial regression on character n-grams.

Texts are bags of hashed runs of one to three characters, weighted by their
frequency in the text times their rarity among the documents.  The weights are
learned with follow-the-regularised-leader, whose absolute penalty keeps most
of them at zero, and the scores are calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.text import slices

ORDERS = (1, 2, 3)
DIMENSIONS = 1 << 16

# The model learns from so many documents of each language at most; the n-gram
# frequencies come from all of them.
SAMPLE_PER_LANGUAGE = 600

# Added to the length of each text, so that short ones are told apart with less certainty.
SMOOTHING = 40

# Follow-the-regularised-leader: step size, its damping, absolute and squared penalty, passes.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.5, 4

UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram, its text, and a flag for those inside one text."""
    values = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
    size = np.array([len(t) for t in values], np.int64)
    owner = np.repeat(np.arange(len(values)), size)
    buckets, of = [], []
    for n in ORDERS:
        m = max(0, len(codes) - n + 1)
        key = np.full(m, n, np.uint32)
        for k in range(n):
            key = (key ^ codes[k:k + m]) * np.uint32(0x01000193)
        key ^= key >> np.uint32(15)
        key *= np.uint32(0x85EBCA6B)
        inside = owner[:m] == owner[n - 1:n - 1 + m]
        buckets.append((key >> np.uint32(16))[inside])
        of.append(owner[:m][inside])
    return np.concatenate(buckets), np.concatenate(of), size


def _counted(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and how often each occurs."""
    for i in range(len(texts)):
        found, _, _ = _grams(texts.slice(i, 1))
        count = np.bincount(found, minlength=DIMENSIONS)
        at = np.flatnonzero(count)
        yield at, count[at]


@dataclass(frozen=True)
class LanguageModel:
    """Weights times n-gram rarity (DIMENSIONS x languages), biases, languages, temperature."""

    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        found, owner, size = _grams(texts)
        total = np.bincount(owner, minlength=len(size)) + SMOOTHING
        logits = np.column_stack([
            np.bincount(owner, self.weights[found, k], minlength=len(size)) / total
            for k in range(len(self.languages))]) + self.bias
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def rarity(documents: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket over all rows (column text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for part in slices(batches):
            found, owner, size = _grams(part.column(0))
            keys = np.unique(owner.astype(np.int64) * DIMENSIONS + found)
            total[:-1] += np.bincount(keys % DIMENSIONS, minlength=DIMENSIONS)
            total[-1] += len(size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "n": total[at]})

    rows = (documents.select(F.lower("text").alias("text"))
            .mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toArrow())  # one row a bucket
    n = np.zeros(DIMENSIONS + 1)
    n[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def _sample(labelled: DataFrame, per_language: int) -> tuple[list, np.ndarray, list[str]]:
    """Counted n-grams of a sample, at most about `per_language` documents of each language."""
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    chosen = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, 7)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = list(_counted(batch.column(1)))
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column(0),
                "at": pa.array([a.astype(np.uint16).tobytes() for a, _ in both], pa.binary()),
                "n": pa.array([n.astype(np.float32).tobytes() for _, n in both], pa.binary())})

    rows = (chosen.select("lang", F.lower("text").alias("text"))
            .mapInArrow(pack, "lang string, at binary, n binary").collect())
    rows.sort(key=lambda r: (r.lang, bytes(r["at"])))  # the order of partitions does not matter
    rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
    return ([(np.frombuffer(r["at"], np.uint16).astype(np.int64), np.frombuffer(r["n"], np.float32))
             for r in rows], np.array([languages.index(r.lang) for r in rows], np.int64), languages)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from `labelled` (text, lang; rows without a language are left out).

    The n-gram frequencies cover all rows; the weights come from a sample of
    bounded size, a fifth of which only sets the temperature.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    idf = rarity(labelled)
    samples, target, languages = _sample(labelled, per_language)
    classes = max(1, len(languages))
    z, squares = np.zeros((DIMENSIONS + 1, classes)), np.zeros((DIMENSIONS + 1, classes))

    def features(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.append(at, DIMENSIONS), np.append(100 * idf[at] * n / (n.sum() + SMOOTHING), 1.0)

    def weights(at) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - L1, 0) * -np.sign(z[at])
        return shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    learn = [i for i in range(len(samples)) if i % 5 or len(samples) < 50]
    for _ in range(PASSES):
        for i in learn:
            at, x = features(*samples[i])
            w = weights(at)
            error = softmax((x @ w)[None])[0]
            error[target[i]] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / ALPHA
            z[at] += gradient - step * w
            squares[at] += gradient ** 2
    w = weights(slice(None))
    temperature = 1.0
    if held := [i for i in range(len(samples)) if i % 5 == 0]:
        logits = np.array([x @ w[at] for at, x in (features(*samples[i]) for i in held)])

        def loss(t: float) -> float:
            return -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        temperature = min(np.geomspace(1, 16, 41), key=loss)
    return LanguageModel((100 * idf[:, None] * w[:-1]).astype(np.float32), w[-1],
                         languages or [UNKNOWN], float(temperature))


def has_letter(text: str) -> Column:
    """Whether the column `text` can be in a language: false for nulls and texts without a letter."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language and language_score (0 to 1) to `documents`, whose other columns stay.

    Null texts and texts without a letter are `und` with a score of 0.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # DIMENSIONS x languages numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches, "_lower"):
            p = own.probabilities(part.column(part.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([own.languages[k] for k in p.argmax(axis=1)]),
                 pa.array(p.max(axis=1))], [*part.schema.names[:-1], "_language", "_score"])

    rows = documents.drop("language", "language_score").withColumn("_lower", F.lower("text"))
    schema = rows.drop("_lower").withColumns({"_language": F.lit(""), "_score": F.lit(0.0)}).schema
    known = has_letter("text")
    return rows.mapInArrow(predict, schema).withColumns({
        "language": F.when(known, F.col("_language")).otherwise(UNKNOWN),
        "language_score": F.when(known, F.col("_score")).otherwise(0.0)}).drop("_language", "_score")
