"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class of documents is a normal distribution of transformed text statistics.
Its covariance is shrunk towards the pooled one and towards a diagonal, and
factored once; the score compares the two log-densities, each of which is a
Mahalanobis distance from a triangular solve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of

STATISTICS = (
    "log_words", "word_length", "word_length_spread", "letters", "upper", "digits", "symbols",
    "stops", "line_breaks", "distinct_words", "distinct_pairs", "repeats_before", "top_word",
    "symbol_words", "words_a_line",
)

# Weight of the pooled covariance in each class, and of the diagonal in the result.
POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.05

_CODES = np.arange(256)
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, [ord(c) for c in ".,;:?'"])
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | words_of.WHITE_SPACE)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of `values` between neighbouring bounds."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text, transformed to be closer to normal."""
    data, bounds = words_of.utf8(texts)
    hashes, first = words_of.words(texts, words_of.NOT_WHITE_SPACE)
    size, count = np.maximum(np.diff(bounds), 1), np.diff(first)
    n, owner = np.maximum(count, 1), words_of.owners(first)
    share = {name: _sums(table[data], bounds) / size for name, table in (
        ("letters", _LETTER), ("upper", _UPPER), ("digits", _DIGIT), ("stops", _STOP),
        ("symbols", _SYMBOL), ("line_breaks", _CODES == 10), ("space", words_of.WHITE_SPACE))}

    def distinct(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its distinct keys and how often the most common one occurs."""
        order = np.lexsort((keys, of))
        keys, of = keys[order], of[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
        at = np.flatnonzero(new)
        most = np.zeros(len(n))
        np.maximum.at(most, of[at], np.diff(np.append(at, len(keys))))
        return np.bincount(of[at], minlength=len(n)), most

    begin = words_of.NOT_WHITE_SPACE[data]
    symbol_after = np.zeros(len(data), bool)
    symbol_after[:-1] = _SYMBOL[data[:-1]] & words_of.WHITE_SPACE[data[1:]]
    kinds, top = distinct(hashes, owner)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs = words_of.windows(hashes, 2)
    inside = owner[1:] == owner[:-1] if len(owner) > 1 else np.zeros(0, bool)
    pair_kinds, _ = distinct(pairs[inside], owner[1:][inside])
    length = _sums(begin, bounds) / n
    letters_a_word = share["letters"] * size / n
    columns = {
        "log_words": np.log1p(count), "word_length": np.log1p(length),
        "word_length_spread": np.log1p(np.abs(length - letters_a_word)),
        "distinct_words": kinds / n ** 0.9, "distinct_pairs": pair_kinds / n,
        "repeats_before": np.sqrt(_sums(same, first) / n), "top_word": np.sqrt(top / n),
        "symbol_words": np.sqrt(_sums(symbol_after, bounds) / n),
        "words_a_line": np.log1p(n / (1 + share["line_breaks"] * size)),
        **{name: np.sqrt(share[name]) for name in (
            "letters", "upper", "digits", "symbols", "stops", "line_breaks")}}
    return np.column_stack([columns[name] for name in STATISTICS])


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and stats (array of double, in the order of STATISTICS) for each document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches):
            found = pa.array(statistics(part.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "stats"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(
        compute, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        density = [offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, pooled_share: float = POOLED_SHARE,
        diagonal_share: float = DIAGONAL_SHARE) -> QuadraticDiscriminant:
    """Fit on all rows of `labelled` (stats, label 0 or 1; other labels are ignored).

    Tasks send one row of sums per class and value; the driver gets a few
    hundred numbers, whatever the size of the table.  A class without rows
    takes the pooled distribution, and then no row tells the classes apart.
    """
    p = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + p + p * p))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        for k in (0, 1):
            yield pa.RecordBatch.from_pydict({"label": np.full(total.shape[1], k, np.int32),
                                              "at": np.arange(total.shape[1], dtype=np.int32),
                                              "value": total[k]})

    rows = (labelled.where(F.col("label").isin(0, 1) & F.col("stats").isNotNull())
            .select("stats", F.col("label").cast("int"))
            .mapInArrow(moments, "label int, at int, value double")
            .groupBy("label", "at").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((2, 1 + p + p * p))
    for r in rows:
        total[r.label, r.at] = r.value
    whole = total.sum(axis=0)
    if not whole[0]:
        whole[0] = 1

    def normal(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[1:p + 1] / sums[0]
        return mean, sums[p + 1:].reshape(p, p) / sums[0] - np.outer(mean, mean)

    classes = [normal(t) if t[0] else normal(whole) for t in total]
    weight = [max(t[0], 1.0) / whole[0] for t in total]
    pooled = sum(w * c for w, (_, c) in zip(weight, classes))
    spread = np.diag(np.diag(pooled)) + 1e-6 * np.eye(p)
    factors, offsets = [], []
    for w, (_, covariance) in zip(weight, classes):
        shrunk = (1 - pooled_share) * covariance + pooled_share * pooled
        shrunk = (1 - diagonal_share) * shrunk + diagonal_share * spread
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(w) - np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(np.array([m for m, _ in classes]), np.array(factors), np.array(offsets))


def score_quality(table: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """doc_id and score (0 to 1, higher: class 1 likelier) from doc_id and stats."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))],
                                             ["doc_id", "score"])

    columns = table.select("doc_id", "stats")
    return columns.mapInArrow(
        score, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")
