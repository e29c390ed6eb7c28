"""Whitening of vectors by shifted CholeskyQR.

The centred rows are made orthonormal in several passes.  Each pass sums the Gram
matrix of the rows over all tasks; its Cholesky factor, taken with a small shift so
that it always exists, is a triangular matrix by which the rows are divided in the
next pass.  The product R of these factors has the singular values and right
singular vectors of the rows, so a decomposition of this small matrix yields the
principal components with the precision of the rows themselves, not of their
covariance.  Only matrices with a row and a column for each dimension pass through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.storage import stored

# Vectors are compared and summed as whole numbers of this part of one.
SCALE = 256

PASSES = 3

# Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """What was learned from `count` distinct vectors with the given sums by dimension."""

    count: int
    sums: list[int]
    axes: np.ndarray  # a column for each component: the axis divided by the deviation along it
    explained: np.ndarray
    error: float | None


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def grid_points(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and x, the vector in whole numbers, floor(scale * value), of all usable vectors.

    Vectors that are null or empty or hold nulls, NaN or infinities are left out.
    So are those of another length than most (the longer one of equally frequent ones).
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("x") == (length.length if length else 0)).select(
        "vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("x"))


def _sums(points: DataFrame) -> tuple[int, list[int]]:
    """The number of points, and their exact sums by dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                # Sums of halves cannot overflow.
                high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
                total = [Decimal(batch.num_rows), *(Decimal((h << 32) + b) for h, b in zip(high, low))]
                yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(total)), pa.int32()),
                                                  "total": pa.array(total, pa.decimal128(28, 0))})

    found = points.mapInArrow(add, "at int, total decimal(28, 0)").groupBy("at").agg(F.sum("total").alias("total"))
    rows = [int(r.total) for r in found.orderBy("at").collect()]
    return (rows[0], rows[1:]) if rows else (0, [])


def _gram(points: DataFrame, mean: np.ndarray, divisors: list[np.ndarray], axes: np.ndarray) -> np.ndarray:
    """The sum of the products of all pairs of columns, after dividing the centred rows by each
    triangular matrix and projecting them on `axes`."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                rows = (_matrix(batch.column(0)) - mean).T
                for triangle in divisors:
                    rows = np.linalg.solve(triangle.T, rows)
                rows = axes.T @ rows
                total += rows @ rows.T
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = points.mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow().sort_by("at")["value"].to_numpy()
    return found.reshape(axes.shape[1], -1) if len(found) else np.zeros((axes.shape[1],) * 2)


def fit(points: DataFrame, components: int = 4) -> Whitening:
    """Learn from the distinct vectors in column x; copies count once.

    Components without variance have axes of NaN.
    """
    distinct = stored(points.select("x").distinct(), "distinct-vectors")
    count, sums = _sums(distinct)
    size = len(sums)
    if not size:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), None)
    mean, whole = np.array([s / count for s in sums]), np.eye(size)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        gram = _gram(distinct, mean, factors, whole)
        # Beyond the rounding errors of the sums, so that the factor exists.
        shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        if factors:
            shift = min(shift, size * np.finfo(float).eps * np.trace(gram))
        factors.append(np.linalg.cholesky(gram + max(shift, 1e-300) * whole).T)
    # What the passes left of the columns' products; the identity where the rows have full rank.
    scale, turn = np.linalg.eigh(_gram(distinct, mean, factors, whole))
    triangle = whole
    for factor in factors:
        triangle = factor @ triangle
    _, singular, axes = np.linalg.svd(np.sqrt(np.maximum(scale, 0))[:, None] * turn.T @ triangle)
    values = singular ** 2 / count
    share = values / values.sum() if values.sum() else np.zeros(size)
    kept = min(components, size)
    real = share[:kept] > LEAST_SHARE
    whitening = np.where(real, axes[:kept].T / np.sqrt(np.where(real, values[:kept], 1)), np.nan)
    error = None
    if real.any():
        covariance = _gram(distinct, mean, [], whitening[:, real]) / count
        error = float(np.abs(covariance - np.eye(int(real.sum()))).max())
    return Whitening(count, sums, whitening, share[:kept], error)


def squared_deviation(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """The sum over dimensions of (count * x - sum)^2, exact."""
    most = count * max(-int(x.min(initial=0)), int(x.max(initial=0))) + max(map(abs, sums))
    kind = np.int64 if len(sums) * most * most < 1 << 63 else object
    difference = x.astype(kind) * count - np.array(sums, dtype=kind)
    return (difference * difference).sum(axis=1)


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """A row for each vector and component (from 1): vec_id, component, deviation and whitened.

    `deviation` is the same for all components: the squared distance from the mean,
    times the square of the number of vectors.  `whitened` is null for components
    without variance.  Repeated rows stay as often as they occur.
    """
    kind = points.schema["vec_id"].dataType.simpleString()
    kept = model.axes.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / model.count for s in model.sums])
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            value = (x - mean) @ model.axes
            deviation = [Decimal(int(d)) for d in squared_deviation(x, model.count, model.sums)]
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                 pa.array(value.ravel(), from_pandas=True)], ["vec_id", "component", "deviation", "whitened"])

    return points.select("vec_id", "x").mapInArrow(
        project, f"vec_id {kind}, component int, deviation decimal(38, 0), whitened double")
