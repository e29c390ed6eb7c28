"""Whitening against numpy on all vectors at once."""

import os

import numpy as np
import pytest

from travel_analytics.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, x int, component string"


def expected(vectors):
    """n, deviations and covariance of the distinct vectors, in whole numbers."""
    x = np.floor(np.array(vectors, dtype=float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    return x, n, ((n * x.astype(object) - sums) ** 2).sum(axis=1), centred.T @ centred / n


def check(rows, ids, vectors):
    x, n, deviation, covariance = expected(vectors)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    got = {(r.vec_id, r.component): r for r in rows}
    kept = min(4, x.shape[1])
    assert len(rows) == len(got) == kept * len(ids)
    mean = np.unique(x, axis=0).mean(axis=0)
    for k in range(kept):
        own = [got[i, k + 1] for i in ids]
        assert all(r.n == n and r.deviation == d for r, d in zip(own, deviation))
        assert own[0].explained == pytest.approx(values[k] / values.sum(), rel=1e-9, abs=1e-12)
        if values[k] < 1e-9 * values[0]:
            assert all(r.whitened is None for r in own)
            continue
        assert own[0].identity_error < 1e-9
        projected = (x - mean) @ axes[:, k] / np.sqrt(values[k])
        found = np.array([r.whitened for r in own])
        assert np.allclose(found, projected * np.sign(found @ projected), atol=1e-7)


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder + "/embeddings.parquet")


def test_odd_vectors(spark, scratch_dir):
    draw = np.random.default_rng(1)
    # The last dimension is the sum of two others, and one never changes.
    usable = draw.normal(size=(60, 5)) * [5, 2, 1, 0.3, 0]
    usable = np.hstack([usable, usable[:, :1] * 2])
    usable[40:] = usable[:20]
    rows = [(i, v.tolist(), 1, "k") for i, v in enumerate(usable)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    write(spark, scratch_dir, rows + [(100 + i, v, 1, "k") for i, v in enumerate(odd)])
    check(queries.whitened_embeddings(spark, scratch_dir).collect(), range(60), usable)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.5], [0.5], [1.0]]])
def test_few_vectors(spark, scratch_dir, vectors):
    write(spark, scratch_dir, [(i, v, None, None) for i, v in enumerate(vectors)])
    rows = queries.whitened_embeddings(spark, scratch_dir).collect()
    usable = [v for v in vectors if v]
    assert len(rows) == sum(map(len, usable))
    if len(usable) == 1:
        assert all((r.n, r.deviation, r.whitened, r.identity_error) == (1, 0, None, None) for r in rows)
    elif usable:
        assert [r.whitened for r in sorted(rows)] == pytest.approx([rows[0].whitened] * 2 + [-rows[0].whitened])


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 40, -5], [3, 7]])
    found = whitening.squared_deviation(x, 10 ** 9, [17, -3])
    assert found.tolist() == [sum((10 ** 9 * int(v) - s) ** 2 for v, s in zip(row, (17, -3))) for row in x]


def test_stored_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(folder + "/embeddings.parquet").collect()
    check(queries.whitened_embeddings(spark, folder).collect(), [r.vec_id for r in rows], [r.embedding for r in rows])
