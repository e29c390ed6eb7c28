"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns each vector into a balanced binary code.  The code is
cut into pieces, one a table; vectors that agree in a whole piece, and in their
label, meet there and are compared with their original values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.components import components
from travel_analytics.llm.storage import stored

MIN_COSINE = 0.98

# The rotation is learned from so many vectors at most; every vector is compared.
SAMPLE_VECTORS, ITERATIONS = 4000, 30

# Vectors that a task compares at once, and the share of links at MIN_COSINE to be found.
BLOCK_VECTORS, RECALL = 1500, 0.998

# Each table shuffles the vectors once.
MOST_TABLES = 32


def learn_rotation(sample: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and the rotation that brings them closest to binary codes."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=True)
    projected = centred @ axes.T
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(mean),) * 2))
    for _ in range(ITERATIONS):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return mean, axes.T @ rotation


def _unit(rows: pa.Array) -> np.ndarray:
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _neighbours(unit: np.ndarray) -> np.ndarray:
    """For each unit vector one at MIN_COSINE: every other one towards another vector, the rest anywhere."""
    rng = np.random.default_rng(0)
    away = rng.normal(size=unit.shape)
    towards = unit[rng.permutation(len(unit))] - unit
    known = (np.arange(len(unit)) % 2 == 0) & (np.linalg.norm(towards, axis=1) > 1e-6)
    away[known] = towards[known]
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    length = np.linalg.norm(away, axis=1, keepdims=True)
    return MIN_COSINE * unit + math.sqrt(1 - MIN_COSINE ** 2) * away / np.where(length > 0, length, 1)


def _learn_tables(unit: np.ndarray, bits: int) -> tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]:
    """Bits a table, tables and rotations with which RECALL of the sample's pairs at MIN_COSINE meet.

    Where MOST_TABLES do not suffice the pieces are halved; pieces without bits compare all.
    """
    near = _neighbours(unit)
    learned, agree = [], np.zeros((len(unit), 0), bool)
    met, tables = np.zeros(len(unit), bool), 0
    while True:
        while agree.shape[1] < bits or not learned:
            mean, rotation = learn_rotation(unit, len(learned))
            learned.append((mean, rotation))
            agree = np.hstack([agree, ((unit - mean) @ rotation >= 0) == ((near - mean) @ rotation >= 0)])
        met |= agree[:, :bits].all(axis=1)
        agree, tables = agree[:, bits:], tables + 1
        # Pairs towards other vectors are judged apart from the rest, since one kind may be harder.
        if min(met[::2].mean(), met[1::2].mean() if len(met) > 1 else 1.0) >= RECALL:
            return bits, tables, learned
        if tables == MOST_TABLES:
            return _learn_tables(unit, bits // 2)


def _with_codes(vectors: DataFrame, count: int) -> DataFrame:
    """Add keys, the piece of the code in each table, to vectors of one length."""
    sample = vectors.select("embedding").sample(min(1.0, SAMPLE_VECTORS / count), 7).limit(2 * SAMPLE_VECTORS)
    rows = sample.collect() or vectors.select("embedding").limit(1).collect()
    unit = _unit(pa.array([r.embedding for r in rows], pa.list_(pa.float64())))
    # Pieces are as long as tables of this many vectors need to stay sparse.
    bits, tables, learned = _learn_tables(unit, int(min(30, max(4, math.log2(count) - 6))))
    weights = 1 << np.arange(bits, dtype=np.int64)

    def encode(batches):
        for batch in batches:
            x = _unit(batch.column(2))
            code = np.hstack([(x - mean) @ rotation >= 0 for mean, rotation in learned])
            keys = code[:, :bits * tables].reshape(len(x), tables, bits) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.tolist(), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "keys"])

    return vectors.mapInArrow(encode, "vec_id long, label string, embedding array<double>, keys array<long>")


def _compare(table: pa.Table) -> pa.Table:
    """Count each vector's links in one block and name its group's first member."""
    table = table.sort_by("vec_id")
    ids, side = table["vec_id"].to_numpy(), table["side"].to_numpy()
    first, second = (table[c][0].as_py() for c in ("one", "two"))
    at = table["at"][0].as_py()
    x = _unit(table["embedding"].combine_chunks())
    keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    a, b = np.nonzero(np.triu(x @ x.T >= MIN_COSINE, 1))
    if first != second:
        across = side[a] != side[b]
        a, b = a[across], b[across]
    # A pair counts in the first table in which it meets.
    new = ~(keys[a, :at] == keys[b, :at]).any(axis=1)
    a, b = a[new], b[new]
    group = np.arange(len(ids))
    while True:
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
        if (group == before).all():
            break
    count = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    linked = count > 0
    return pa.table({"vec_id": ids[linked], "n": count[linked], "head": ids[group[linked]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """For each row: vec_id, n_links (vectors linked directly) and component_id (smallest linked vec_id).

    `vectors` has vec_id (unique), embedding and label; other columns are ignored.
    Only vectors with the same label and length are compared.  Vectors that are
    null, zero or hold nulls, NaN or infinities, and those without a label, have
    no links.  Of rows that repeat a vec_id one is compared, and each gets its result.
    Tables in which more than BLOCK_VECTORS meet are compared in blocks.
    """
    # A comparison with NaN is false here only for infinities, so NaN is asked for as well.
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                            F.col("embedding").cast("array<double>")).where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
        & F.exists("embedding", lambda v: v != 0)).dropDuplicates(["vec_id"])
    found = None
    for row in usable.groupBy(F.size("embedding").alias("length")).count().collect():
        one_length = usable.where(F.size("embedding") == row.length)
        coded = stored(_with_codes(one_length, row["count"]), "codes")
        places = coded.select("*", F.posexplode("keys").alias("at", "key"))
        place = ["label", "at", "key"]
        full = stored(places.groupBy(*place).count().where(f"count > {BLOCK_VECTORS}")
                      .select(*place, F.ceil(F.col("count") * 2 / BLOCK_VECTORS).cast("int").alias("blocks")),
                      "full-places")
        own = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
        blocks = (places.join(full, place, "left").fillna(1, ["blocks"]).withColumn("side", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .withColumn("one", F.least("side", "other")).withColumn("two", F.greatest("side", "other")))
        links = (blocks.select(*place, "one", "two", "side", "vec_id", "keys", "embedding")
                 .groupBy(*place, "one", "two").applyInArrow(_compare, "vec_id long, n long, head long"))
        found = links if found is None else found.union(links)
    everything = vectors.select(F.col("vec_id").cast("long"))
    if found is None:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"))
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    return (everything.join(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
