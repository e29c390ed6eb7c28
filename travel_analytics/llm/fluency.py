"""Language-model scores: stupid backoff over n-gram counts of the corpus itself.

Documents are dealt into chunks.  Each chunk lists its distinct n-grams; the
lists are partitioned by hash, where each n-gram's counts are summed, and joined
back to the chunks.  A document is scored with these counts less its own, so its
own words never vouch for it.

A list holds an n-gram once for each chunk, however frequent it is.  Chunks and
partitions are of bounded size; their number grows with the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of

ORDER = 3
BACKOFF = 0.4

# Bytes of text in a chunk.
CHUNK_BYTES = 5 << 20

# N-grams are told apart by 40 bits besides those of their partition.
KEY_BYTES = 5


def _packed(values: np.ndarray, width: int) -> bytes:
    """The low bytes of integers, all first bytes together and so on, which compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(width, -1)
    whole = np.zeros((columns.shape[1], 8), np.uint8)
    whole[:, :width] = columns.T
    return whole.view("<u8").ravel()


def _ngrams(table: pa.Table, bits: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The chunk's n-gram keys, those of each order from 0 to ORDER, and each text's first word.

    The n-gram at place i ends with word i; the one of order 0 is the same for all
    words, so its count is the size of the corpus.
    """
    hashes, firsts, count = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in words_of.slices(iter(table.select(["text"]).to_batches())):
        own, first = words_of.words(part.column(0), words_of.NOT_WHITE_SPACE)
        hashes.append(own)
        firsts.append(first[1:] + count)
        count += len(own)
    words, first = np.concatenate(hashes), np.concatenate(firsts)
    drop = np.uint64(64 - 8 * KEY_BYTES - bits)
    orders = [np.full(len(words), words_of.mix(np.array([1], np.uint64))[0] >> drop)]
    for n in range(1, ORDER + 1):
        key = np.zeros(len(words), np.uint64)
        key[n - 1:] = words_of.windows(words, n) >> drop
        orders.append(key)
    return words, orders, first


def _inside(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the n-gram that ends at each word begins in the same text."""
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    return place >= n - 1


def _joined(orders: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """All n-gram keys of the chunk; the one of order 0, equal for all words, stands there once."""
    return np.concatenate([orders[0][:1], *[k[_inside(first, n)] for n, k in enumerate(orders) if n]])


def _list(table: pa.Table, bits: int) -> pa.Table:
    """One row a partition: the chunk's distinct n-grams there and their counts."""
    _, orders, first = _ngrams(table, bits)
    keys, counts = np.unique(_joined(orders, first), return_counts=True)
    counts[np.searchsorted(keys, orders[0][:1])] = first[-1]
    shift = np.uint64(8 * KEY_BYTES)
    bounds = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << shift)
    low = keys & np.uint64((1 << 8 * KEY_BYTES) - 1)
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if b > a]
    return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                     "place": pa.array([k for k, _, _ in rows], pa.int32()),
                     "keys": pa.array([_packed(low[a:b], KEY_BYTES) for _, a, b in rows], pa.binary()),
                     "counts": pa.array([_packed(counts[a:b], 4) for _, a, b in rows], pa.binary())})


def _sum(table: pa.Table) -> pa.Table:
    """For each chunk, what all chunks count for its n-grams, in the same order."""
    keys = [_unpacked(k.as_py(), KEY_BYTES) for k in table["keys"]]
    known = np.unique(np.concatenate(keys))
    total, places = np.zeros(len(known), np.int64), []
    for own, counts in zip(keys, table["counts"]):
        places.append(np.searchsorted(known, own).astype(np.int32))
        total[places[-1]] += _unpacked(counts.as_py(), 4).astype(np.int64)
    return pa.table({"chunk": table["chunk"], "place": table["place"],
                     "counts": pa.array([_packed(total[p], 6) for p in places], pa.binary())})


def _score(documents: pa.Table, counted: pa.Table, bits: int) -> pa.Table:
    """The backed-off log-probability of each text's words, summed."""
    counted = counted.sort_by("place")
    _, orders, first = _ngrams(documents, bits)
    total = np.zeros(int(first[-1]))
    if len(total):
        keys, place = np.unique(_joined(orders, first), return_inverse=True)
        counts = np.concatenate([_unpacked(c.as_py(), 6) for c in counted["counts"]]).astype(np.float64)[place]
        # What the other documents count for the n-gram that ends at each word, by order.
        text = words_of.owners(first)
        of, at = [counts[0] - np.diff(first)[text]], 1
        for n in range(1, ORDER + 1):
            inside, own = _inside(first, n), np.zeros(len(total))
            here = slice(at, at + int(inside.sum()))
            _, same, times = np.unique(text[inside] * len(keys) + place[here],
                                       return_inverse=True, return_counts=True)
            own[inside] = counts[here] - times[same]
            at = here.stop
            of.append(own)
        # Words that no other document has count as half a word.
        size = np.maximum(of[0], 1)
        total = np.log(np.maximum(of[1], 0.5) / size)
        longest = np.minimum(np.arange(len(total)) - np.repeat(first[:-1], np.diff(first)) + 1, ORDER)
        used = np.ones(len(total), np.int64)
        for n in range(2, ORDER + 1):
            context = np.concatenate([[0.0], of[n - 1][:-1]])
            seen = of[n] > 0
            total[seen] = np.log(of[n][seen] / context[seen])
            used[seen] = n
        total += math.log(BACKOFF) * (longest - used)
    sums = np.concatenate([[0.0], np.cumsum(total)])[first]
    return pa.table({"doc_id": documents["doc_id"], "n_words": np.diff(first), "log_score": np.diff(sums)})


def score_fluency(documents: DataFrame) -> DataFrame:
    """For each document: doc_id, n_words and log_score, the sum of its words' log-scores.

    `documents` has doc_id and text; other columns are ignored.  Words are split
    at white space and A-Z lower-cased.  Null and empty texts have no words and a
    score of 0.
    """
    columns = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = columns.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    bits = min(20, max(4, math.ceil(math.log2(chunks))))
    dealt = columns.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    def listed(table: pa.Table) -> pa.Table:
        return _list(table, bits)

    def scored(own: pa.Table, counted: pa.Table) -> pa.Table:
        return _score(own, counted, bits)

    counts = (dealt.groupBy("chunk")
              .applyInArrow(listed, "chunk int, place int, keys binary, counts binary")
              .groupBy("place").applyInArrow(_sum, "chunk int, place int, counts binary"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        scored, f"doc_id {kind}, n_words long, log_score double")
