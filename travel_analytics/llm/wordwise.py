"""Encode texts through a table of their distinct words.

Tokenizers whose pieces never cross certain places of a text can treat the words
between these places one by one.  The same words come again and again, so here
each distinct word of the corpus is encoded once:

1. A task cuts a slice of texts into words and stores them as numbers into the
   slice's own list of distinct words.
2. The lists are partitioned by a hash of the words.  Where equal words meet, one
   row of the word table stands for them, and this row is encoded.
3. The ids go back to each slice's list, and from there to every position.

What is shuffled is a word once a slice, however often it occurs there, so a word
that makes up a third of the corpus is no more work than others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from travel_analytics.llm import text as words_of
from travel_analytics.llm.packing import from_planes, planes

# Bytes of text in a slice, and bytes of text for each part of the word table.
# Larger slices shuffle fewer words, but a task holds a slice in several forms, both in Python and in Arrow's buffers.
SLICE_BYTES, PART_BYTES = 12 << 20, 8 << 20

# Texts whose ids are put together and leave the task at once.
TEXTS = 200

# Cuts texts: the bytes, where each word begins and ends in them, and each text's first word.
Split = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Runs of bytes as an array of strings."""
    size = end - start
    bounds = np.concatenate([[0], np.cumsum(size)])
    gathered = data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(gathered))


def _packed(*columns: pa.Array) -> bytes:
    batch = pa.RecordBatch.from_arrays(list(columns), [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(body: pa.Scalar) -> list[pa.Array]:
    return pa.ipc.open_stream(body.as_buffer()).read_next_batch().columns


def _numbered(parts: list[tuple], count: int) -> tuple[bytes, bytes, pa.Array, np.ndarray]:
    """Texts as numbers of words, frequent ones first, and the distinct words.

    Returns the texts, the part of the word table where each word belongs, the
    words in the order of these parts, and where each part begins.
    """
    hashes = np.concatenate([p[1] for p in parts])
    known, at, place = np.unique(hashes, return_index=True, return_inverse=True)
    times = np.bincount(place, weights=np.concatenate([p[3] for p in parts]), minlength=len(known))
    by = np.argsort(-times, kind="stable")
    number = np.empty(len(by), np.uint32)
    number[by] = np.arange(len(by), dtype=np.uint32)
    ends, numbers = np.cumsum([0, *(len(p[1]) for p in parts)]), []
    for k, p in enumerate(parts):
        numbers.append(number[place[ends[k]:ends[k + 1]]][p[4]])
    numbers = np.concatenate(numbers)
    bounds = pa.array(np.cumsum(np.concatenate([[0], *(np.diff(p[5]) for p in parts)]), dtype=np.int32))
    # The bytes of the numbers apart, which compresses better.
    digits = (pa.ListArray.from_arrays(bounds, pa.array(n)) for n in (
        numbers.astype(np.uint8), (numbers >> 8).astype(np.uint8), (numbers >> 16).astype(np.uint16)))
    share = (known[by] % np.uint64(count)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    return (_packed(pa.concat_arrays([p[0] for p in parts]), *digits), _packed(pa.array(share)),
            pa.concat_arrays([p[2] for p in parts]).take(pa.array(at[by][order])),
            np.searchsorted(share[order], np.arange(count + 1)))


def _joined(words: pa.ListArray) -> pa.Array:
    """Each list of words as one string, which takes less room than an array; zero bytes stand between words."""
    plain = pc.replace_substring(pc.replace_substring(words.values, "\1", "\1\3"), "\0", "\1\2")
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, plain), "\0")


def _separate(joined: pa.Array) -> pa.ListArray:
    """The lists of words that `_joined` got."""
    words = pc.split_pattern(joined, "\0")
    plain = pc.replace_substring(pc.replace_substring(words.values, "\1\2", "\0"), "\1\3", "\1")
    return pa.ListArray.from_arrays(words.offsets, plain)


def _each_word(joined: Column) -> Column:
    """The words that `_joined` got, in one array; null if there are none."""
    return F.transform(F.split(joined, "\0"), lambda word: F.replace(
        F.replace(word, F.lit("\1\2"), F.lit("\0")), F.lit("\1\3"), F.lit("\1")))


def encode_words(documents: DataFrame, split: Split, segment: Callable[[list[str]], list[list[int]]],
                 encode: Callable[[Column], Column] = lambda word: F.lit(None)) -> DataFrame:
    """doc_id and tokens (an array of ids) of every whole text.

    `split` cuts texts into words.  The expression `encode` makes an array of ids
    of a word; where it is null, `segment` does, for many words at once.
    """
    columns = documents.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    size = columns.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PART_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each slice, under a negative key, and one for its words in each part, under the part."""
        key, parts, held = -1 - (TaskContext.get().partitionId() << 32), [], 0

        def rows() -> pa.RecordBatch:
            texts, shares, words, bounds = _numbered(parts, count)
            filled = np.flatnonzero(np.diff(bounds))
            none = [None] * len(filled)
            return pa.RecordBatch.from_arrays(
                [pa.array([key, *filled.tolist()]), pa.array([key] * (len(filled) + 1)),
                 pa.array([texts, *none], pa.binary()), pa.array([shares, *none], pa.binary()),
                 pa.concat_arrays([pa.nulls(1, pa.string()), _joined(pa.ListArray.from_arrays(
                     bounds[np.append(filled, count)].astype(np.int32), words))])],
                ["key", "slice", "texts", "shares", "words"])

        for part in words_of.slices(batches):
            data, start, end, begins = split(part.column(1))
            hashes = words_of.run_hashes(data, start, end, words_of.EXACT_CASE)
            known, at, place, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            parts.append((part.column(0), known, _strings(data, start[at], end[at]), times,
                          place.astype(np.int32), begins))
            held += len(data)
            if held >= SLICE_BYTES:
                yield rows()
                key, parts, held = key - 1, [], 0
        if parts:
            yield rows()
        parts.clear()
        words_of.give_back_memory()

    def answered(asked: pa.Table, known: pa.Table) -> pa.Table:
        """For each slice the numbers of ids of its words in a part, and the ids."""
        names = ["key", "part", "sizes", "ids"]
        if asked["key"][0].as_py() < 0:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())], names)
        words, ids = _separate(asked["words"].combine_chunks()), known["ids"].combine_chunks()
        if ids.null_count:
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            found = segment(known["word"].filter(pa.array(missing)).to_pylist())
            found = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, found)], dtype=np.int32),
                np.fromiter(itertools.chain.from_iterable(found), np.int32))
            at = np.where(missing, len(ids) + np.cumsum(missing) - 1, np.arange(len(ids)))
            ids = pa.concat_arrays([ids, found.cast(ids.type)]).take(pa.array(at))
        ids = ids.take(pc.index_in(words.flatten(), value_set=known["word"].combine_chunks()))
        size, flat = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
        own = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])[own]
        sizes = [planes(size[a:b]) for a, b in itertools.pairwise(own.tolist())]
        packed = [planes(flat[a:b]) for a, b in itertools.pairwise(ends.tolist())]
        return pa.table([asked["slice"], asked["key"], pa.array(sizes, pa.binary()), pa.array(packed, pa.binary())],
                        names)

    def assembled(slices: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["doc_id", "tokens"]
        if slices["key"][0].as_py() >= 0:
            return pa.table([pa.array([], id_type), pa.array([], pa.list_(pa.int32()))], names)
        words_of.give_back_memory()  # that of the slice before
        answers = answers.sort_by("part")
        doc_ids, *digits = _unpacked(slices["texts"][0])
        order = np.argsort(_unpacked(slices["shares"][0])[0].to_numpy(), kind="stable")
        sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *(from_planes(body.as_buffer()) for body in answers[name])])
                      for name in ("sizes", "ids"))
        size, begin = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        size[order], begin[order] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
        bounds, ids, tables = digits[0].offsets.to_numpy(), ids.astype(np.int32), []
        for a, b in itertools.pairwise([*range(0, len(doc_ids), TEXTS), len(doc_ids)]):
            low, middle, high = (d.values.to_numpy()[bounds[a]:bounds[b]].astype(np.uint32) for d in digits)
            places = (high << 16) | (middle << 8) | low
            length = size[places]
            ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
            at = np.repeat(begin[places] - ends[:-1], length) + np.arange(ends[-1])
            tables.append(pa.table([doc_ids.slice(a, b - a), pa.ListArray.from_arrays(
                ends[bounds[a:b + 1] - bounds[a]].astype(np.int32), ids[at])], names))
        return pa.concat_tables(tables)

    id_type = to_arrow_type(columns.schema["doc_id"].dataType)
    slices = columns.mapInArrow(cut, "key long, slice long, texts binary, shares binary, words string"
                                ).repartition(count, "key")
    # All uses of `slices` read every column, else it would be shuffled once for each.
    unused = [F.min("slice").alias("slice"), F.count("texts").alias("texts"), F.count("shares").alias("shares")]
    known = (slices.withColumn("word", F.explode_outer(_each_word(F.col("words")))).groupBy("key", "word").agg(*unused)
             .withColumn("ids", encode(F.col("word")).cast("array<int>")))
    answers = slices.groupBy("key").cogroup(known.groupBy("key")).applyInArrow(
        answered, "key long, part long, sizes binary, ids binary")
    return slices.groupBy("key").cogroup(answers.groupBy("key")).applyInArrow(
        assembled, f"doc_id {kind}, tokens array<int>")
