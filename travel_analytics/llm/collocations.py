"""Phrase collocations by SON partitioning.

A phrase that occurs `support` times in a language reaches its share of that number
in one shard at least.  So each shard is mined completely with a support lowered in
proportion to its words; the union of what is frequent in any shard are the
candidates, which are then counted exactly in all texts.

A shard is a fixed share of the corpus, spread over many tasks, and so the lowered
support does not fall as the corpus grows.  Within the shards longer phrases are only
counted where their parts are frequent.  Tasks know these parts from a bitmap of fixed
size; where two phrases share a bit, one is counted in vain, and none is lost.

What tasks count is shuffled in packed groups: sorted keys as the gaps between them,
and candidates as sorted text, each with its number.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of
from travel_analytics.llm.packing import compressed, decompressed, from_planes, planes
from travel_analytics.llm.storage import stored

SUPPORT, LONGEST = 100, 5

SHARDS = 8

# Bits that mark the keys of frequent phrases.
FILTER_BITS = 1 << 26

# Phrases that a task counts together before it passes them on.
COUNTED = 2_000_000

# Different candidates that a task holds with their words before it passes them on.
CANDIDATES = 400_000

# Words of a shard whose phrases are added up in one group.
GROUP_WORDS = 4_000_000

_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD = ~_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])


class _Words:
    """The words of some texts (columns text, lang, language and cell) and the phrases they begin."""

    def __init__(self, part: pa.RecordBatch, longest: int):
        self.data, bounds = words_of.utf8(part.column(0))
        self.start, self.end = words_of.runs(self.data, bounds, _WORD)
        self.text = np.searchsorted(bounds, self.start, side="right") - 1
        salt = words_of.mix(part.column(2).to_numpy().view(np.uint64))
        hashes = words_of.run_hashes(self.data, self.start, self.end) ^ salt[self.text]
        piece = np.concatenate([[0], np.cumsum(_BREAK[self.data])])[self.start] + self.text
        # For each length: the phrases' keys, and whether they stay within a piece of their text.
        self.keys = [words_of.windows(hashes, n) for n in range(1, longest + 1)]
        self.inside = [piece[:len(k)] == piece[len(piece) - len(k):] for k in self.keys]

    def chosen(self, length: int, part: int, known: np.ndarray) -> np.ndarray:
        """Where phrases of one length begin whose parts of another length are all marked."""
        places = self.keys[part - 1] & np.uint64(FILTER_BITS - 1)
        marked = (known[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0
        found = self.inside[length - 1].copy()
        for k in range(length - part + 1):
            found &= marked[k:k + len(found)]
        return np.flatnonzero(found)


def _prepared(documents: DataFrame) -> DataFrame:
    """Texts with their language and a cell, the share of a language in one shard."""
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARDS))
    return documents.select("text", language.alias("lang"), F.xxhash64(language).alias("language"),
                            F.xxhash64(language, shard).alias("cell"))


def _sizes(prepared: DataFrame) -> DataFrame:
    """lang, cell, words of the cell and words of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches):
            data, bounds = words_of.utf8(part.column(0))
            start, _ = words_of.runs(data, bounds, _WORD)
            words = np.diff(np.searchsorted(start, bounds))
            yield pa.RecordBatch.from_arrays([part.column(1), part.column(3), pa.array(words)], ["lang", "cell", "words"])

    cells = stored(prepared.mapInArrow(count, "lang string, cell long, words long")
                   .groupBy("lang", "cell").agg(F.sum("words").alias("words")), "cells")
    return cells.join(cells.groupBy("lang").agg(F.sum("words").alias("total")), "lang")


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _mine(prepared: DataFrame, sizes: DataFrame, lengths: range, part: int, known: np.ndarray,
          support: int, groups: int) -> np.ndarray:
    """Mark the phrases of some lengths that are frequent in a shard, where their parts of one length are marked."""
    shared = prepared.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each cell and group the last 32 bits of the keys, and how often each occurs."""
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held))
            first = _starts(values)
            times, values = np.diff(np.append(first, len(values))), values[first]
            owner, keys = (values >> np.uint64(32)).astype(np.int64), (values & np.uint64(0xFFFFFFFF)).astype(np.int64)
            begin = _starts(owner)
            gaps = np.diff(keys, prepend=0)
            gaps[begin] = keys[begin]
            bounds = np.append(begin, len(keys)).tolist()
            packed = [compressed(planes(gaps[a:b]) + planes(times[a:b])) for a, b in itertools.pairwise(bounds)]
            return pa.RecordBatch.from_pydict({
                "cell": np.array(list(numbers), np.int64)[owner[begin] // groups], "part": owner[begin] % groups,
                "size": np.diff(bounds), "counts": pa.array(packed, pa.binary())})

        numbers: dict[int, int] = {}
        for batch in words_of.slices(batches):
            words = _Words(batch, lengths[-1])
            cells = np.array([numbers.setdefault(cell, len(numbers)) for cell in batch.column(3).to_pylist()], np.uint64)
            for n in lengths:
                at = words.chosen(n, part, shared.value) if part else np.flatnonzero(words.inside[n - 1])
                keys = words.keys[n - 1][at]
                owner = cells[words.text[at]] * np.uint64(groups) + (keys >> np.uint64(32)) % np.uint64(groups)
                held.append((owner << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF)))
            if sum(map(len, held)) >= COUNTED:
                yield summed()
                held = []
        if held:
            yield summed()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of a group that reach the cell's share of the support."""
        keys, times, least = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        for batch in batches:
            least = batch["least"][0].as_py()
            found = [from_planes(decompressed(counts, 8 * size)[at:at + 4 * size]) for counts, size in
                     zip(batch["counts"], batch["size"].to_pylist()) for at in (0, 4 * size)]
            keys = np.concatenate([keys, *(np.cumsum(gaps, dtype=np.uint32) for gaps in found[::2])])
            times = np.concatenate([times, *found[1::2]])
            order = np.argsort(keys)
            keys = keys[order]
            first = _starts(keys)
            keys, times = keys[first], np.add.reduceat(times[order], first)
        yield pa.RecordBatch.from_arrays([pa.array(keys[times >= least].astype(np.int64))], ["key"])

    least = F.expr(f"(words * {support} + total - 1) div total").alias("least")
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bits = (prepared.mapInArrow(count, "cell long, part long, size long, counts binary")
            .join(sizes.where("words > 0").select("cell", least), "cell")
            .groupBy("cell", "part").applyInArrow(frequent, "key long")
            .select(F.shiftrightunsigned(place, 6).cast("int").alias("slot"),
                    F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow())
    marked = known.copy()
    marked[bits["slot"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)
    shared.unpersist()
    return marked


class _Candidates:
    """Different candidates with their languages, their words and how often they occur."""

    def __init__(self):
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.times = np.zeros(0, np.int64)
        self.phrases: list[bytes] = []
        self.langs: list[str] = []

    def add(self, words: _Words, langs: list[str], known: np.ndarray) -> None:
        """Count the marked phrases of some texts."""
        begins = [words.chosen(n, n, known) for n in range(1, len(words.keys) + 1)]
        keys, first, times = np.unique(np.concatenate([k[at] for k, at in zip(words.keys, begins)]),
                                       return_index=True, return_counts=True)
        at = np.searchsorted(self.keys, keys)
        held = np.append(self.keys, np.uint64(0))[at] == keys
        held &= at < len(self.keys)
        self.times[self.place[at[held]]] += times[held]
        begin = np.concatenate(begins)[first[~held]]
        last = np.concatenate([b + n for n, b in enumerate(begins)])[first[~held]]
        raw = words.data.tobytes()
        self.keys = np.insert(self.keys, at[~held], keys[~held])
        self.place = np.insert(self.place, at[~held], len(self.phrases) + np.arange(len(begin)))
        self.times = np.append(self.times, times[~held])
        self.phrases += [b" ".join(raw[a:b].lower().split())
                         for a, b in zip(words.start[begin].tolist(), words.end[last].tolist())]
        self.langs += [langs[i] for i in words.text[begin].tolist()]

    def packed(self, groups: int) -> pa.RecordBatch:
        """For each language and group the phrases in order, behind their numbers."""
        part = np.empty(len(self.keys), np.int64)
        part[self.place] = self.keys % np.uint64(groups)
        owned: dict[tuple[str, int], list[tuple[bytes, int]]] = {}
        for lang, group, phrase, n in zip(self.langs, part.tolist(), self.phrases, self.times.tolist()):
            owned.setdefault((lang, group), []).append((phrase, n))
        rows = []
        for (lang, group), own in owned.items():
            phrases, times = zip(*sorted(own))
            body = planes(np.array(times)) + b"\n".join(phrases)
            rows.append((lang, group, len(own), len(body), compressed(body)))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)],
                                          ["lang", "part", "size", "length", "counts"])


def frequent_phrases(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, n_words, n (how often it occurs) and total (all words of the language), for each
    phrase of up to `longest` words that occurs `support` times in its language.

    `documents` has doc_id, text and lang; other columns are ignored.  A-Z is
    lower-cased.  Texts are cut at the signs . , ; : ! ? and line breaks, and words
    at spaces and tabs; no phrase goes over a cut.  Without a language texts belong
    to `und`.  Null and empty texts have no words; repeated rows count each time.
    """
    prepared = _prepared(documents)
    sizes = stored(_sizes(prepared), "sizes")
    groups = 1 + (sizes.agg(F.max("words")).first()[0] or 0) // GROUP_WORDS
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    known = _mine(prepared, sizes, range(1, 2), 0, known, support, groups)
    known = _mine(prepared, sizes, range(2, 3), 1, known, support, groups)
    if longest > 2:
        known = _mine(prepared, sizes, range(3, longest + 1), 2, known, support, groups)
    shared = prepared.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the candidates of all shards, with their words."""
        found = _Candidates()
        for batch in words_of.slices(batches):
            found.add(_Words(batch, longest), batch.column(1).to_pylist(), shared.value)
            if len(found.phrases) >= CANDIDATES:
                yield found.packed(groups * SHARDS)
                found = _Candidates()
        yield found.packed(groups * SHARDS)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the candidates of a group and keep the frequent ones."""
        total, lang = pa.table({"phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())}), None
        for batch in batches:
            lang, parts = batch["lang"][0].as_py(), [total]
            for size, length, counts in zip(batch["size"].to_pylist(), batch["length"].to_pylist(), batch["counts"]):
                body = decompressed(counts, length)
                parts.append(pa.table({"phrase": pa.array(body[4 * size:].split(b"\n"), pa.binary()).cast(pa.string()),
                                       "n": from_planes(body[:4 * size]).astype(np.int64)}))
            total = pa.concat_tables(parts).group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])
        total = total.filter(pc.greater_equal(total["n"], support)).combine_chunks()
        spaces = pc.count_substring(total["phrase"], " ")
        yield from pa.table({"lang": pa.array([lang] * len(total), pa.string()), "phrase": total["phrase"],
                             "n_words": pc.add(spaces, 1).cast(pa.int32()), "n": total["n"]}).to_batches()

    return (prepared.mapInArrow(count, "lang string, part long, size long, length long, counts binary")
            .groupBy("lang", "part").applyInArrow(added, "lang string, phrase string, n_words int, n long")
            .join(sizes.select("lang", "total").distinct(), "lang"))


def collocations(phrases: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the phrases whose words belong together.

    `phrases` is the result of `frequent_phrases`.  A phrase that occurs a times is
    cut in two where its parts, occurring l and r times, make it least surprising:
    score is floor(1000 * a * n / (l * r)) for n words in all; of equal scores the
    first cut counts.  Phrases that occur only within a longer one are left out.
    """
    counts = phrases.select("lang", "phrase", "n")
    longer = phrases.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    parts = longer.where("n_words > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), "
        "first -> array_join(slice(words, first, size), ' '))))")).alias("phrase"))
    covered = parts.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = (longer.join(covered, ["lang", "phrase"], "left").where("within is null or within < n")
           .select("lang", "phrase", "words", F.col("n").alias("a"), F.col("total").alias("n"),
                   F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut")))
    cuts = (own.withColumn("first", F.expr("array_join(slice(words, 1, cut), ' ')"))
            .withColumn("rest", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')"))
            .join(counts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))) "
                                        "div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")))
    least = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("least")
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(least)
            .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def first_of_each_language(found: DataFrame, count: int) -> DataFrame:
    """The `count` highest scores of each language, with their rank from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
