"""Benchmark decontamination: find test phrases in texts through an FM-index.

A task indexes a shard of its documents: the order of all its suffixes, the
word before each of them in a wavelet matrix, and the place of every few
suffixes.  All windows of the benchmark are then searched at once, last word
first; what they match is located by walking back to a sampled suffix, and
overlapping matches are merged.  Words that no benchmark text has are one and
the same symbol, and runs of them are stored once, since no window can match
there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from travel_analytics.llm import text as words_of

# Words in a window; a shorter benchmark text is one window.
WINDOW_WORDS = 10

# Bytes of text in a shard, suffixes between two sampled ones, benchmark texts sent at once.
SHARD_BYTES, SAMPLE_EVERY, BLOCK_ITEMS = 4 << 20, 8, 20_000

_END, _OTHER = 0, 1


def suffix_order(symbols: np.ndarray, bits: int) -> np.ndarray:
    """The begin of each suffix, in the order of the suffixes.

    The first sort compares as many symbols as fit in 63 bits; after that only
    suffixes that are still equal are compared, over twice the length each time.
    """
    n, reach = len(symbols), max(1, 63 // bits)
    padded = np.concatenate([symbols, np.zeros(reach, symbols.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(reach):
        key = (key << bits) | padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    rank = np.full(n + 1, -1, np.int64)
    slots = np.arange(n)
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + rank[np.minimum(at + reach, n)] + 1
        by = np.argsort(key)
        order[slots], key = at[by], key[by]
        reach *= 2


class PhraseIndex:
    """An FM-index of symbols 1 and above."""

    def __init__(self, symbols: np.ndarray, bits: int):
        symbols = np.append(symbols, _END)
        order = suffix_order(symbols, bits)
        self.size, self.bits = len(symbols), bits
        self.before = symbols[order - 1]
        self.first = np.searchsorted(symbols[order], np.arange((1 << bits) + 1))
        self.sampled = order % SAMPLE_EVERY == 0
        self.places = np.where(self.sampled, order, 0)
        # The wavelet matrix: for each bit, how many ones stand before each row.
        self.ones, level = [], self.before
        for bit in reversed(range(bits)):
            one = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            level = np.concatenate([level[one == 0], level[one == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the first `row` suffixes."""
        start = np.zeros_like(row)
        for bit, ones in zip(reversed(range(self.bits)), self.ones):
            one = (symbol >> bit) & 1 == 1
            zeros = self.size - ones[-1]
            start = np.where(one, zeros + ones[start], start - ones[start])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the row behind the last of each window (all of one length)."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size)
        for symbol in windows.T[::-1]:
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes at `rows` begin."""
        steps, place = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.sampled[rows[open_]]
            place[open_[here]] = self.places[rows[open_[here]]] + steps[open_[here]]
            open_ = open_[~here]
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
        return place


def _prepared(items: list[tuple[str, str | None]]) -> tuple | None:
    """The words of some benchmark texts, and their windows by length: length -> (item, symbols)."""
    hashes, first = words_of.words(pa.array([t for _, t in items], pa.string()), words_of.ALPHANUMERIC)
    known = np.unique(hashes)
    symbols = np.searchsorted(known, hashes) + 2
    windows: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        size = min(WINDOW_WORDS, b - a)
        for k in range(a, b - size + 1 if size else a):
            windows.setdefault(size, []).append((i, symbols[k:k + size]))
    if not windows:
        return None
    return (np.array([str(i) for i, _ in items]), known,
            {size: (np.array([i for i, _ in own]), np.array([w for _, w in own]))
             for size, own in windows.items()})


def _blocks(benchmark: DataFrame) -> list:
    """The benchmark in broadcast blocks of bounded size."""
    context, blocks, items = benchmark.sparkSession.sparkContext, [], []

    def close():
        if items and (block := _prepared(items)):
            blocks.append(context.broadcast(block))
        items.clear()
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row.item_id, row.text))
        if len(items) == BLOCK_ITEMS:
            close()
    close()
    return blocks


def _matches(texts: pa.Array, blocks: list) -> tuple:
    """Word borders and first words of the texts; matched (begin, end) words and (text, item) pairs."""
    data, bounds = words_of.utf8(texts)
    start, end = words_of.runs(data, bounds, words_of.ALPHANUMERIC)
    hashes, first = words_of.run_hashes(data, start, end), np.searchsorted(start, bounds)
    begins, ends, owner, item = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
    for block in blocks:
        names, known, windows = block.value
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        symbols = np.where(known[at] == hashes, at + 2, _OTHER)
        # A text border is a symbol that no window has, before the text's first word.
        symbols = np.insert(symbols, first[1:-1], _OTHER)
        place = np.insert(np.arange(len(hashes)), first[1:-1], -1)
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != _OTHER) | (symbols[:-1] != _OTHER)
        symbols, place = symbols[keep], place[keep]
        if not (symbols != _OTHER).any():
            continue
        index = PhraseIndex(symbols, int(len(known) + 2).bit_length())
        for size, (of, window) in windows.items():
            low, high = index.search(window)
            count = high - low
            rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found = place[index.locate(rows)]
            begins.append(found)
            ends.append(found + size)
            owner.append(np.searchsorted(first, found, side="right") - 1)
            item.append(names[np.repeat(of, count)])
    pairs = sorted(set(zip(np.concatenate(owner).tolist(), np.concatenate(item).tolist()))) if owner else []
    return start, end, first, np.concatenate(begins), np.concatenate(ends), pairs


def _merged(total: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are inside a match, and the begin and end of each merged span."""
    depth = np.zeros(total + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, ends, -1)
    inside = np.cumsum(depth) > 0
    change = np.diff(inside.astype(np.int8), prepend=0)
    return inside[:total], np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def find_phrases(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: doc_id, n_words, n_hit (words inside a match) and items (sorted item_ids).

    `documents` has doc_id and text, `benchmark` item_id and text; other columns
    are ignored.  A window is WINDOW_WORDS consecutive words of an item, or all
    of a shorter one; null and empty texts have none.
    """
    blocks = _blocks(benchmark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches, most=SHARD_BYTES):
            _, _, first, begins, ends, pairs = _matches(part.column(1), blocks)
            inside, _, _ = _merged(int(first[-1]), begins, ends)
            hits = np.concatenate([[0], np.cumsum(inside)])[first]
            items: list[list[str]] = [[] for _ in range(len(part))]
            for i, name in pairs:
                items[i].append(name)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first)), pa.array(np.diff(hits)),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "items"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(scan, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, "
                                    "n_words long, n_hit long, items array<string>")


def remove_phrases(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut every merged match out of the column text; all rows and other columns stay."""
    blocks = _blocks(benchmark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches, most=SHARD_BYTES):
            at = part.schema.get_field_index("text")
            texts = part.column(at)
            start, end, first, begins, ends, _ = _matches(texts, blocks)
            _, open_, close = _merged(int(first[-1]), begins, ends)
            # A merged span may go on from one text into the next; each text loses its own part.
            changed, (data, bounds) = {}, words_of.utf8(texts)
            raw = data.tobytes()
            for a, b in zip(open_.tolist(), close.tolist()):
                i = int(np.searchsorted(first, a, side="right")) - 1
                while a < b:
                    last = min(b, int(first[i + 1]))
                    if last > a:
                        changed.setdefault(i, []).append((int(start[a]), int(end[last - 1])))
                    a, i = last, i + 1
            values = texts.to_pylist() if changed else None
            for i, spans in changed.items():
                pieces, here = [], int(bounds[i])
                for a, b in spans:
                    pieces.append(raw[here:a])
                    here = b
                values[i] = b"".join([*pieces, raw[here:bounds[i + 1]]]).decode("utf-8")
            yield part.set_column(at, part.schema.field(at),
                                  pa.array(values, texts.type)) if changed else part

    return documents.mapInArrow(cut, documents.schema)
