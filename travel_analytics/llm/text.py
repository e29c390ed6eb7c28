"""Vectorised word splitting and hashing over Arrow text columns.

Tasks that need whole-text word sequences (shingles, phrase windows, character
statistics) share these helpers.  They work on the UTF-8 bytes of many texts at
once with numpy, in slices of bounded size, so memory does not grow with the
partition.  Null texts count as empty.

Word hashes are 64 bits wide; two different words or shingles are taken for
equal with a probability of about 2^-64 a pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_MULTIPLIER_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# Byte classes.  Every byte of a non-ASCII character is 0x80 or more.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_WHITE_SPACE = ~WHITE_SPACE
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

# Lower-cases A-Z only.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# What each byte adds to a hash, with A-Z like a-z and with every byte told apart.
_ANY_CASE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
EXACT_CASE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers and those of its inverse, modulo 2^64, for 2^bits positions."""
    both = []
    for base in (_MULTIPLIER, _MULTIPLIER_INVERSE):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset at which each begins (and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks.  What they keep for later use would stand
    beside the memory that Spark needs for the next stage.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most `most` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
        give_back_memory()


def runs(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each longest run of bytes for which `member` (256 booleans) holds begins and ends.

    A run never goes over the bounds between two texts.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = member[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               values: np.ndarray = _ANY_CASE) -> np.ndarray:
    """The hash of each run of bytes, A-Z lower-cased unless `values` is EXACT_CASE."""
    n = len(data)
    power, inverse = _powers(max(10, int(n).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def words(texts: pa.Array, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts in order, and the index of each text's first word.

    A word is a longest run of `member` bytes.  The last index is the number of words.
    """
    data, bounds = utf8(texts)
    start, end = runs(data, bounds, member)
    return run_hashes(data, start, end), np.searchsorted(start, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive words, text borders disregarded."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[k:k + count]
    return mix(total)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element of concatenated groups, the index of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
