"""Byte-level BPE: encode texts with a given table of ranks, and decode the ids.

Texts are cut into words by the split pattern of the vocabulary.  Each distinct
word of the corpus is encoded once (see `wordwise`), by a fold of Spark's
higher-order functions over its bytes: every step joins the neighbouring pieces
whose union has the lowest rank in a literal map.  Decoding concatenates the
pieces of the ids.  Bytes are written as two hexadecimal digits within the
expressions.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of
from travel_analytics.llm.wordwise import encode_words

# The rank map is an array of small maps; a piece's checksum says which one it is in.
MAPS = 1 << 14

# In the fold over a word, a number is a rank times PLACES plus a place; pairs without a rank have NO_PAIR.
PLACES, NO_PAIR = 1 << 32, 1 << 30

# Words of more bytes are encoded with a heap instead of the fold.
LONG_WORD = 200

# The parts of a letter run that stay with an apostrophe before it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a line for each piece, its bytes in base 64 and its id."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines.read().splitlines())}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, points):
            a, b = ord(m[0][0]), ord(m[0][-1])
            kinds[a:b + 1] = kind
    return kinds


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts as the vocabulary's split pattern does.

    Returns the bytes of all texts, where each word begins and ends in them, and
    the index of each text's first word.  A word is a run of letters, of numbers
    or of other signs, each with one space before it if there is one; white space
    before that is a word of its own, and so are the endings of contractions.
    """
    data, bounds = words_of.utf8(texts)
    n = len(data)
    if not n:
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    kind, count = _kinds()[codes], len(codes)
    fresh = np.zeros(count + 1, bool)  # where a text begins or ends
    fresh[np.searchsorted(place, bounds)] = True
    begins = fresh[:count].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last white space before something else is apart; a space there belongs to what follows.
    last = np.zeros(count, bool)
    last[:-1] = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~fresh[1:count]
    after_space = np.zeros(count, bool)
    after_space[1:] = last[:-1] & (codes[:-1] == 0x20)
    starts = (begins & ~after_space) | last
    # An apostrophe alone between texts or words, directly before letters.
    quote = np.flatnonzero((codes[:-1] == 0x27) & starts[:-1] & (kind[1:] == _LETTER) & ~fresh[1:count])
    for q in quote.tolist():
        ending = codes[q + 1:q + 3].astype(np.int64).tolist()
        for part in CONTRACTIONS:
            k = len(part)
            if ending[:k] == [ord(c) for c in part] and (k == 1 or (kind[q + 2] == _LETTER and not fresh[q + 2])):
                starts[q + 1] = False
                if q + 1 + k < count:
                    starts[q + 1 + k] = True
                break
    at = place[starts]
    return data, at, np.append(at[1:], n), np.searchsorted(at, bounds)


def _rank_maps(ranks: dict[bytes, int]) -> Column:
    maps: list[dict[str, int]] = [{} for _ in range(MAPS)]
    for piece, rank in ranks.items():
        key = piece.hex().upper()
        maps[zlib.crc32(key.encode()) % MAPS][key] = rank
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def _with_value(value: Column, use) -> Column:
    """Compute `value` once and use it several times."""
    # A fold over nothing: its last step gets the first value.
    return F.aggregate(F.array().cast("array<int>"), value, lambda found, _: found, use)


def encode_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a word of at least one byte, given as hexadecimal digits (an array of integers)."""
    # The plan holds the rank map once, however often the fold looks at it.
    return _with_value(_rank_maps(ranks), lambda maps: _merged_word(word, maps))


def _merged_word(word: Column, maps: Column) -> Column:
    """Fold over an array with one number a piece: where the piece begins, below the rank of
    the piece joined with the next one.  So the least number names the pair to be joined.

    A null stands before the first piece and the end of the word behind the last one.
    """
    def rank(piece: Column) -> Column:
        return F.get(maps, (F.crc32(piece.cast("binary")) % MAPS).cast("int"))[piece]

    def begin(pieces: Column, at: Column) -> Column:
        return F.get(pieces, at).bitwiseAND(PLACES - 1).cast("int")

    def pair(first: Column, end: Column) -> Column:
        return F.coalesce(rank(F.substring(word, first, end - first)), F.lit(NO_PAIR)).cast("long") * PLACES + first

    def join(pieces: Column, at: Column) -> Column:
        """Join the pair at `at`, and rank it with the pieces before and behind it."""
        return F.concat(
            F.slice(pieces, F.lit(1), at - 1),
            F.array(_with_value(begin(pieces, at - 1), lambda first: pair(first, begin(pieces, at + 2))),
                    _with_value(begin(pieces, at), lambda first: pair(first, begin(pieces, at + 3)))),
            F.slice(pieces, at + 3, digits))

    def step(pieces: Column, _: Column) -> Column:
        return _with_value(F.array_min(pieces), lambda low: F.when(low >= NO_PAIR * PLACES, pieces).otherwise(
            _with_value((F.array_position(pieces, low) - 1).cast("int"), lambda at: join(pieces, at))))

    digits = F.length(word)
    start = F.concat(
        F.array(F.lit(None).cast("long")),
        F.transform(F.sequence(F.lit(1), digits - 1, F.lit(2)),
                    lambda first: pair(first, F.when(first + 3 <= digits, first + 4))),
        F.array(F.lit(NO_PAIR * PLACES + 1) + digits))
    merged = F.aggregate(
        F.sequence(F.lit(4), F.greatest(digits, F.lit(4)), F.lit(2)), start, step,
        lambda pieces: F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 2), lambda _, i: _with_value(
            begin(pieces, i + 1), lambda first: rank(F.substring(word, first, begin(pieces, i + 2) - first)))))
    return _with_value(rank(word), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(merged))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word, with a heap of pairs: for long words, which the fold would copy at every step."""
    end = list(range(1, len(word) + 1))  # where the piece that begins at a place ends; 0 if none does
    before = list(range(-1, len(word)))
    pairs = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, first, last = heapq.heappop(pairs)
        middle = end[first]
        if not middle or middle == len(word) or end[middle] != last:
            continue  # one of the two was joined with another piece meanwhile
        end[first], end[middle], before[last] = last, 0, first
        for a, b in ((before[first], last), (first, end[last] if last < len(word) else 0)):
            if a >= 0 and b and (rank := ranks.get(word[a:b])) is not None:
                heapq.heappush(pairs, (rank, a, b))
    return [ranks[word[i:e]] for i, e in enumerate(end) if e]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and tokens (an array of ids) of every whole text.

    `documents` has doc_id and text; other columns are ignored.  Null and empty
    texts have no tokens.  Special tokens are ordinary text.  Repeated rows stay
    as often as they occur.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def segment(words: list[str]) -> list[list[int]]:
        return [merge_long(word.encode(), shared.value) for word in words]

    def encode(word: Column) -> Column:
        return F.when(F.octet_length(word) <= LONG_WORD,
                      _with_value(F.hex(word), lambda digits: encode_word(digits, ranks)))

    return encode_words(documents, split_words, segment, encode)


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of an array of ids: the pieces of the vocabulary, one behind the other."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return decode_pieces(tokens, pieces)


def decode_pieces(tokens: Column, pieces: list[bytes]) -> Column:
    """The pieces that an array of ids names, one behind the other, as bytes."""
    table = F.from_json(F.lit(json.dumps([piece.hex() for piece in pieces])), "array<string>")
    return F.unhex(F.array_join(F.transform(tokens, lambda t: F.get(table, t)), ""))
