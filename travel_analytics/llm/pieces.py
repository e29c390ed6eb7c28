"""SentencePiece encoding and decoding with a given model.

The library writes a mark for every space and one before the text.  When no piece
of the vocabulary has a mark behind another sign, no piece crosses the beginning
of a run of marks.  So every marked word, the marks with what follows them, can be
segmented alone: each distinct one of the corpus once, see `wordwise`.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyarrow import fs
from pyspark.sql import Column, DataFrame

from travel_analytics.llm import text as words_of
from travel_analytics.llm.tokens import decode_pieces
from travel_analytics.llm.wordwise import encode_words

MARK = "▁"


def load_model(path: str) -> bytes:
    """Read a model file; its pieces must not cross the beginning of a run of marks."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as file:
        model = file.read()
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        raise ValueError("this model has pieces that go on behind a mark")
    # Texts that come back changed would be normalised across the words.
    for text in (" a  b ", "①é ﬁ\tx\n"):
        if processor.decode(processor.encode(text)) != text:
            raise ValueError("this model changes texts before it segments them")
    return model


@lru_cache(maxsize=1)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def split_marked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, each with a space before it, at the beginning of every run of spaces.

    A mark that stands in a text itself counts as a space, as in the library.
    """
    spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
    spaced = pc.if_else(pc.equal(spaced, ""), spaced, pc.utf8_replace_slice(spaced, 0, 0, " "))
    data, bounds = words_of.utf8(spaced)
    inside = data != 0x20
    starts = ~inside
    starts[1:] &= inside[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(starts)
    return data, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, bounds)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id and tokens (an array of ids) of every whole text, without begin and end ids.

    `documents` has doc_id and text; other columns are ignored.  Null and empty
    texts have no tokens.  Repeated rows stay as often as they occur.
    """
    def segment(words: list[str]) -> list[list[int]]:
        processor = _processor(model)
        mark = [processor.piece_to_id(MARK)]
        # The library puts a mark before each text, which is the word's first one.
        return [ids or mark for ids in processor.encode([word[1:] for word in words], num_threads=1)]

    return encode_words(documents, split_marked, segment)


def decode(tokens: Column, model: bytes) -> Column:
    """The bytes of an array of ids: pieces one behind the other, marks as spaces, without the first mark."""
    processor = _processor(model)
    pieces = []
    for i in range(processor.vocab_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            pieces.append(bytes([int(piece[3:-1], 16)]))
        elif processor.is_control(i):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(MARK, " ").encode())
    whole = decode_pieces(tokens, pieces)
    return whole.substr(2, 2**31 - 1)
