"""Secret scan: known patterns, and random strings told apart by character Markov models.

Two models hold how likely each character follows another in random strings and
in ordinary identifiers.  A long token whose characters are likelier under the first
is reported even where no pattern names it.  Both are trained from labelled samples:
drawn strings, and words of the corpus, alone and joined as in paths, variable names
and the like.  How much likelier a token has to be is set with samples that were held
out.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of

# Kinds of spans in the order in which they are listed where they begin together.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 12, 18, 16, 20

_SIGNS = string.ascii_letters + string.digits + "+/_=-"
_TOKEN = np.isin(np.arange(256), [ord(c) for c in _SIGNS])
_HEX = np.isin(np.arange(256), [ord(c) for c in "0123456789abcdef"])
# Each character's row in the models; 0 stands for the border of a token and for other characters.
_CODE = np.zeros(256, np.int64)
_CODE[[ord(c) for c in _SIGNS]] = np.arange(1, len(_SIGNS) + 1)

# Small letters, capitals, digits, signs and the border.
_KIND = np.array([4, *([0] * 26), *([1] * 26), *([2] * 10), *([3] * 5)])
_KINDS = np.eye(5)[_KIND]

# Ordinary words are the most frequent ones of so many documents at most.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 4000, 20_000

# Samples of each label that are drawn.
SAMPLES = 6000

# A token is random when it is so much likelier, in natural logarithms a character; more where
# held-out ordinary samples need it, of which this share may be reported.
MIN_RATIO, FALSE_ALARMS = 0.3, 0.0005


class Model(NamedTuple):
    """The log-likelihood ratio of each pair of characters, and the least mean of a random token."""

    ratios: np.ndarray
    least: float


def _counts(tokens: list[bytes]) -> np.ndarray:
    """How often each character follows another."""
    codes = _CODE[np.frombuffer(b"\0" + b"\0".join(tokens) + b"\0", np.uint8)]
    size = len(_SIGNS) + 1
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)


def ratio(token: bytes, ratios: np.ndarray) -> float:
    """How much likelier a token is as a random string, a character."""
    codes = _CODE[np.frombuffer(token, np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def train(random: list[bytes], ordinary: list[bytes]) -> Model:
    """Learn from labelled samples; every fifth ordinary one only sets the threshold."""
    def likelihood(counts: np.ndarray) -> np.ndarray:
        # A sixth of each estimate comes from the kinds of the characters, for pairs that the samples lack.
        single = counts.sum(axis=0) + 0.5
        kinds = _KINDS.T @ counts @ _KINDS + 0.5
        expected = (kinds / kinds.sum(axis=1, keepdims=True))[_KIND][:, _KIND] * single / (single @ _KINDS)[_KIND]
        counts = counts + (5 + counts.sum(axis=1, keepdims=True) / 5) * expected
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    ratios = likelihood(_counts(random)) - likelihood(_counts([t for i, t in enumerate(ordinary) if i % 5]))
    held_out = [ratio(t, ratios) for t in ordinary[::5] if len(t) >= MIN_RANDOM]
    return Model(ratios, max(MIN_RATIO, float(np.quantile(held_out or [0.0], 1 - FALSE_ALARMS)) + 0.05))


def ordinary_tokens(words: list[str], count: int, draw: Random) -> list[bytes]:
    """Words joined as in names of variables and files, and dates, numbers and rulers."""
    def date() -> str:
        return f"{draw.randint(1990, 2039)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"

    def joined(sign: str, change=str) -> str:
        return sign.join(change(draw.choice(words)) for _ in range(draw.randint(2, 6)))

    kinds = [lambda: joined("_"), lambda: joined("-"), lambda: joined("/"), lambda: "/" + joined("/"),
             lambda: joined("", str.capitalize), lambda: draw.choice(words) + joined("", str.capitalize),
             lambda: joined("_", str.upper), lambda: joined("_") + str(draw.randint(0, 999)),
             lambda: joined("/") + "/" + date() + "/" + joined("_"), lambda: joined("=")] if words else []
    kinds += [lambda: draw.choice("-=_+/") * draw.randint(20, 80), lambda: date() + "T" + date()[5:] + "-0000",
              lambda: joined("-", lambda _: date()) if words else date() * 2,
              lambda: draw.choice(["0", "1", "x", "A", "-=", "=-", "_-"]) * draw.randint(20, 60)]
    return [draw.choice(kinds)().encode("ascii", "ignore") for _ in range(count)]


def fit(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Train on drawn random strings and the words of a bounded sample of `documents`.

    Null and empty texts add nothing; without any words only dates, numbers and
    rulers are ordinary.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches):
            data, bounds = words_of.utf8(part.column(0))
            start, end = words_of.runs(data, bounds, _TOKEN)
            raw = data.tobytes()
            # Words hold letters only; what has digits may be a secret itself.
            count = Counter(w for a, b in zip(start.tolist(), end.tolist())
                            if 2 < b - a < MIN_RANDOM and (w := raw[a:b]).isalpha())
            yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in count], pa.string()),
                                              "n": pa.array(count.values(), pa.int64())})

    rows = documents.count()
    chosen = documents.select("text").sample(min(1.0, sample_documents / max(1, rows)), 7)
    words = [r.word for r in chosen.mapInArrow(split, "word string, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(SAMPLE_WORDS).collect()]
    draw = Random(7)
    alphabets = [string.ascii_letters + string.digits, _SIGNS, string.ascii_uppercase + string.digits,
                 string.ascii_lowercase + string.digits]
    random = ["".join(draw.choices(alphabets[i % 4], k=32)).encode() for i in range(SAMPLES)]
    return train(random, [w.encode() for w in words] + ordinary_tokens(words, SAMPLES, draw))


def find_spans(part: pa.Array, model: Model) -> list[list[tuple]]:
    """For each text its spans (start, kind, end), in code points, sorted."""
    data, bounds = words_of.utf8(part)
    raw = data.tobytes()
    found: list[list[tuple]] = [[] for _ in range(len(part))]

    def texts_of(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, places, side="right") - 1

    def add(i: int, kind: str, a: int, b: int) -> None:
        """A span of bytes; in most texts before it every byte is a character."""
        first = int(bounds[i])
        begin = len(raw[first:a].decode("utf-8"))
        found[i].append((begin, KINDS.index(kind), begin + len(raw[a:b].decode("utf-8"))))

    start, end = words_of.runs(data, bounds, _HEX)
    long = end - start >= MIN_HEX
    for i, a, b in zip(texts_of(start[long]).tolist(), start[long].tolist(), end[long].tolist()):
        add(i, "hex", a, b)
    # Only texts with a colon or an equals sign can hold an assignment, only those with AKIA a key.
    for i in np.unique(texts_of(np.flatnonzero((data == 0x3A) | (data == 0x3D)))).tolist():
        text = raw[bounds[i]:bounds[i + 1]].decode("utf-8")
        found[i] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                     if m.end(2) - m.start(2) >= MIN_ASSIGN]
    at = raw.find(b"AKIA")
    while at >= 0:
        i = int(texts_of(np.array([at]))[0])
        text = raw[bounds[i]:bounds[i + 1]].decode("utf-8")
        found[i] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)
                     if m.end() - m.start() >= MIN_ACCESS]
        at = raw.find(b"AKIA", int(bounds[i + 1]))
    start, end = words_of.runs(data, bounds, _TOKEN)
    long = end - start >= MIN_RANDOM
    start, end = start[long], end[long]
    if len(start):
        codes = _CODE[data]
        total = np.zeros(len(data) + 1)
        np.cumsum(model.ratios[codes[:-1], codes[1:]], out=total[1:-1])
        likelier = (total[end - 1] - total[start]) / (end - start - 1) >= model.least
        for i, a, b in zip(texts_of(start[likelier]).tolist(), start[likelier].tolist(),
                           end[likelier].tolist()):
            add(i, "random", a, b)
    return [[(a, KINDS[k], b) for a, k, b in sorted(spans)] for spans in found]


def scan_secrets(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and spans (start, kind, end, in code points) of every text.

    Null and empty texts have none.  Repeated rows stay as often as they occur.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for part in words_of.slices(batches):
            spans = [[{"start": a, "kind": k, "end": b} for a, k, b in own]
                     for own in find_spans(part.column(1), model)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(scan, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, "
                                    "spans array<struct<start: long, kind: string, end: long>>")


def redact(documents: DataFrame, model: Model, mark: str = "[secret]") -> DataFrame:
    """Replace every found span of the column text by `mark`; all rows and columns stay, and null texts too."""
    def clean(text: str | None, spans: list[tuple]) -> str | None:
        parts, last = [], 0
        for a, _, b in spans:
            if a >= last:
                parts += [text[last:a], mark]
            last = max(last, b)
        return "".join([*parts, text[last:]]) if spans else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words_of.slices(batches):
            at = part.schema.get_field_index("text")
            texts = part.column(at)
            cleaned = [clean(t, s) for t, s in zip(texts.to_pylist(), find_spans(texts, model))]
            yield part.set_column(at, part.schema.field(at), pa.array(cleaned, texts.type))

    return documents.mapInArrow(replace, documents.schema)
