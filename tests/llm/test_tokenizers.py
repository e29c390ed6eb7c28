"""Both tokenizers against their libraries."""

import base64
import hashlib
import os
import random

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from travel_analytics.llm import pieces, queries, tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, slice int, words string, part int"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    odd = [None, "", " ", "   ", "\n", "a", " a", "a ", "  two  spaces  ", "▁", "a▁b ▁▁c", "tab\tand\r\nline ",
           "Ünï cödé 日本 😀 ① it's they're x'll 'sx", "　wide\xa0space", "<s> </s> <0x41> <|endoftext|>", "\0nul", "\1\2 \0 \1\3 \1\0\3 \0\0",
           "a" * 5000, "ab" * 700, "".join(draw.choices("etaoinshrdlu", k=3000)), " " * 3000 + "x",
           "-" * 300, "é" * 150]
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(300)]
    return list(enumerate([*odd, *odd, *(" ".join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(60))]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], SCHEMA).repartition(3)


def test_pieces_equal_the_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_model(path)
    encoded = pieces.encode_documents(docs, model)
    got = {r.doc_id: r for r in encoded.withColumn("back", pieces.decode(F.col("tokens"), model)).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        ids = library.encode(text or "")
        assert got[i].tokens == ids and bytes(got[i].back).decode() == library.decode(ids), text
    assert pieces.encode_documents(docs.where("doc_id < 0"), model).collect() == []


def test_byte_pairs_equal_the_library(spark, docs, texts):
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode_documents(docs, ranks)
    got = {r.doc_id: r for r in encoded.withColumn("back", tokens.decode(F.col("tokens"), ranks)).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        assert got[i].tokens == library.encode_ordinary(text or ""), text
        assert bytes(got[i].back).decode() == (text or "")
    assert tokens.encode_documents(docs.where("doc_id < 0"), ranks).collect() == []


def test_slices_take_less_room_than_the_texts(spark, monkeypatch):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(100_000)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words, k=1000)), 1, "x", 2) for i in range(200)],
                                 SCHEMA).coalesce(1)
    passed, plain = [], type(docs).mapInArrow

    def kept(*args):
        passed.append(plain(*args))
        return passed[-1]
    monkeypatch.setattr(type(docs), "mapInArrow", kept)
    pieces.encode_documents(docs, pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    slices = passed[0].toArrow()
    assert slices.nbytes < 0.8 * docs.select("text").toArrow().nbytes


def test_ids_leave_a_task_in_small_batches(spark, monkeypatch):
    plain = PandasCogroupedOps.applyInArrow

    def watched(groups, func, schema):
        def bounded(left, right):
            found = func(left, right)
            assert all(len(batch) <= 500 for batch in found.to_batches())
            return found
        return plain(groups, bounded, schema)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.range(3000, numPartitions=1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    got = {r.doc_id: bytes(r.back).decode() for r in tokens.encode_documents(docs, ranks).select(
        "doc_id", tokens.decode(F.col("tokens"), ranks).alias("back")).collect()}
    assert got == {i: f"text {i}" for i in range(3000)}


def test_long_words_end_soon():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    for word in ("a" * 100_000, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))):
        assert tokens.merge_long(word.encode(), ranks) == library.encode_ordinary(word)


def test_digests_equal_the_libraries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    where = os.environ["TOKENIZER_DIR"]
    pair = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=tokens.load_ranks(
        os.path.join(where, "byte_bpe_50k.tiktoken")))
    piece = sentencepiece.SentencePieceProcessor(model_file=os.path.join(where, "piece_bpe_32k.model"))
    for query, sign, encode, decode in ((queries.token_digests, " ", pair.encode_ordinary, pair.decode),
                                        (queries.piece_digests, ",", piece.encode, piece.decode)):
        rows = query(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            ids = encode(texts[r.doc_id])
            expected = [len(ids), *(hashlib.sha256(t.encode()).hexdigest()
                                    for t in (sign.join(map(str, ids)), decode(ids)))]
            assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == expected
