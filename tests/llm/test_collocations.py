"""Collocations against counting all phrases in Python."""

import os
import random
import re
from collections import Counter

import pytest

from travel_analytics.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, n long, cell string, words int"


def expected(rows, support, most):
    """(lang, rank, phrase, a, l, r, n, score) by the plain rule."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        within = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= own[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p in within:
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("most", [7, 2000])
def test_invented_texts(spark, monkeypatch, most):
    draw = random.Random(3)
    names = ["new york", "New\tYork  city", "été à Paris", "the", "of the", "a", "x.y", "end!", "the end", "one\ntwo", "ß"]
    rows = [(" ".join(draw.choices(names, k=draw.randint(1, 60))), draw.choice(["en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "de"), (" . ,", None), ("same words here again " * 200, "es"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, k, 1, "c", 2) for i, (t, k) in enumerate(rows)], SCHEMA).repartition(3)
    monkeypatch.setattr(collocations, "COUNTED", 1000)
    monkeypatch.setattr(collocations, "CANDIDATES", 50)
    monkeypatch.setattr(collocations, "GROUP_WORDS", 100)
    found = collocations.collocations(collocations.frequent_phrases(docs, support=20))
    got = collocations.first_of_each_language(found, most)
    assert sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got.collect()) == expected(
        rows, 20, most)


def test_counts_take_less_room_than_the_texts(spark, monkeypatch):
    draw = random.Random(5)
    names = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(names, k=1000)), "en", 1, "c", 2) for i in range(300)],
                                 SCHEMA).repartition(2)
    passed, plain = [], type(docs).mapInArrow

    def kept(*args):
        passed.append(plain(*args))
        return passed[-1]
    monkeypatch.setattr(type(docs), "mapInArrow", kept)
    collocations.frequent_phrases(docs, support=20)
    assert len(passed) == 5
    assert sum(table.toArrow().nbytes for table in passed) < docs.select("text").toArrow().nbytes


def test_no_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(collocations.frequent_phrases(none)).collect() == []


def test_scores_beyond_64_bits(spark):
    big = 3 * 10 ** 12
    rows = [("en", "a b", 2, big, 10 ** 15), ("en", "a", 1, big + 1, 10 ** 15), ("en", "b", 1, big + 7, 10 ** 15)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long, total long")
    assert collocations.collocations(phrases).first().score == 1000 * big * 10 ** 15 // ((big + 1) * (big + 7))


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.text, r.lang) for r in spark.read.parquet(folder + "/documents.parquet").collect()]
    got = [tuple(r) for r in queries.phrase_collocations(spark, folder).collect()]
    assert sorted(got) == expected(rows, 100, 2000)
