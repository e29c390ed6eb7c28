"""Corpus operators against plain Python versions, on small rows built here."""

import collections
import hashlib
import math
import os
import random
import re
import string

import numpy as np
import pytest

from travel_analytics.llm import (fluency, languages, licenses, phrases, quality, secrets, similarity,
                                  tokens, vectors, warc)
from travel_analytics.llm.components import components

# Columns besides doc_id and text have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row int, keys string, score double, part string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sentence(draw, n, language="en"):
    parts = {"en": ["the", "ing", "th", "ow", "er", "ly"], "fr": ["eau", "é", "ai", "oi", "que", "ç"]}[language]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: long, short, null, empty, copies, near copies and one word repeated."""
    draw = random.Random(5)
    base = [sentence(draw, n) for n in (40, 60, 200, 3000)]
    near = base[1].split()
    near[30] = "changed"
    rows = [*base, " ".join(near), base[0], base[0].upper(), None, "", "  \n", "word", "two words", "two words",
            "same " * 300, "Ünï cödé 日本 😀 it's they're", base[2] + " " + base[1], base[3][:9000]]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k", 0.5, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    return rows


def test_license_phrases_and_changed_notices(spark, none):
    notice = dict((label, text) for text, label in licenses.NOTICES)["bsd"]
    changed = notice.replace("source and binary", "source, binary").replace("permitted", "allowed")
    rows = [(1, "Under the MIT License, or the Apache-License."), (2, None), (3, ""), (4, "mit"),
            (5, "--GNU General\nPublic License; gnu general public"), (6, "So: " + changed.upper()),
            (7, "mit license " * 50), (7, "mit license " * 50)]
    df = spark.createDataFrame([(i, t, 1, "k", 0.5, None) for i, t in rows], SCHEMA)
    result = licenses.scan_licenses(df).collect()
    assert len(result) == len(rows)
    got = {r.doc_id: r for r in result}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 2, 6, "apache,mit")
    assert (got[2].n_words, got[3].n_words, got[4].n_words, got[4].n_base, got[4].first_word) == (0, 0, 1, 0, None)
    assert (got[5].n_words, got[5].n_base, got[5].base_labels) == (7, 1, "gpl")
    assert (got[6].n_base, got[6].labels, got[6].base_labels) == (0, "bsd", "") and 0.6 <= got[6].score < 1
    assert (got[7].n_base, got[7].last_word) == (50, 98)
    assert licenses.scan_licenses(none).collect() == []


def test_repeated_words_of_a_notice_are_no_notice(spark):
    texts = ["you can " * 13, "free software " * 40, "in and or modify it " * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.labels, r.score) for r in licenses.scan_licenses(df).collect()] == [("", 0.0)] * 3


def test_quality_separates_shouting_from_prose(spark, none):
    draw = random.Random(1)
    rows = [(i, sentence(draw, 50) if i % 2 else "!!! ".join(sentence(draw, 50).upper().split()), i % 2)
            for i in range(200)]
    df = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, label int")
    stats = quality.document_statistics(df)
    model = quality.fit(stats.join(df.where("doc_id < 100").select("doc_id", "label"), "doc_id"))
    got = {r.doc_id: r.score for r in quality.score_quality(stats, model).collect()}
    assert len(got) == 202 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(100, 200)]) > 0.95
    empty = quality.document_statistics(none)
    unlearned = quality.fit(empty.selectExpr("stats", "1 as label"))
    assert quality.score_quality(empty, unlearned).collect() == []


def test_archives_return_every_page(spark):
    big = "<p>" + "copy é " * 400
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", big), (4, "http://d", None), (5, "x", ""),
            (6, "y", "small"), (7, "z", "small")] + [(i, f"u{i}", f"<b>{i}</b>" * 900) for i in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = by_id(warc.archive_pages(spark, pages), "page_id")
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = page in (1, 2)
        assert got[page].payload_digest == hashlib.sha1(payload).hexdigest()
        assert got[page].payload_bytes == len(payload)
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (got[page].payload is None) if revisit else (bytes(got[page].payload) == payload)
    assert warc.archive_pages(spark, pages.where("false")).collect() == []


def test_damaged_records_are_refused():
    record = warc._record(1, "http://a", b"abc", 3, hashlib.sha1(b"abc").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[1].endswith(b"abc")
    for damaged in (record[:-5] + record[-4:], record.replace(b"WARC-Date", b"Date"), record[8:]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_secrets_are_found_and_redacted(spark, none):
    # The credentials are made up for the test.
    key = "AKIA" + "Z7Q2" * 4
    rows = [(1, f"é Password: \"hunter2hunter2\" and {key}."), (2, None), (3, ""), (4, "token=short AKIA12"),
            (5, "id 0123456789abcdef0 "), (6, "x Xq9vT2kLw8ZrB4nM7cJ5pH3d y"), (7, "interoperability of thingamajigs"),
            (8, "api_key = secret: abcdefghijklmnop")]
    draw = random.Random(2)
    df = spark.createDataFrame([(i, t, 1, "k", 0.5, None) for i, t in rows], SCHEMA)
    prose = spark.createDataFrame([(sentence(draw, 500),) for _ in range(20)], "text string")
    model = secrets.fit(prose)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(df, model).collect()}
    text = dict(rows)
    assert [s for s in got[1] if s[0] != "random"] == [("assign", 2, 27), ("access", 33, 53)]
    assert got[2] == got[3] == got[4] == got[7] == []
    assert ("hex", 3, 20) in got[5] and text[6][got[6][0][1]:got[6][0][2]] == "Xq9vT2kLw8ZrB4nM7cJ5pH3d"
    assert got[8] == []
    clean = by_id(secrets.redact(df, model))
    assert key not in clean[1].text and clean[1].text.startswith("é [secret]") and clean[7].text == text[7]
    assert clean[2].text is None and clean[1].keys == "k"
    assert secrets.scan_secrets(none, secrets.fit(none)).collect() == []


def test_vectors_match_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(size=16) * 0.05).tolist(), i % 2) for i in range(600)]
    rows += [(i, centres[0].tolist(), 0) for i in range(600, 640)]
    odd = [(700, None, 0), (701, [0.0] * 16, 0), (702, [float("nan")] * 16, 0), (703, [None] * 16, 0),
           (704, centres[0].tolist(), None), (705, [1.0, 2.0], 0), (706, [2.0, 4.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    true = ((x @ x.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    for block in (vectors.BLOCK_VECTORS, 20):
        monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
        got = by_id(vectors.near_duplicate_vectors(df), "vec_id")
        links = np.array([got[i].n_links for i in range(640)])
        assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
        assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(700, 705))
        assert got[706].component_id == 705 and got[639].component_id == 0
    assert vectors.near_duplicate_vectors(df.where("false")).collect() == []


def test_vectors_with_a_common_direction_are_found(spark):
    rng = np.random.default_rng(5)
    common = np.eye(32)[0] * 3
    seeds = common + rng.normal(size=(600, 32)) / np.sqrt(32)
    seeds /= np.linalg.norm(seeds, axis=1, keepdims=True)
    step = rng.normal(size=seeds.shape)
    step -= (step * seeds).sum(axis=1, keepdims=True) * seeds
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    x = np.vstack([seeds, 0.981 * seeds + np.sqrt(1 - 0.981 ** 2) * step])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, "a", v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, rows[0]], "vec_id long, label string, embedding array<double>")
    got = [(r.vec_id, r.n_links) for r in vectors.near_duplicate_vectors(df).collect()]
    links = (x @ x.T >= 0.98).sum(axis=1) - 1
    assert len(got) == len(x) + 1
    assert all(n <= links[i] for i, n in got)
    assert sum(dict(got).values()) >= 0.98 * links.sum() > 1000


def test_fluency_does_not_depend_on_chunks(docs, none, monkeypatch):
    whole = by_id(fluency.score_fluency(docs))
    assert whole[8].n_words == whole[9].n_words == 0 and whole[8].log_score == 0 and len(whole) == 17
    assert all(r.log_score <= 0 for r in whole.values())
    monkeypatch.setattr(fluency, "CHUNK_BYTES", 3000)
    parts = by_id(fluency.score_fluency(docs))
    assert all(abs(parts[i].log_score - r.log_score) < 1e-6 for i, r in whole.items())
    assert fluency.score_fluency(none).collect() == []


def test_fluency_counts_all_other_documents(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcdefgh", k=draw.randint(1, 12)))) for i in range(20)]

    def grams(own):
        return collections.Counter(tuple(own[k - n:k]) for k in range(1, len(own) + 1) for n in range(min(k, 3) + 1))

    total = sum((grams(text.split()) for _, text in rows), collections.Counter())
    got = by_id(fluency.score_fluency(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        own, score = text.split(), 0
        rest = total - grams(own)
        for k in range(1, len(own) + 1):
            longest = min(k, 3)
            n = max((m for m in range(2, longest + 1) if rest[tuple(own[k - m:k])]), default=1)
            score += math.log(max(rest[tuple(own[k - n:k])], 0.5) / rest[tuple(own[k - n:k - 1])])
            score += math.log(0.4) * (longest - n)
        assert abs(got[i].log_score - score) < 1e-9


def test_tokens_equal_the_library_and_decode(docs, texts):
    import tiktoken
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode_documents(docs, ranks)
    got = by_id(encoded.select("doc_id", "tokens", tokens.decode(encoded.tokens, ranks).alias("raw")))
    for i, text in texts:
        assert got[i].tokens == library.encode_ordinary(text or ""), i
        assert bytes(got[i].raw) == (text or "").encode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_phrases_match_brute_force(spark, docs, texts, none):
    passage = " ".join(texts[2][1].split()[20:50])
    benchmark = [("a", passage), ("b", "two words"), ("c", None), ("d", "same " * 12), ("e", "Word"), ("f", "...")]
    table = spark.createDataFrame(benchmark, "item_id string, text string")
    got = by_id(phrases.find_phrases(docs, table))
    for i, text in texts:
        own, hit, items = words(text), set(), set()
        for name, phrase in benchmark:
            p = words(phrase)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == p[k:k + n]:
                        hit |= set(range(at, at + n))
                        items.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(items)), i
    cut = by_id(phrases.remove_phrases(docs, table))
    assert passage not in cut[3].text and cut[1].text == texts[0][1] and cut[8].text is None
    assert cut[12].text == cut[13].text == cut[11].text == ""
    assert phrases.find_phrases(none, table).collect() == []


@pytest.mark.parametrize("part", [2000, 3])
def test_near_duplicates_match_brute_force(docs, texts, none, monkeypatch, part):
    monkeypatch.setattr(similarity, "PART_DOCUMENTS", part)
    monkeypatch.setattr(similarity, "PIVOTS", 1 if part == 3 else 64)
    sets = {}
    for i, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similarity.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity.near_duplicates(none).collect() == []


def test_near_copies_of_shared_passages_meet_in_large_families(spark, monkeypatch):
    draw = random.Random(11)

    def own(n):
        return [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]

    # Every shingle of the two near copies stands in an earlier, shorter document that is unlike both.
    whole = own(16 * 30 + 4)
    rows = [(k, " ".join(own(50) + whole[30 * k:30 * k + 34] + own(50))) for k in range(16)]
    rows += [(20, " ".join(whole)), (21, " ".join(whole[:-30]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(similarity, "PART_DOCUMENTS", 3)
    for sketches in (8000, 6):
        monkeypatch.setattr(similarity, "PART_SKETCHES", sketches, raising=False)
        got = by_id(similarity.near_duplicates(df))
        assert {i: r.component_id for i, r in got.items()} == {i: min(i, 20) for i, _ in rows}


def test_languages_are_told_apart_on_held_out_texts(spark, none):
    draw = random.Random(4)
    rows = [(i, sentence(draw, 3 + i % 40, "en" if i % 2 else "fr"), "en" if i % 2 else "fr") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(df.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 !?", None)], df.schema)
    got = by_id(languages.identify(df.union(odd), model))
    assert np.mean([got[i].language == got[i].lang for i in range(200, 300)]) > 0.95
    assert all(got[i].language == "und" and got[i].language_score == 0 for i in (900, 901))
    unlearned = languages.fit(none.selectExpr("text", "text as lang"))
    assert languages.identify(none, unlearned).collect() == []


@pytest.mark.parametrize("at_once", [0, 5, 1000])
def test_components_of_chains_and_stars(spark, monkeypatch, at_once):
    monkeypatch.setattr("travel_analytics.llm.components.TASK_LINKS", at_once)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(100, 140)] + [(201, 200), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert collections.Counter(got.values()) == {0: 51, 100: 40, 200: 2}
