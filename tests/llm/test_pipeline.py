"""The corpus pipeline from documents to tokens."""

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_pipeline_keeps_clean_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.schema.names == documents.schema.names
        kept.append(docs.count())
    assert documents.count() >= kept[0] >= kept[1] == kept[2] == kept[3] > 0.8 * documents.count()
    result = corpus_pipeline.run(spark, base).collect()
    assert len(result) == kept[-1] and all(r.n_tokens == len(r.tokens) for r in result)


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the quick brown fox", None), (2, None, None), (3, "12 !?", None), (None, "a lazy dog", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for some in (docs, docs.drop("lang")):
        kept = corpus_pipeline.identify_language(spark, some, "").collect()
        assert {r.text for r in kept} == {"the quick brown fox", "a lazy dog"}


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the weather was nice and they went there with the others",
             "fr": "il faisait beau et ils sont partis avec les autres où était le château"}
    rows = [(i, f"{texts[k]} {i}", k) for i, k in enumerate(["en", "fr"] * 40)]
    docs = spark.createDataFrame([*rows, (100, texts["fr"], None), (101, texts["en"], None)], SCHEMA)
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert got == {i: k for i, _, k in rows} | {100: "fr", 101: "en"}


def test_repeated_rows_stay_once(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, "en"), (1, text, "en"), (2, text + " more", "en"), (3, "another text", "en"),
            (4, " ", None), (4, " ", None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4, 4]
