"""Random strings are told apart from ordinary long tokens."""

import os
import random
import string

import pytest

from travel_analytics.llm import secrets

ORDINARY = ["-" * 20, "=" * 72, "_" * 33, "/usr/local/share/applications/readme", "getElementsByClassName",
            "max_number_of_retries_per_request", "internationalization", "2024-01-31/2024-02-29",
            "src/main/resources/messages_en", "AbstractUserRepositoryFactory", "MAX_CONNECTION_TIMEOUT_SECONDS",
            "data/2024/01/31/part-00001", "well-known-and-often-used", "counterrevolutionaries"]


@pytest.fixture(scope="module")
def model(spark):
    # Prose made up for the test.
    text = ("get the elements by class name and set the maximum number of retries for each request to the user "
            "repository when the connection to the application data fails because messages are often used in "
            "local resources and international readers share the main source part with abstract factory parts ")
    draw = random.Random(1)
    words = text.split()
    return secrets.fit(spark.createDataFrame([(" ".join(draw.choices(words, k=300)),) for _ in range(40)], "text string"))


def test_ordinary_tokens_stay(spark, model):
    text = "\n".join(f"see {token} there" for token in ORDINARY)
    clean = secrets.redact(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert clean.text == text


def test_drawn_keys_are_found(spark, model):
    # Credentials made up for the test.
    draw = random.Random(9)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(24, 60))) for _ in range(400)]
    rows = spark.createDataFrame([(i, f"é {key} x") for i, key in enumerate(keys)], "doc_id long, text string")
    found = [r for r in secrets.scan_secrets(rows, model).collect() if any(
        (s.kind, s.start, s.end) == ("random", 2, 2 + len(keys[r.doc_id])) for s in r.spans)]
    assert len(found) >= 0.98 * len(keys)


def test_stored_documents_hold_few_random_strings(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {texts[r.doc_id][s.start:s.end] for r in secrets.scan_secrets(docs, secrets.fit(docs)).collect()
             for s in r.spans if s.kind == "random"}
    assert all(any(c.isdigit() for c in token) for token in found), found
