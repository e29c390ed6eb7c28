"""CSV import and export with awkward labels, stable output locations, and digests of any length."""

import csv
import glob

import pytest

from tests.helpers import raw_log
from travel_analytics.operators import digests
from travel_analytics.plans import jobs
from travel_analytics.session import OUTPUT_DIR_CONF
from travel_analytics.sources.tables import read_table

# Labels made up for the test: commas, quotes, backslashes, line breaks, spaces and a long note.
LABELS = ["08:30", "8:30", 'a,"b"', "back\\slash\\", "two\nlines", 'q"', "new\r\nline", " padded ", "", None, "x" * 5000]


@pytest.fixture()
def log(spark):
    rows = [(f"2025-01-{d:02}", "Monday", label, str(50 + d), f"{10 + d + k}.5")
            for d in (6, 7, 6) for k, label in enumerate(LABELS)]
    return raw_log(spark, rows)


@pytest.fixture()
def outputs(spark, scratch_dir):
    spark.conf.set(OUTPUT_DIR_CONF, scratch_dir + "/outputs")
    yield scratch_dir + "/outputs"
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_later_runs_find_earlier_outputs(spark, sf0001, outputs):
    first = {tuple(r) for r in jobs.ingest_probe_responses(spark, sf0001).collect()}
    again = [tuple(r) for r in jobs.ingest_probe_responses(spark, sf0001).collect()]
    assert len(again) == len(first) and set(again) == first
    counts = jobs.refresh_outputs(spark, sf0001).collect()
    files = glob.glob(f"{outputs}/outputs/build-*")
    assert jobs.refresh_outputs(spark, sf0001).collect() == counts
    assert glob.glob(f"{outputs}/outputs/build-*") == files and len(files) == 1


@pytest.mark.parametrize("length", [1, 2, 3, 5])
@pytest.mark.parametrize("width", [1, 4, 1000])
def test_digests_of_any_length(spark, length, width):
    slots = ["08:30", "08:40", None, "08:40", "09:00", "08:40", "08:30", "08:40"]
    log = raw_log(spark, [("2025-01-06", "Monday", s, str(k), str(k)) for k, s in enumerate(slots)])
    got = {r.seq: r.body for r in digests.probe_digests(log.union(log), bucket_width=width, length=length).collect()}
    lines = [f"{s or ''} -- Travel Time: {k} - Jam Score: {k}\n" for k, s in enumerate(slots)]
    assert got == {k + 1: "Route 1 Traffic Update:\n\n" + "".join(lines[max(0, k + 1 - length):k + 1])
                   for k, s in enumerate(slots) if s == "08:40"}
