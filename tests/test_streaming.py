"""Stream jobs equal their batch forms across micro-batches and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from travel_analytics.operators import digests, probes
from travel_analytics.sources.outputs import append_new, read_appended
from travel_analytics.sources.tables import read_table
from travel_analytics.streaming import digests as stream_digests
from travel_analytics.streaming import ingest as stream_ingest


def _land(table_path, folder, first, last, parts):
    """Write rows [first, last) of a table, ordered by seq, as `parts` files into `folder`."""
    table = pq.read_table(table_path).sort_by("seq").slice(first, last - first)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    start = len(os.listdir(folder))
    for i, offset in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(offset, step), os.path.join(folder, f"part-{start + i:05d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _count(path):
    return pq.read_metadata(path).num_rows


def test_ingest_stream_equals_batch_with_restart(spark, sf0001, scratch_dir):
    src = os.path.join(sf0001, "probe_responses.parquet")
    n = _count(src)
    landed, ckpt = f"{scratch_dir}/landed", f"{scratch_dir}/ckpt"
    routes = read_table(spark, sf0001, "routes")
    log, quarantine = f"{scratch_dir}/log", f"{scratch_dir}/quarantine"
    _land(src, landed, 0, n // 2, 3)
    stream_ingest.start_ingest(spark, landed, routes, log, quarantine, ckpt, 1).awaitTermination()
    # Stop, then more files land (including a redelivery of already ingested rows).
    _land(src, landed, n // 2 - 50, n, 3)
    stream_ingest.start_ingest(spark, landed, routes, log, quarantine, ckpt, 1).awaitTermination()
    responses = read_table(spark, sf0001, "probe_responses")
    accepted, rejected = probes.ingest_probe_responses(responses, routes), probes.probe_rejects(responses)
    assert _rows(read_appended(spark, log, accepted.schema)) == _rows(accepted)
    assert _rows(read_appended(spark, quarantine, rejected.schema)) == _rows(rejected)


def test_append_reads_only_its_own_dates(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "seq long, date string")

    log = f"{scratch_dir}/log"
    append_new(rows((1, "2025-03-04"), (2, "2025-04-01"), (3, None)), log)
    append_new(rows((1, "2025-03-04"), (4, "2025-03-05"), (3, None)), log)
    assert _rows(read_appended(spark, log, rows().schema).na.fill("-")) == [
        (1, "2025-03-04"), (2, "2025-04-01"), (3, "-"), (4, "2025-03-05")]
    # A month that no row to append falls in may even be unreadable.
    for name in os.listdir(f"{log}/stored_month=202504"):
        with open(f"{log}/stored_month=202504/{name}", "wb") as file:
            file.write(b"not parquet, made up for the test")
    append_new(rows((1, "2025-03-04"), (5, "2025-03-04")), log)
    march = spark.read.parquet(f"{log}/stored_month=202503")
    assert _rows(march.select("seq")) == [(1,), (4,), (5,)]


@pytest.mark.parametrize("length", [1, 2, 3])
def test_digest_stream_equals_batch_with_restart(spark, sf0001, scratch_dir, length):
    src = os.path.join(sf0001, "traffic_log.parquet")
    n = _count(src)
    landed, ckpt, outbox = f"{scratch_dir}/landed", f"{scratch_dir}/ckpt", f"{scratch_dir}/outbox"
    _land(src, landed, 0, n // 3, 2)
    stream_digests.start_digests(spark, landed, outbox, ckpt, 1, length=length).awaitTermination()
    # Later files repeat some rows that were seen before.
    _land(src, landed, n // 3 - 20, n, 2)
    stream_digests.start_digests(spark, landed, outbox, ckpt, 1, length=length).awaitTermination()
    batch = digests.probe_digests(read_table(spark, sf0001, "traffic_log"), length=length)
    assert _rows(stream_digests.read_outbox(spark, outbox)) == _rows(batch)
