"""Continuous ingest of landed probe replies into the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from travel_analytics.operators.probes import ingest_probe_responses, probe_rejects
from travel_analytics.sources.outputs import append_new


def start_ingest(spark: SparkSession, source_dir: str, routes: DataFrame, log_path: str,
                 quarantine_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Score replies as they land, append log rows and quarantine rejects.

    Every micro-batch appends only seqs the log (or quarantine) does not
    hold yet, so a redelivered reply or a batch replayed after a restart
    adds nothing twice; the checkpoint records which files were consumed.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new(ingest_probe_responses(batch, routes), log_path)
        append_new(probe_rejects(batch), quarantine_path)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
