"""Digest messages emitted as log rows stream in.

Beside the digests the stream keeps the last rows of each route, by seq.  They
join the next micro-batch, so a trigger row whose predecessors arrived earlier
still gets its digest without re-reading the log.  Both are written to a folder
named after the micro-batch, which a replay after a restart writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from travel_analytics.config import DIGEST_ROWS
from travel_analytics.operators.digests import probe_digests
from travel_analytics.sources.outputs import list_folders, write_parquet

ROW_SCHEMA = "route_id bigint, seq bigint, day string, departure string, travel_time string, jam_score string"
ROW_COLUMNS = ("route_id", "seq", "day", "departure", "travel_time", "jam_score")


def _number(folder: str) -> int:
    return int(folder.split("/batch=")[-1].split("/")[0])


def last_rows_before(spark: SparkSession, outbox_path: str, batch_id: int) -> DataFrame:
    """Each route's last rows as the micro-batch before `batch_id` left them."""
    complete = [f.removesuffix("/_SUCCESS") for f in list_folders(spark, f"{outbox_path}/last_rows/batch=*/_SUCCESS")]
    earlier = [f for f in complete if _number(f) < batch_id]
    if not earlier:
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).parquet(max(earlier, key=_number))


def add_digests(new_rows: DataFrame, batch_id: int, outbox_path: str, length: int = DIGEST_ROWS) -> None:
    """Write the digests of one micro-batch's trigger rows, and the last rows for the next one.

    Rows at or below the last seen seq of their route are replays and are skipped.
    """
    spark = new_rows.sparkSession
    last = last_rows_before(spark, outbox_path, batch_id)
    # One row per route; adaptive execution broadcasts it when small and splits a busy route when not.
    seen = last.groupBy("route_id").agg(F.max("seq").alias("_seen"))

    def unseen(rows: DataFrame) -> DataFrame:
        return (rows.join(seen, "route_id", "left")
                .where(F.col("_seen").isNull() | (F.col("seq") > F.col("_seen"))).drop("_seen"))

    known = last.unionByName(unseen(new_rows.select(*ROW_COLUMNS))).persist()
    write_parquet(unseen(probe_digests(known, length=length)), f"{outbox_path}/digests/batch={batch_id}")
    # dense_rank keeps replays together; its limit applies in each task before the shuffle.
    newest = F.dense_rank().over(Window.partitionBy("route_id").orderBy(F.desc("seq")))
    kept = known.withColumn("_newest", newest).where(F.col("_newest") <= max(1, length - 1)).drop("_newest")
    write_parquet(kept.dropDuplicates(["seq"]), f"{outbox_path}/last_rows/batch={batch_id}")
    known.unpersist()


def start_digests(spark: SparkSession, source_dir: str, outbox_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True, length: int = DIGEST_ROWS) -> StreamingQuery:
    """Stream the raw log (files landing in seq order) into an outbox of digests of `length` rows.

    Read the outbox with `read_outbox`; each digest is in it once, also after a restart.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_digests(batch, batch_id, outbox_path.rstrip("/"), length)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return spark.read.parquet(f"{outbox_path.rstrip('/')}/digests").drop("batch")
