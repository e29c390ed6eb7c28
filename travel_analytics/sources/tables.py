"""Named Parquet tables under a base folder, and the CSV form of the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How all CSV files are written and read: cells may hold commas, quotes, line breaks and outer spaces.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

TABLES = ("routes", "route_slots", "traffic_log", "probe_responses", "legacy_log")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_raw_log_csv(spark: SparkSession, path: str, number: str = "seq") -> DataFrame:
    """Read a headered CSV log with every value as text, numbering rows in file order.

    Arrival order is file position, so files must be named in arrival order.
    `number` (1-based) is the row's position across all files: each file numbers its
    own rows, offset by the number of rows in the files before it.  Cells may hold
    line breaks, so a file is read by one task; write large logs as many files.
    Only the table of files is ordered globally; the rows never leave their
    partitions.  Column names are kept as written; clean them with
    `normalize_columns`.
    """
    df = (spark.read.options(**CSV_FORMAT).csv(path)
          .withColumn("_file", F.col("_metadata.file_path"))
          .withColumn("_row_id", F.monotonically_increasing_id()))
    # Rows of one file are contiguous in one partition, so the id minus the
    # file's smallest id is the row's position inside the file.
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    in_order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_rows").over(in_order), F.lit(0)))
    # The table of files is no longer than the list that the driver plans the scan with.
    numbered = df.join(F.broadcast(files.select("_file", "_offset", "_first_id")), "_file")
    return (numbered
            .withColumn(number, F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1)
            .drop("_file", "_row_id", "_offset", "_first_id"))
