"""Writing and reading back job outputs, and appending to the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travel_analytics.sources.tables import CSV_FORMAT


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as `<folder>/build-*`, in the order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def table_complete(spark: SparkSession, path: str) -> bool:
    """A written table is complete when its _SUCCESS marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing any earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing it) and return the stored rows, cutting the lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV table with ISO dates, replacing any earlier one."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headered CSV table back with its types."""
    return spark.read.options(**CSV_FORMAT).option("mode", "PERMISSIVE").schema(schema).csv(path)


def append_new(df: DataFrame, path: str, key: str = "seq") -> None:
    """Append the rows whose `key` the stored table does not hold yet; `read_appended` reads it.

    Makes a re-run (or a redelivered row) add nothing twice.  Rows of equal key have
    an equal `date` (a date or its ISO text), by whose month the table is split, so that only
    keys of the dates to append are compared.  Appending only adds files, so the
    anti-join may read the stored table in the same job.
    """
    spark = df.sparkSession
    date = F.col("date").try_cast("date")
    df = df.withColumn("stored_month", F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0)))
    if again := path_exists(spark, path):
        df.persist()
        # The distinct dates are bounded by the calendar, not by the number of rows.
        touched = df.select("stored_month", "date").distinct().collect()
        months, dates = {r["stored_month"] for r in touched}, {r["date"] for r in touched} - {None}
        # With the schema given, a folder that an interrupted first write left empty is readable.
        stored = spark.read.schema(df.schema).parquet(path).where(
            F.col("stored_month").isin(sorted(months)) & (F.col("date").isin(sorted(dates)) | F.col("date").isNull()))
        new = df.join(stored.select(key), key, "left_anti")
    else:
        new = df
    (new.hint("rebalance", "stored_month").sortWithinPartitions("stored_month", "date")
     .write.mode("append").partitionBy("stored_month").parquet(path))
    if again:
        df.unpersist()


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table kept by `append_new`, also while it is empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
