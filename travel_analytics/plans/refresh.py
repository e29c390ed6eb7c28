"""Reuse stored report inputs, or rebuild both of them.

The prepared and daily tables are written as Parquet, which takes a fraction of the
space of text.  Pairs stored as headered CSV are reused as well.  Each build writes both tables to a
folder of its own, and only a folder in which both are complete (a _SUCCESS
marker each) is used; so the pair never mixes two builds, whenever one of
them stops.  There is deliberately no staleness check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.operators.cleaning import clean_observations
from travel_analytics.operators.daily import DAILY_SCHEMA, daily_summary
from travel_analytics.operators.features import prepare_observations
from travel_analytics.session import materialize
from travel_analytics.sources.outputs import list_folders, read_csv_typed, table_complete, write_parquet

PREPARED_SCHEMA = (
    "route_id bigint, date date, departure string, seq bigint, day string, jam_score double, "
    "travel_time_min double, departure_minutes int, departure_hour int, "
    "departure_slot_rank int, day_of_week_num int, is_weekend boolean, year int, month int, "
    "month_name string, week_of_year int, quarter int, records_that_day bigint, "
    "is_complete_day boolean, travel_time_vs_day_avg double, "
    "travel_time_vs_overall_avg double, congestion_level string, travel_time_outlier boolean")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table with its types, whether Parquet or CSV."""
    if list_folders(spark, f"{path}/*.parquet"):
        return spark.read.schema(schema).parquet(path)
    return read_csv_typed(spark, path, schema)


def load_or_build(spark: SparkSession, raw_log: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return (prepared, daily): a stored pair if there is a whole one, else freshly built and written."""
    pairs = [p for p in list_folders(spark, f"{out_dir.rstrip('/')}/build-*")
             if table_complete(spark, f"{p}/prepared") and table_complete(spark, f"{p}/daily")]
    if pairs:
        pair = min(pairs)
    else:
        pair = f"{out_dir.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"
        clean = materialize(clean_observations(raw_log))
        write_parquet(prepare_observations(clean), f"{pair}/prepared")
        write_parquet(daily_summary(clean), f"{pair}/daily")
    return _stored(spark, f"{pair}/prepared", PREPARED_SCHEMA), _stored(spark, f"{pair}/daily", DAILY_SCHEMA)


def refresh_outputs(spark: SparkSession, raw_log: DataFrame, out_dir: str) -> DataFrame:
    """Load or build both tables and report their row counts."""
    prepared, daily = load_or_build(spark, raw_log, out_dir)
    return (prepared.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("prepared").alias("output"), "row_count")
            .unionByName(daily.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("daily").alias("output"), "row_count")))
