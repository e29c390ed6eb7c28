"""Figures behind the dashboard and the report charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.config import ROLLING_ROWS
from travel_analytics.functions.values import exact_mean, finite_number, round_even
from travel_analytics.operators.slots import best_slot


def dashboard_kpis(banded: DataFrame, clean: DataFrame) -> DataFrame:
    """Per route: rows, first and last date, mean travel time (2 dp) and score (1 dp) over rows,
    outlier count and the best slot with its mean."""
    kpis = banded.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        exact_mean("travel_time_min").alias("_t"),
        exact_mean("jam_score").alias("_s"),
        F.count_if("travel_time_outlier").alias("outliers"))
    best = best_slot(clean).select(
        "route_id", F.col("departure").alias("best_slot"),
        F.col("avg_travel_time_min").alias("best_slot_avg_travel_time_min"))
    return kpis.join(best, "route_id", "left").select(
        "route_id", "records", "first_date", "last_date",
        round_even("_t", 2).alias("avg_travel_time_min"),
        round_even("_s", 1).alias("avg_jam_score"),
        "outliers", "best_slot", "best_slot_avg_travel_time_min")


def outlier_rows(banded: DataFrame) -> DataFrame:
    """Observations flagged as outliers against their route's whole history."""
    return banded.filter("travel_time_outlier").select(
        "route_id", "date", "departure", "travel_time_min", "jam_score")


def outlier_timeline(daily: DataFrame, outliers: DataFrame) -> DataFrame:
    """Daily means and outlier points as one long (route, date, series, value) table."""
    means = daily.select("route_id", "date", F.lit("daily_mean").alias("series"),
                         F.col("avg_travel_time_min").alias("value"))
    points = outliers.select("route_id", "date", F.lit("outlier").alias("series"),
                             F.col("travel_time_min").alias("value"))
    return means.unionByName(points)


def rolling_trend(daily: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Trailing mean of the rounded daily means over the last `rows` daily rows.

    The frame counts rows, not calendar days: weekends and gaps are skipped.
    A route has at most one row per calendar day, so a route window stays
    bounded by the length of the history, not by the volume of probes.
    """
    w = Window.partitionBy("route_id").orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "route_id", "date", "avg_travel_time_min",
        exact_mean("avg_travel_time_min", w).alias("rolling_avg_travel_time_min"))


def zero_filled_means(raw_log: DataFrame) -> DataFrame:
    """Per-route means where blank, non-numeric or infinite cells count as zero.

    Replays (equal seq) count once; nothing else is cleaned.
    """
    measures = [F.coalesce(finite_number(c), F.lit(0.0)).alias(c) for c in ("travel_time", "jam_score")]
    # Numbers are read before replays are dropped, so that no text is shuffled.
    rows = raw_log.select("seq", "route_id", *measures).dropDuplicates(["seq"])
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_mean("travel_time").cast("double").alias("avg_travel_time_min"),
        exact_mean("jam_score").cast("double").alias("avg_jam_score"))
