"""Top-k lists: worst days, newest records, most congested routes.

Per-route lists use `row_number() <= k` over a route window.  Spark plans
that as a WindowGroupLimit: each map task keeps only its k best rows per
route before the shuffle, so a route holding a third of all rows still
sends only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.config import (
    LATEST_RECORDS_PER_ROUTE,
    MOST_CONGESTED_ROUTES,
    WORST_DAYS_NETWORK,
    WORST_DAYS_PER_ROUTE,
)
from travel_analytics.functions.values import exact_mean, round_even


def top_per_route(df: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows per route in `order`, with a 1-based `rank`."""
    w = Window.partitionBy("route_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def worst_days(daily: DataFrame, k: int = WORST_DAYS_PER_ROUTE) -> DataFrame:
    """Each route's k days with the highest rounded mean travel time; ties keep date order."""
    top = top_per_route(daily, k, F.desc("avg_travel_time_min"), F.asc("date"))
    return top.select("route_id", "rank", "date", "day", "avg_travel_time_min", "avg_jam_score")


def worst_days_all_routes(daily: DataFrame, k: int = WORST_DAYS_NETWORK) -> DataFrame:
    """The k route-days with the highest mean travel time across the network.

    A global top-k: planned as TakeOrderedAndProject, each task keeps k rows.
    """
    top = daily.orderBy(F.desc("avg_travel_time_min"), "date", "route_id").limit(k)
    w = Window.orderBy(F.desc("avg_travel_time_min"), "date", "route_id")
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "route_id", "date", "day", "avg_travel_time_min", "avg_jam_score", "records")


def latest_records(clean: DataFrame, k: int = LATEST_RECORDS_PER_ROUTE) -> DataFrame:
    """Each route's k newest clean rows by date, then slot label, both descending."""
    top = top_per_route(clean, k, F.desc("date"), F.desc("departure"))
    return top.select("route_id", "rank", "date", "day", "departure", "jam_score",
                      "travel_time_min")


def most_congested_routes(clean: DataFrame, k: int = MOST_CONGESTED_ROUTES) -> DataFrame:
    """Routes by exact mean score ascending (lower is more congested); ties to the smaller id."""
    per_route = clean.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("records"), exact_mean("jam_score").alias("_mean"))
    top = per_route.orderBy("_mean", "route_id").limit(k)
    w = Window.orderBy("_mean", "route_id")
    return top.select(
        F.row_number().over(w).alias("rank"), "route_id",
        round_even("_mean", 2).alias("avg_jam_score"), "records")
