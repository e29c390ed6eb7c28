"""Calendar and network roll-ups of clean rows and daily summaries.

Exact means over many days are carried as fixed-point sums and counts and
divided once at the end, so a roll-up never averages averages unless asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.config import EXPECTED_SLOTS_PER_DAY
from travel_analytics.functions.values import (exact_difference, exact_mean, exact_ratio, exact_sum,
                                               round_even)


def _day_sums(clean: DataFrame) -> DataFrame:
    """Per route and date: rows and exact sums of both measures."""
    return clean.groupBy("route_id", "date").agg(
        F.count(F.lit(1)).alias("records"),
        exact_sum("travel_time_min").alias("_sum_t"),
        exact_sum("jam_score").alias("_sum_s"))


def monthly_route_summary(clean: DataFrame, expected: int = EXPECTED_SLOTS_PER_DAY) -> DataFrame:
    """Per route, year and month: days, complete days, rows and exact means over rows."""
    days = _day_sums(clean)
    monthly = days.groupBy("route_id", F.year("date").alias("year"),
                           F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("records") == expected).alias("complete_days"),
        F.sum("records").alias("records"),
        exact_sum("_sum_t").alias("_sum_t"), exact_sum("_sum_s").alias("_sum_s"))
    return monthly.select(
        "route_id", F.col("year").cast("int"), F.col("month").cast("int"),
        "days", "complete_days", "records",
        round_even(exact_ratio(F.col("_sum_t"), F.col("records")), 2).alias("avg_travel_time_min"),
        round_even(exact_ratio(F.col("_sum_s"), F.col("records")), 2).alias("avg_jam_score"))


def weekly_route_summary(daily: DataFrame) -> DataFrame:
    """Per route, calendar year and ISO week of the daily table: days, rows, mean of daily means, extremes."""
    return daily.groupBy("route_id", "year", "week_of_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("records").alias("records"),
        exact_mean("avg_travel_time_min").cast("double").alias("avg_travel_time_min"),
        F.min("min_travel_time_min").alias("min_travel_time_min"),
        F.max("max_travel_time_min").alias("max_travel_time_min"))


def route_completeness(daily: DataFrame, expected: int = EXPECTED_SLOTS_PER_DAY) -> DataFrame:
    """Per route: observed, complete, short and over-full days, and the complete share."""
    rec = F.col("records")
    per_route = daily.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(rec == expected).alias("complete_days"),
        F.count_if(rec < expected).alias("short_days"),
        F.count_if(rec > expected).alias("over_days"))
    return per_route.withColumn(
        "complete_share", F.col("complete_days").cast("double") / F.col("days"))


def incomplete_days(daily: DataFrame, expected: int = EXPECTED_SLOTS_PER_DAY) -> DataFrame:
    """Route-days whose row count is not exactly `expected`, with the gap (negative when over)."""
    return daily.filter(F.col("records") != expected).select(
        "route_id", "date", "day", "records",
        (F.lit(expected) - F.col("records")).cast("bigint").alias("gap"))


def network_daily_summary(clean: DataFrame, expected: int = EXPECTED_SLOTS_PER_DAY) -> DataFrame:
    """Per date across all routes: routes observed, complete routes, rows and exact mean score.

    Rows are first reduced per route and date, so the busy route counts once
    and contributes one partial sum.
    """
    days = _day_sums(clean)
    net = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_if(F.col("records") == expected).alias("complete_routes"),
        F.sum("records").alias("records"),
        exact_sum("_sum_s").alias("_sum_s"))
    return net.select("date", "routes", "complete_routes", "records",
                      round_even(exact_ratio(F.col("_sum_s"), F.col("records")), 2).alias("avg_jam_score"))


def year_over_year_monthly(clean: DataFrame, first_year: int = 2024,
                           second_year: int = 2025) -> DataFrame:
    """Per route and month seen in both years: rows and rounded exact means per year, and the change."""
    year = F.year("date")
    t = F.col("travel_time_min")
    per_month = clean.groupBy("route_id", F.month("date").cast("int").alias("month")).agg(
        F.count_if(year == first_year).alias("records_a"),
        F.count_if(year == second_year).alias("records_b"),
        exact_sum(F.when(year == first_year, t)).alias("_sum_a"),
        exact_sum(F.when(year == second_year, t)).alias("_sum_b"))
    both = per_month.filter((F.col("records_a") > 0) & (F.col("records_b") > 0))
    avg_a = F.bround(exact_ratio(F.col("_sum_a"), F.col("records_a")), 2)
    avg_b = F.bround(exact_ratio(F.col("_sum_b"), F.col("records_b")), 2)
    return both.select(
        "route_id", "month",
        F.col("records_a").alias(f"records_{first_year}"),
        F.col("records_b").alias(f"records_{second_year}"),
        avg_a.cast("double").alias(f"avg_{first_year}"),
        avg_b.cast("double").alias(f"avg_{second_year}"),
        round_even(exact_difference(avg_b, avg_a), 2).alias("change"))


def congestion_mix(banded: DataFrame) -> DataFrame:
    """Share of each congestion band per route and weekday name."""
    counts = banded.groupBy("route_id", "day", "congestion_level").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("route_id", "day"))
    return counts.withColumn("share", F.col("rows").cast("double") / total)
