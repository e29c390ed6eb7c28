"""Per-slot and per-weekday profiles of clean observations.

All of these group clean rows by route plus a small key (label, weekday)
with map-side partial aggregation; rankings then run over the grouped
table, which has one row per route and label, never over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.config import STANDARD_SLOTS, WEEKDAYS
from travel_analytics.functions.slots import clock_minutes
from travel_analytics.functions.values import exact_mean, round_even


def _as_double(c):
    return c.cast("double")


def slot_stats(clean: DataFrame, *by: str) -> DataFrame:
    """Per route, `by` keys and label: exact means, row count and first date."""
    return clean.groupBy("route_id", *by, "departure").agg(
        exact_mean("travel_time_min").alias("_mean_t"),
        exact_mean("jam_score").alias("_mean_s"),
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("_first_date"),
    )


def _slot_order(*by: str):
    # Ties on the unrounded mean go to the slot seen first: earliest date, then label.
    return Window.partitionBy("route_id", *by).orderBy("_mean_t", "_first_date", "departure")


def ranked_slots(clean: DataFrame) -> DataFrame:
    """All labels of each route from fastest to slowest mean travel time."""
    stats = slot_stats(clean).withColumn("rank", F.row_number().over(_slot_order()))
    return stats.select(
        "route_id", "rank", "departure",
        round_even("_mean_t", 2).alias("avg_travel_time_min"),
        round_even("_mean_s", 1).alias("avg_jam_score"),
        "records")


def best_slot(clean: DataFrame) -> DataFrame:
    """Each route's label with the lowest mean travel time."""
    return (ranked_slots(clean).filter(F.col("rank") == 1)
            .select("route_id", "departure", "avg_travel_time_min"))


def best_slot_by_weekday(clean: DataFrame) -> DataFrame:
    """For each route and weekday name, the label with the lowest mean travel time."""
    stats = slot_stats(clean, "day").withColumn("_rank", F.row_number().over(_slot_order("day")))
    return stats.filter(F.col("_rank") == 1).select(
        "route_id", "day", "departure",
        round_even("_mean_t", 2).alias("avg_travel_time_min"), "records")


def departure_profile(clean: DataFrame) -> DataFrame:
    """Unrounded mean travel time and score per route and label."""
    return slot_stats(clean).select(
        "route_id", "departure",
        _as_double(F.col("_mean_t")).alias("avg_travel_time_min"),
        _as_double(F.col("_mean_s")).alias("avg_jam_score"),
        "records")


def weekday_slot_means(clean: DataFrame) -> DataFrame:
    """Unrounded mean travel time per route, weekday and label."""
    return clean.groupBy("route_id", "day", "departure").agg(
        _as_double(exact_mean("travel_time_min")).alias("avg_travel_time_min"),
        F.count(F.lit(1)).alias("records"))


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Travel-time and score statistics per route and weekday name."""
    return clean.groupBy("route_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        _as_double(exact_mean("travel_time_min")).alias("avg_travel_time_min"),
        F.min("travel_time_min").alias("min_travel_time_min"),
        F.max("travel_time_min").alias("max_travel_time_min"),
        _as_double(exact_mean("jam_score")).alias("avg_jam_score"))


def slot_column(label: str) -> str:
    """Column name of a slot in the matrix: '08:30' -> 's_0830'."""
    return "s_" + label.replace(":", "")


def weekday_slot_matrix(clean: DataFrame, slots=STANDARD_SLOTS, days=WEEKDAYS) -> DataFrame:
    """Weekday-by-slot matrix of mean travel time: one row per route and weekday, a column per slot.

    The pivot values are fixed, so it is a single aggregate; a spine of
    routes times weekdays supplies the all-null rows of unobserved weekdays.
    """
    grid = (clean.filter(F.col("departure").isin(list(slots)) & F.col("day").isin(list(days)))
            .groupBy("route_id", "day").pivot("departure", list(slots))
            .agg(_as_double(exact_mean("travel_time_min"))))
    for label in slots:
        grid = grid.withColumnRenamed(label, slot_column(label))
    day_order = F.array_position(F.array(*[F.lit(d) for d in days]), F.col("day")) - 1
    spine = (clean.select("route_id").distinct()
             .withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
             .withColumn("day_order", day_order.cast("int")))
    return spine.join(grid, ["route_id", "day"], "left").select(
        "route_id", "day", "day_order", *[slot_column(s) for s in slots])


def latest_safe_departure(clean: DataFrame, min_readings: int = 10, on_time_percent: int = 90) -> DataFrame:
    """For each route and wished arrival time, the latest departure minute that usually gets there in time.

    Arrival times are the quarter hours from 00:15 to 23:45.  A departure minute is
    safe for one when at least `min_readings` weekday rows left then and at least
    `on_time_percent` of them arrived by it.
    """
    # Rows are first counted by the quarter hour (from 1 to 95, later ones as 96) by which they had arrived.
    quarter = F.least(F.ceil((F.col("minute") + F.col("travel_time_min")) / 15.0), F.lit(96)).cast("int")
    arrivals = (clean.where(F.weekday("date") < 5)
                .select("route_id", clock_minutes("departure").alias("minute"), "travel_time_min")
                .where(F.col("minute").isNotNull())
                .groupBy("route_id", "minute", quarter.alias("quarter")).agg(F.count(F.lit(1)).alias("rows")))
    minutes = arrivals.groupBy("route_id", "minute").agg(
        F.sum("rows").alias("readings"), F.collect_list(F.struct("quarter", "rows")).alias("arrived"))
    wished = minutes.where(F.col("readings") >= min_readings).withColumn("by", F.explode(F.sequence(F.lit(1), F.lit(95))))
    on_time = F.aggregate("arrived", F.lit(0).cast("bigint"), lambda total, a: total + F.when(
        a["quarter"] <= F.col("by"), a["rows"]).otherwise(0))
    safe = wished.withColumn("on_time", on_time).where(F.col("on_time") * 100 >= F.col("readings") * on_time_percent)
    best = safe.groupBy("route_id", "by").agg(F.max(F.struct("minute", "readings", "on_time")).alias("best"))

    def clock(minutes):
        return F.format_string("%02d:%02d", F.floor(minutes / 60), (minutes % 60).cast("bigint"))

    return best.select("route_id", clock(F.col("by") * 15).alias("arrive_by"),
                       clock(F.col("best.minute")).alias("depart_at"), "best.readings", "best.on_time")
