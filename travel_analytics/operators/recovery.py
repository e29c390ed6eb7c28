"""What the probe feed tells about the log: failing slots, lost readings and true baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.config import DEFAULT_BASELINE_MIN
from travel_analytics.functions.probes import FREE_FLOW_PATH, congestion_score, duration_seconds
from travel_analytics.operators.audit import probe_slots
from travel_analytics.operators.cleaning import KEY, parse_measures, stage_log, valid_seq
from travel_analytics.operators.probes import LOG_ROW_COLUMNS, ingest_probe_responses


def route_slot_reliability(routes: DataFrame, route_slots: DataFrame, responses: DataFrame,
                           clean: DataFrame, end: str) -> DataFrame:
    """Planned and observed weekday probes of each enabled slot since the route's first reply."""
    last = F.to_date(F.lit(end))
    since = (responses.groupBy("route_id").agg(F.min(F.to_date("date")).alias("since"))
             .filter(F.col("since") <= last).join(routes.select("route_id"), "route_id", "left_semi"))
    weekdays = F.size(F.filter(F.sequence("since", last), lambda d: F.weekday(d) < 5)).cast("bigint")
    planned = (probe_slots(route_slots).join(since.withColumn("planned", weekdays), "route_id")
               .filter("planned > 0"))
    seen = (clean.filter((F.weekday("date") < 5) & (F.col("date") <= last))
            .join(since, "route_id").filter("date >= since")
            .groupBy("route_id", "departure").agg(F.count(F.lit(1)).alias("observed")))
    observed = F.coalesce("observed", F.lit(0)).cast("bigint")
    return planned.join(seen, ["route_id", "departure"], "left").select(
        "route_id", "departure", "planned", observed.alias("observed"),
        (observed / F.col("planned")).alias("share"))


def lost_observations(responses: DataFrame, routes: DataFrame, clean: DataFrame) -> DataFrame:
    """Log rows of usable replies whose route, date and slot have no clean observation."""
    rows = ingest_probe_responses(responses, routes).select(*LOG_ROW_COLUMNS)
    # What the log has goes first; only the measures of lost readings are parsed and compared with their retries.
    lost = (stage_log(rows, F.struct(*LOG_ROW_COLUMNS).alias("row"))
            .join(clean.select(*KEY), list(KEY), "left_anti"))
    return (parse_measures(lost).groupBy(*KEY).agg(F.max_by("row", valid_seq()).alias("row"))
            .where("date IS NOT NULL AND row IS NOT NULL").select("row.*"))


def measured_baselines(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route, the median free-flow minutes of its replies, else its configured baseline."""
    measured = (responses.select("route_id", "seq", duration_seconds("body", FREE_FLOW_PATH).alias("free_s"))
                .filter("free_s > 0").distinct()
                .groupBy("route_id").agg((F.median("free_s") / 60).alias("measured")))
    return routes.select("route_id", "baseline_min").join(measured, "route_id", "full").select(
        "route_id", F.coalesce("measured", "baseline_min", F.lit(float(DEFAULT_BASELINE_MIN)))
        .alias("new_baseline_min"))


def rescored(clean: DataFrame, baselines: DataFrame) -> DataFrame:
    """Every clean row with the score that its route's measured baseline gives."""
    baseline = F.coalesce("new_baseline_min", F.lit(float(DEFAULT_BASELINE_MIN)))
    rows = clean.join(baselines, "route_id", "left").withColumn("new_baseline_min", baseline)
    return rows.select(*KEY, "travel_time_min", "jam_score", "new_baseline_min",
                       congestion_score("travel_time_min", "new_baseline_min").alias("new_score"))
