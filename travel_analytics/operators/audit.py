"""Data-quality views of the raw log and the slot configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travel_analytics.config import DEFAULT_BASELINE_MIN
from travel_analytics.functions.calendar import parse_log_date
from travel_analytics.functions.slots import slot_is_valid, slot_status
from travel_analytics.functions.values import exact_difference, round_even_double, strip_ws
from travel_analytics.operators.cleaning import KEY, missing_log_columns, parse_log
from travel_analytics.session import materialize

# Largest dictionary that is sent to every task.
BROADCAST_BYTES = 32 << 20

RAW_COLUMNS = ("seq", "route_id", "date", "day", "departure", "jam_score", "travel_time")


def compact_raw_log(raw_log: DataFrame) -> DataFrame:
    """One row per seq with every value exactly as logged (replayed appends removed)."""
    return raw_log.select(*RAW_COLUMNS).dropDuplicates(["seq"])


def _valid_distinct(raw_log: DataFrame) -> DataFrame:
    """Valid parsed rows, one per seq (replays collapse in the partial aggregate, map-side)."""
    valid = parse_log(raw_log).filter(F.col("reject_reason").isNull())
    return valid.groupBy(*KEY, "seq").agg(F.max("travel_time_min").alias("travel_time_min"))


def superseded_readings(raw_log: DataFrame) -> DataFrame:
    """Valid readings replaced by a later valid reading of the same route, date and slot."""
    rows = _valid_distinct(raw_log)
    w = Window.partitionBy(*KEY)
    winner = rows.withColumn("winner_seq", F.max("seq").over(w)).withColumn(
        "winner_travel_time_min", F.max_by("travel_time_min", "seq").over(w))
    return winner.filter(F.col("seq") < F.col("winner_seq")).select(
        *KEY, "seq", "travel_time_min", "winner_seq", "winner_travel_time_min")


def log_quality_report(raw_log: DataFrame) -> DataFrame:
    """Per route, raw rows kept by cleaning and removed for each reason.

    Every raw row (replays included) gets the first reason that applies:
    bad_date, bad_measure, non_positive, superseded (a later valid row or an
    exact replay of the kept row exists), else kept.
    """
    parsed = parse_log(raw_log)
    invalid = (parsed.filter(F.col("reject_reason").isNotNull())
               .groupBy("route_id", F.col("reject_reason").alias("reason"))
               .agg(F.count(F.lit(1)).alias("rows")))
    # Each (route, date, slot) key with valid rows keeps exactly one of them;
    # the others are superseded.  Counting rows per key is a partial
    # aggregate, so no key's rows (however many copies) meet in one task.
    per_key = (parsed.filter(F.col("reject_reason").isNull())
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))
    per_route = per_key.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("kept"), (F.sum("n") - F.count(F.lit(1))).alias("superseded"))
    valid = (per_route.select("route_id", F.explode(F.array(
                F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")),
                F.struct(F.lit("superseded").alias("reason"), F.col("superseded").alias("rows"))))
                .alias("r"))
             .select("route_id", "r.reason", "r.rows").filter(F.col("rows") > 0))
    return invalid.unionByName(valid)


def orphan_log_rows(raw_log: DataFrame, routes: DataFrame) -> DataFrame:
    """Log routes that the routes table does not list, with distinct rows and seq range."""
    orphans = raw_log.select("route_id", "seq").join(
        routes.select("route_id"), "route_id", "left_anti")
    return (orphans.distinct()
            .groupBy("route_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.min("seq").alias("first_seq"),
                                     F.max("seq").alias("last_seq")))


def validate_slot_config(route_slots: DataFrame) -> DataFrame:
    """Every configured slot row marked ok, missing or malformed."""
    return route_slots.select("route_id", "departure", "enabled",
                              slot_status("departure").alias("status"))


def probe_slots(route_slots: DataFrame) -> DataFrame:
    """Distinct valid slot labels (trimmed) with at least one enabled listing, per route."""
    return (route_slots.filter(F.col("enabled") & slot_is_valid("departure"))
            .select("route_id", strip_ws("departure").alias("departure")).distinct())


def unconfigured_slots(clean: DataFrame, route_slots: DataFrame) -> DataFrame:
    """Clean labels that the route's slot configuration (enabled or not) does not list."""
    configured = route_slots.select("route_id", strip_ws("departure").alias("departure"))
    configured_routes = route_slots.select("route_id").distinct()
    observed = (clean.join(configured_routes, "route_id", "left_semi")
                .groupBy("route_id", "departure").agg(F.count(F.lit(1)).alias("records")))
    return observed.join(configured.filter(F.col("departure").isNotNull()).distinct(),
                         ["route_id", "departure"], "left_anti")


def missing_probes(clean: DataFrame, route_slots: DataFrame) -> DataFrame:
    """Expected probes with no clean row.

    Expected: each weekday date between a route's first and last clean date,
    for each of its valid enabled slots.  Dates are generated per route from
    its span (one small row per route), then joined to its slots.
    """
    spans = clean.groupBy("route_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    dates = (spans.select("route_id", F.explode(F.sequence("_first", "_last")).alias("date"))
             .filter(F.weekday("date") < 5))
    expected = dates.join(probe_slots(route_slots), "route_id")
    return expected.join(clean.select(*KEY), list(KEY), "left_anti").select(*KEY)


def baseline_drift(clean: DataFrame, routes: DataFrame,
                   default_baseline: float = DEFAULT_BASELINE_MIN) -> DataFrame:
    """Per route and calendar month: the free-flowing probes against the route's baseline.

    A probe scores 100 when its travel time is at or under the configured
    free-flow `baseline_min`, so the score cannot see congestion below a
    baseline set too high.  `median_free_flow_min` is the exact median travel
    time of the month's score-100 probes (null without any) and `drift_min`
    its distance from the baseline: a large negative drift, or a free-flow
    share near one, flags a stale baseline.  The month is aggregated first
    (partial aggregates before the shuffle); only one row per route and
    month meets the routes table.
    """
    free = F.col("jam_score") >= 100
    stats = clean.groupBy("route_id", F.year("date").alias("year"),
                          F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(free).alias("free_flow_probes"),
        F.percentile(F.when(free, F.col("travel_time_min")), 0.5).alias("median_free_flow_min"))
    baseline = F.coalesce(F.col("_baseline"), F.lit(default_baseline))
    return (stats.join(routes.select("route_id", F.col("baseline_min").alias("_baseline")),
                       "route_id", "left")
            .select("route_id", "year", "month", "probes", "free_flow_probes",
                    (F.col("free_flow_probes") / F.col("probes")).alias("free_flow_share"),
                    "median_free_flow_min", baseline.alias("baseline_min"),
                    (F.col("median_free_flow_min") - baseline).alias("drift_min")))


def score_consistency_check(clean: DataFrame, routes: DataFrame,
                            default_baseline: float = DEFAULT_BASELINE_MIN,
                            tolerance: float = 0.5) -> DataFrame:
    """Clean rows whose logged score differs by more than `tolerance` from the recomputed score."""
    baseline = F.coalesce(F.col("_baseline"), F.lit(default_baseline))
    rows = clean.join(routes.select("route_id", F.col("baseline_min").alias("_baseline")),
                      "route_id", "left")
    expected = round_even_double(
        F.least(baseline / F.col("travel_time_min") * 100, F.lit(100.0)), 1)
    scored = rows.select(*KEY, "travel_time_min", "jam_score",
                         baseline.alias("baseline_min"), expected.alias("expected_score"))
    gap = F.abs(exact_difference("jam_score", "expected_score"))
    return scored.filter(gap > F.lit(tolerance))


def ranked_values(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """The distinct non-null values of a column with their 0-based position in binary order.

    The values are sorted by ranges over many tasks; a value's position is the
    number of values in the ranges before its own, and before it in its own.
    """
    values = materialize(rows.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
                         .withColumn("_range", F.spark_partition_id()))
    ranges = values.groupBy("_range").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return (values.withColumn("_place", place).join(starts, "_range")
            .select(column, (F.col("_start") + F.col("_place")).cast("int").alias(rank)))


def weekday_codes(raw_log: DataFrame) -> DataFrame:
    """Every raw row with a code for its logged weekday text.

    The code is the 0-based position of the value among the distinct
    non-null values of the whole table in binary order; null gets -1.  A
    dictionary of measured small size goes to the log's tasks, so that the log is
    not shuffled; else adaptive execution splits the rows of a frequent text.
    """
    dictionary = ranked_values(raw_log.select("day"), "day", "day_num")
    size = dictionary.agg(F.sum(F.octet_length("day") + 16)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        dictionary = F.broadcast(dictionary)
    return (raw_log.select("seq", "route_id", "day").join(dictionary, "day", "left")
            .select("seq", "route_id", "day", F.coalesce("day_num", F.lit(-1)).alias("day_num")))


def validate_log_schema(spark: SparkSession, log: DataFrame) -> DataFrame:
    """One row naming each required column the log lacks (none when it has all five)."""
    missing = missing_log_columns(log.columns)
    return spark.createDataFrame([(m,) for m in missing], "missing_column string")


def late_arrival_profile(raw_log: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and delay bucket, how many rows arrived that many days after their date.

    `seq` is the arrival instant in microseconds since 1970 (UTC); the arrival
    date is the local one of the route, or that of UTC for an unlisted route.
    """
    rows = raw_log.select("route_id", "seq", parse_log_date("date").alias("date")).distinct()
    rows = rows.join(routes.select("route_id", "tz"), "route_id", "left")
    local = F.from_utc_timestamp(F.timestamp_micros("seq"), F.coalesce("tz", F.lit("UTC")))
    arrived = F.floor(F.unix_micros(local) / F.lit(86_400_000_000)).cast("int")
    delay = arrived - F.unix_date("date")
    bucket = (F.when(F.col("delay").isNull(), "bad_date").when(F.col("delay") < 0, "early")
              .when(F.col("delay") == 0, "same_day").when(F.col("delay") == 1, "1")
              .when(F.col("delay") <= 7, "2-7").when(F.col("delay") <= 30, "8-30")
              .when(F.col("delay") <= 90, "31-90").otherwise("over_90"))
    return (rows.select("route_id", delay.alias("delay")).groupBy("route_id", bucket.alias("delay_bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("delay").alias("max_delay_days")))
