"""The probe feed: planning requests, reading replies, scoring them into log rows.

Responses with equal seq are redeliveries of one reply; they share their
request key, so every job partitions the feed by (route_id, date) once and
removes the copies inside that partitioning before grouping by request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.config import DEFAULT_BASELINE_MIN
from travel_analytics.functions.calendar import date_text, weekday_name
from travel_analytics.functions.probes import congestion_score, duration_seconds, is_json_object
from travel_analytics.functions.slots import local_epoch, slot_is_valid
from travel_analytics.functions.values import (
    exact_difference,
    is_blank,
    round_even,
    round_even_double,
    shortest_text,
    strip_ws,
)
from travel_analytics.operators.audit import probe_slots

REQUEST = ("route_id", "date", "departure")
LOG_ROW_COLUMNS = ("seq", "route_id", "date", "day", "departure", "jam_score", "travel_time")
REJECT_REASONS = ("missing_slot", "not_json", "no_duration", "zero_duration")


REPLY_COLUMNS = ("seq", "route_id", "date", "departure")


def distinct_responses(responses: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per seq, with the request and the given columns.

    What is needed of a reply's body is computed here, before copies are dropped, so
    that no body is shuffled.
    """
    return responses.select(*REPLY_COLUMNS, *columns).dropDuplicates(["seq"])


def probe_durations(responses: DataFrame) -> DataFrame:
    """In-traffic duration of every reply in seconds and minutes (null when absent)."""
    rows = distinct_responses(responses, duration_seconds("body").alias("duration_s"))
    return rows.select("seq", "route_id", "date", "departure", "duration_s",
                       (F.col("duration_s") / 60.0).alias("duration_min"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Distinct replies with `duration_s` and `reason`: the first reject reason, null when accepted.

    A negative duration is accepted; cleaning drops it later.
    """
    replies = distinct_responses(responses, duration_seconds("body").alias("duration_s"),
                                 is_json_object("body").alias("is_json"))
    reason = (F.when(is_blank("departure"), F.lit("missing_slot"))
              .when(~F.col("is_json"), F.lit("not_json"))
              .when(F.col("duration_s").isNull(), F.lit("no_duration"))
              .when(F.col("duration_s") == 0, F.lit("zero_duration")))
    return replies.withColumn("reason", reason).drop("is_json")


def probe_rejects(responses: DataFrame) -> DataFrame:
    """Replies that yield no log row, with the reason."""
    return (classify_responses(responses).filter(F.col("reason").isNotNull())
            .select("seq", "route_id", "date", "departure", "reason"))


def to_log_rows(accepted: DataFrame, routes: DataFrame,
                default_baseline: float = DEFAULT_BASELINE_MIN) -> DataFrame:
    """Score accepted replies and format them as observation-log text rows.

    minutes = seconds / 60; the score uses unrounded minutes and the route's
    baseline (the default when unknown); both are written half-to-even
    rounded (1 and 2 decimals) as shortest decimal text.
    """
    baselines = routes.select("route_id", F.col("baseline_min").alias("_baseline"))
    rows = accepted.join(baselines, "route_id", "left")
    minutes = F.col("duration_s") / 60.0
    score = congestion_score(minutes, F.coalesce("_baseline", F.lit(default_baseline)))
    return rows.select(
        "seq", "route_id",
        date_text("date").alias("date"),
        weekday_name("date").alias("day"),
        "departure",
        shortest_text(round_even_double(score, 1), 1).alias("jam_score"),
        shortest_text(round_even_double(minutes, 2), 2).alias("travel_time"))


def ingest_probe_responses(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Observation-log rows for every accepted reply (one per seq; retries each give a row)."""
    accepted = classify_responses(responses).filter(F.col("reason").isNull())
    return to_log_rows(accepted, routes)


def probe_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per route: replies, accepted replies and one count per reject reason."""
    classified = classify_responses(responses)
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return classified.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNull()).alias("accepted"), *counts)


def request_status(responses: DataFrame) -> DataFrame:
    """Per request (route, date, trimmed label): attempts and the latest usable reply.

    Blank labels are ignored.  A reply is usable when its duration is
    positive, so a later failed retry never displaces an earlier good one.
    """
    replies = (responses.filter(~is_blank("departure"))
               .select("route_id", "date", strip_ws("departure").alias("departure"),
                       "seq", "fetched_at", duration_seconds("body").alias("duration_s"))
               .groupBy(*REQUEST, "seq")
               .agg(F.max("fetched_at").alias("fetched_at"),
                    F.max("duration_s").alias("duration_s")))
    usable_seq = F.when(F.col("duration_s") > 0, F.col("seq"))
    return replies.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(usable_seq).alias("usable_seq"),
        F.max_by("fetched_at", usable_seq).alias("usable_fetched_at"),
        F.max_by("duration_s", usable_seq).alias("usable_duration_s"))


def latest_probe_per_request(responses: DataFrame) -> DataFrame:
    """One current reading per request: the latest reply with a positive duration."""
    return (request_status(responses).filter(F.col("usable_seq").isNotNull())
            .select(*REQUEST, F.col("usable_seq").alias("seq"),
                    F.col("usable_fetched_at").alias("fetched_at"),
                    F.col("usable_duration_s").alias("duration_s"), "attempts"))


def plan_probe_requests(routes: DataFrame, route_slots: DataFrame, start: str, end: str) -> DataFrame:
    """One request per listed route, weekday date in [start, end] and valid enabled slot.

    Each (route, slot) row generates its own dates, so no table is crossed
    with another.
    """
    slots = probe_slots(route_slots).join(
        routes.select("route_id", "origin", "destination", "tz"), "route_id")
    dates = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    planned = (slots.withColumn("date", F.explode(dates)).filter(F.weekday("date") < 5))
    return planned.select(
        "route_id", "date", "departure", "origin", "destination",
        local_epoch("date", "departure", "tz").alias("departure_epoch"))


def unanswered_requests(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests without a usable reply, with their number of attempts (0 when none)."""
    status = request_status(responses).select(*REQUEST, "attempts", "usable_seq")
    joined = planned.select(*REQUEST).join(status, list(REQUEST), "left")
    return joined.filter(F.col("usable_seq").isNull()).select(
        *REQUEST, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def probe_fetch_offsets(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Seconds between each reply's fetch time and its requested local departure instant."""
    rows = (distinct_responses(responses, "fetched_at").filter(slot_is_valid("departure"))
            .join(routes.select("route_id", "tz"), "route_id"))
    label = strip_ws("departure")
    epoch = local_epoch("date", label, "tz")
    offset = (F.unix_micros("fetched_at") - epoch * 1_000_000) / 1e6
    return rows.select("seq", "route_id", "date", label.alias("departure"),
                       epoch.alias("slot_epoch"), offset.alias("offset_s"))


def log_probe_reconciliation(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Current probe reading beside the clean logged observation of the same request."""
    probe = latest.select(*REQUEST, F.col("seq").alias("probe_seq"),
                          round_even_double(F.col("duration_s") / 60.0, 2).alias("probe_min"))
    logged = clean.select(*REQUEST, F.col("seq").alias("log_seq"),
                          F.col("travel_time_min").alias("log_min"))
    both = probe.join(logged, list(REQUEST))
    diff = round_even(exact_difference("log_min", "probe_min"), 2)
    return both.select(*REQUEST, "probe_seq", "log_seq", "probe_min", "log_min",
                       diff.alias("diff_min"), (diff == 0).alias("matches"))
