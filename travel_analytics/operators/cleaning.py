"""Cleaning and de-duplication of the raw observation log.

The collector appends one text row per probe.  Cleaning trims labels and
measures, parses the date strictly, drops rows with a missing or
non-positive measure and keeps, per route, date and slot label, the valid
row that arrived last (largest `seq`).  Because validity is decided before
the de-duplication, an invalid late reading never displaces a valid earlier
one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.config import REQUIRED_LOG_COLUMNS
from travel_analytics.functions.calendar import parse_log_date, weekday_name
from travel_analytics.functions.values import finite_number, is_blank, strip_ws

CLEAN_COLUMNS = ("route_id", "date", "departure", "seq", "day", "jam_score", "travel_time_min")
KEY = ("route_id", "date", "departure")

# Label given to a blank or missing departure slot; such rows are kept.
BLANK_SLOT_LABEL = "nan"


class MissingColumnsError(ValueError):
    """A log lacks columns that cleaning needs."""

    def __init__(self, missing: list[str]):
        super().__init__("log is missing required columns: " + ", ".join(missing))
        self.missing = missing


def normalized_name(name: str) -> str:
    """Trimmed, lower-cased, spaces as underscores; travel_time_min is travel_time."""
    norm = name.strip().lower().replace(" ", "_")
    return "travel_time" if norm == "travel_time_min" else norm


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def missing_log_columns(columns: Iterable[str]) -> list[str]:
    """Required log columns absent from `columns`, in the required order."""
    present = {normalized_name(c) for c in columns}
    return [c for c in REQUIRED_LOG_COLUMNS if c not in present]


def require_log_columns(df: DataFrame) -> DataFrame:
    """Normalise names and fail, naming them, when required columns are missing."""
    missing = missing_log_columns(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return normalize_columns(df)


def stage_log(raw: DataFrame, *more: Column) -> DataFrame:
    """Cheap first pass over raw rows: strict date, slot label; measures stay text.

    `date` is DateType or null, `departure` is trimmed ('nan' when blank),
    the logged weekday is kept as `logged_day` and the measures as
    `_score_text` and `_time_text`.  `more` are further columns to keep.
    """
    df = require_log_columns(raw)
    return df.select(
        "route_id", "seq",
        parse_log_date("date").alias("date"),
        F.when(is_blank("departure"), F.lit(BLANK_SLOT_LABEL))
         .otherwise(strip_ws("departure")).alias("departure"),
        F.col("day").alias("logged_day"),
        F.col("jam_score").alias("_score_text"),
        F.col("travel_time").alias("_time_text"),
        *more,
    )


def parse_measures(staged: DataFrame) -> DataFrame:
    """Turn the measure texts into finite doubles (null when not a plain finite number)."""
    return (staged.withColumn("jam_score", finite_number("_score_text"))
            .withColumn("travel_time_min", finite_number("_time_text"))
            .drop("_score_text", "_time_text"))


def reject_reason() -> F.Column:
    """First reason a parsed row is invalid: bad_date, bad_measure, non_positive; null when valid."""
    return (F.when(F.col("date").isNull(), F.lit("bad_date"))
            .when(F.col("jam_score").isNull() | F.col("travel_time_min").isNull(),
                  F.lit("bad_measure"))
            .when((F.col("jam_score") <= 0) | (F.col("travel_time_min") <= 0),
                  F.lit("non_positive")))


def parse_log(raw: DataFrame) -> DataFrame:
    """Typed view of every raw row with `reject_reason`, parsed where it is read (no shuffle)."""
    return parse_measures(stage_log(raw)).withColumn("reject_reason", reject_reason())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Parsed rows that pass every check (replays and superseded rows included)."""
    return parse_log(raw).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def keep_last(valid: DataFrame) -> DataFrame:
    """Per (route, date, slot), the valid row with the largest seq.

    Rows with equal seq are replays with equal values, so ties cannot
    change the result.  max_by keeps fixed-width buffers, so this stays a
    hash aggregate whose partial step runs before the shuffle: replays and
    superseded readings collapse inside each map task.
    """
    return (valid
            .groupBy(*KEY).agg(
                F.max("seq").alias("seq"),
                F.max_by("jam_score", "seq").alias("jam_score"),
                F.max_by("travel_time_min", "seq").alias("travel_time_min")))


def valid_seq() -> Column:
    """The seq of a parsed row, null unless both measures are positive."""
    return F.when((F.col("jam_score") > 0) & (F.col("travel_time_min") > 0), F.col("seq"))


def clean_observations(raw_log: DataFrame) -> DataFrame:
    """Clean, typed rows: one per route, date and departure label.

    `day` is the English weekday of the date, whatever was logged.  Rows of
    routes missing from the routes table stay.
    """
    rows = parse_measures(stage_log(raw_log)).filter(F.col("date").isNotNull())
    # Validity is folded into the aggregate: invalid rows carry a null seq
    # and are ignored by max and max_by, so an invalid late reading never
    # displaces a valid one.  The aggregate is partial before its shuffle:
    # each map task collapses its replays and superseded readings, so even a
    # group of copies holding a large share of the log crosses the network
    # as one row per task.
    clean = (rows.groupBy(*KEY).agg(
        F.max(valid_seq()).alias("seq"),
        F.max_by("jam_score", valid_seq()).alias("jam_score"),
        F.max_by("travel_time_min", valid_seq()).alias("travel_time_min"))
        .filter(F.col("seq").isNotNull()))
    return clean.select("route_id", "date", "departure", "seq",
                        weekday_name("date").alias("day"), "jam_score", "travel_time_min")
