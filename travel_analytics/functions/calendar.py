"""Calendar derivations on DateType columns (English names, Monday = 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from travel_analytics.functions.values import col_of

# A date written as year-month-day with one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_log_date(c: Column | str) -> Column:
    """Strict `yyyy-M-d` date; other layouts and impossible dates give null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def weekday_name(c: Column | str) -> Column:
    return F.date_format(col_of(c), "EEEE")


def weekday_num(c: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(col_of(c)).cast("int")


def is_weekend(c: Column | str) -> Column:
    return weekday_num(c) >= 5


def month_name(c: Column | str) -> Column:
    return F.date_format(col_of(c), "MMMM")


def iso_week(c: Column | str) -> Column:
    return F.weekofyear(col_of(c)).cast("int")


def date_text(c: Column | str) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")
