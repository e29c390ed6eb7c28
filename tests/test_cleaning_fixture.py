"""The dirty-log case worked out by hand: cleaning, features, daily summary, reports."""

import datetime as dt

import pytest

from tests.helpers import raw_log, rows_by
from travel_analytics.operators import cleaning, slots

D30, D31, J04 = dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 4)

DIRTY_ROWS = [
    ("2024-12-30", "Monday", "08:30", "45", "20"),
    ("2024-12-30", "Friday", " 08:40 ", "90", "10"),
    ("2024-12-30", "", "08:50", "90", "10"),
    ("2024-12-30", "Monday", "09:00", "81.8", "11"),
    ("2024-12-30", "Monday", "09:10", "75", "12"),
    ("2024-12-30", "Monday", "08:30", "100", "9"),
    ("2024-12-30", "Monday", "09:10", "75", "0"),
    ("2024-12-31", "Tuesday", "08:30", "75", "12"),
    ("2024-12-31", "Tuesday", "08:40", "69.2", "13"),
    ("2024-12-31", "Tuesday", "08:50", "oops", "14"),
    ("2024-12-31", "Tuesday", "09:00", "60", "NaN"),
    ("2024-12-31", "Tuesday", "09:10", "-5", "15"),
    ("2025-02-30", "Sunday", "08:30", "60", "15"),
    ("2025-01-04", "Saturday", "8:30", "51.4", "17.5"),
    ("2025-01-04", "Saturday", "", "30", "30"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_observations(raw_log(spark, DIRTY_ROWS)).cache()


def test_nine_rows_survive(clean):
    got = rows_by(clean, "date", "departure")
    assert len(got) == 9
    # Row 6 replaces row 1; invalid row 7 does not replace row 5.
    assert got[(D30, "08:30")]["travel_time_min"] == 9.0
    assert got[(D30, "08:30")]["seq"] == 6
    assert got[(D30, "09:10")]["travel_time_min"] == 12.0
    # Weekday names are repaired from the date; blank slots become 'nan'.
    assert got[(D30, "08:40")]["day"] == "Monday"
    assert got[(D30, "08:50")]["day"] == "Monday"
    assert got[(J04, "nan")]["travel_time_min"] == 30.0
    assert (J04, "8:30") in got


def test_best_slot_and_matrix(clean):
    best = slots.best_slot(clean).first()
    assert (best["departure"], best["avg_travel_time_min"]) == ("08:50", 10.0)
    matrix = rows_by(slots.weekday_slot_matrix(clean), "day")
    assert set(matrix) == {"Monday", "Tuesday", "Wednesday", "Thursday", "Friday"}
    assert matrix["Monday"]["s_0830"] == 9.0 and matrix["Tuesday"]["s_0840"] == 13.0
    for day in ("Wednesday", "Thursday", "Friday"):
        assert all(matrix[day][c] is None for c in ("s_0830", "s_0840", "s_0850", "s_0900", "s_0910"))
    assert matrix["Friday"]["day_order"] == 4


def test_missing_column_is_named(spark):
    legacy = spark.createDataFrame([(1, "2024-01-01", "10.5", "80")],
                                   "route_id bigint, date string, travel_time_min string, jam_score string")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.clean_observations(legacy)
    assert err.value.missing == ["day", "departure"]


def test_cleaning_is_idempotent(spark, clean):
    again = clean.select(
        "seq", "route_id", clean["date"].cast("string").alias("date"), "day", "departure",
        clean["jam_score"].cast("string").alias("jam_score"),
        clean["travel_time_min"].cast("string").alias("travel_time"))
    twice = cleaning.clean_observations(again)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, clean.collect()))
