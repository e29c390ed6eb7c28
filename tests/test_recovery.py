"""Hand-worked cases for late arrivals, slot reliability, lost readings and measured baselines."""

import datetime as dt
import json

import pytest

from travel_analytics.operators import audit, cleaning, recovery

RAW = "seq bigint, route_id bigint, date string, day string, departure string, jam_score string, travel_time string"
REPLY = "seq bigint, route_id bigint, date date, departure string, fetched_at timestamp, body string"


def _micros(*when):
    return int(dt.datetime(*when, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def _body(traffic, free=None):
    # An invented reply of the travel-time service.
    element = {"duration_in_traffic": {"value": traffic}} | ({"duration": {"value": free}} if free else {})
    return json.dumps({"rows": [{"elements": [element]}]})


@pytest.fixture
def routes(spark):
    return spark.createDataFrame([(1, "America/New_York", 8.0), (2, "UTC", None), (4, "UTC", 5.0)],
                                 "route_id bigint, tz string, baseline_min double")


def test_late_arrivals_use_the_local_date(spark, routes):
    rows = [(1, _micros(2025, 3, 5, 2), "2025-03-04"),    # still the 4th in New York
            (1, _micros(2025, 3, 5, 2), "2025-03-04"),    # a replay
            (1, _micros(2025, 3, 5, 12), "2025-03-04"), (1, _micros(2025, 3, 12, 12), "2025-03-05"),
            (1, _micros(2025, 3, 4, 12), "soon"), (9, _micros(2025, 3, 5, 2), "2025-03-06"),
            (9, _micros(2025, 7, 5, 2), "2025-03-06")]
    log = spark.createDataFrame(rows, "route_id bigint, seq bigint, date string")
    got = {tuple(r) for r in audit.late_arrival_profile(log, routes).collect()}
    assert got == {(1, "same_day", 1, 0), (1, "1", 1, 1), (1, "2-7", 1, 7), (1, "bad_date", 1, None),
                   (9, "early", 1, -1), (9, "over_90", 1, 121)}


def _replies(spark):
    at, day = dt.datetime(2025, 3, 3, 9), dt.date(2025, 3, 3)  # a Monday
    later = dt.date(2025, 3, 4)
    return spark.createDataFrame([
        (10, 1, day, "08:30", at, _body(600, 480)), (10, 1, day, "08:30", at, _body(600, 480)),
        (11, 1, later, " 08:30 ", at, _body(660, 500)), (12, 1, later, "08:30", at, _body(0, 900)),
        (13, 2, day, "08:30", at, _body(-5)), (14, 2, later, "08:30", at, "{"),
        (15, 3, day, "08:30", at, _body(540, 300))], REPLY)


def _log(spark):
    return spark.createDataFrame([
        (1, 1, "2025-03-03", "Monday", "08:30", "80", "10"),
        (2, 1, "2025-03-04", "Tuesday", "08:30", "", "11"),     # cleaning drops it
        (3, 1, "2025-03-08", "Saturday", "08:30", "80", "10"),
        (4, 2, "2025-03-05", "Wednesday", "8:30", "50", "18")], RAW)


def test_lost_readings_come_back_once(spark, routes):
    log = _log(spark)
    clean = cleaning.clean_observations(log)
    lost = recovery.lost_observations(_replies(spark), routes, clean)
    assert {(r["seq"], r["departure"], r["travel_time"]) for r in lost.collect()} == {
        (11, " 08:30 ", "11"), (15, "08:30", "9")}
    repaired = cleaning.clean_observations(log.unionByName(lost))
    assert repaired.count() == clean.count() + 2
    assert recovery.lost_observations(_replies(spark), routes, repaired).count() == 0


def test_reliability_counts_weekdays_since_the_first_reply(spark, routes):
    slots = spark.createDataFrame([(1, "08:30", True), (1, "09:00", True), (2, "08:30", True),
                                   (3, "08:30", True), (4, "08:30", True)],
                                  "route_id bigint, departure string, enabled boolean")
    got = recovery.route_slot_reliability(routes, slots, _replies(spark),
                                          cleaning.clean_observations(_log(spark)), "2025-03-10")
    assert {tuple(r) for r in got.collect()} == {
        (1, "08:30", 6, 1, 1 / 6), (1, "09:00", 6, 0, 0.0), (2, "08:30", 6, 0, 0.0)}


def test_measured_baselines_rescore_the_log(spark, routes):
    baselines = recovery.measured_baselines(_replies(spark), routes)
    assert {r[0]: r[1] for r in baselines.collect()} == pytest.approx({1: 500 / 60, 2: 9.0, 3: 5.0, 4: 5.0})
    rows = recovery.rescored(cleaning.clean_observations(_log(spark)), baselines).collect()
    assert {(r["route_id"], str(r["date"])): r["new_score"] for r in rows} == pytest.approx({
        (1, "2025-03-03"): 500 / 6, (1, "2025-03-08"): 500 / 6, (2, "2025-03-05"): 50.0})


def test_replies_are_read_once(spark, routes, scratch_dir):
    _replies(spark).write.parquet(f"{scratch_dir}/replies")
    lost = recovery.lost_observations(spark.read.parquet(f"{scratch_dir}/replies"), routes,
                                      cleaning.clean_observations(_log(spark)))
    plan = lost._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "body#" in line for line in plan.splitlines()) == 1
