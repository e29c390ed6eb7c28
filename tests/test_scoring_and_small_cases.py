"""Scoring of probe replies and small hand-worked cases of single operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_log, rows_by
from travel_analytics.operators import (
    audit,
    dashboard,
    digests,
    probes,
    ranking,
    statistics,
)

RESPONSE_SCHEMA = ("seq bigint, route_id bigint, date date, departure string, "
                   "fetched_at timestamp, body string")


def _body(seconds):
    return ('{"rows":[{"elements":[{"duration_in_traffic":{"value":%d},'
            '"duration":{"value":500}}]}],"status":"OK"}' % seconds)


@pytest.fixture(scope="module")
def responses(spark):
    day = dt.date(2025, 7, 28)
    at = dt.datetime(2025, 7, 28, 12, 30)
    bodies = [_body(480), _body(540), _body(745), _body(960), _body(-60), _body(0),
              '{"rows":[],"status":"ZERO_RESULTS"}', '{"rows":[{"elements":[{}]}]}', "oops",
              None, "null", "<html>error</html>"]
    rows = [(i + 1, 9, day, "08:30", at, b) for i, b in enumerate(bodies)]
    rows.append((13, 9, day, "  ", at, _body(600)))
    rows.append((1, 9, day, "08:30", at, _body(480)))  # a redelivered copy of seq 1
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def no_routes(spark):
    return spark.createDataFrame([], "route_id bigint, baseline_min double")


def test_scores_and_formatting(responses, no_routes):
    got = rows_by(probes.ingest_probe_responses(responses, no_routes), "seq")
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1]["travel_time"], got[1]["jam_score"]) == ("8", "100")
    assert (got[2]["travel_time"], got[2]["jam_score"]) == ("9", "100")
    assert (got[3]["travel_time"], got[3]["jam_score"]) == ("12.42", "72.5")
    assert (got[4]["travel_time"], got[4]["jam_score"]) == ("16", "56.2")
    assert (got[5]["travel_time"], got[5]["jam_score"]) == ("-1", "-900")
    assert got[3]["date"] == "2025-07-28" and got[3]["day"] == "Monday"


def test_rejects_have_reasons(responses):
    got = {r["seq"]: r["reason"] for r in probes.probe_rejects(responses).collect()}
    assert got == {6: "zero_duration", 7: "no_duration", 8: "no_duration", 9: "not_json",
                   10: "not_json", 11: "not_json", 12: "not_json", 13: "missing_slot"}


def test_outcomes_add_up(responses):
    row = probes.probe_outcome_summary(responses).first()
    assert row["responses"] == 13
    assert row["accepted"] == 5
    assert row["accepted"] + row["missing_slot"] + row["not_json"] + row["no_duration"] \
        + row["zero_duration"] == row["responses"]


def test_route_baseline_is_used(spark, responses):
    routes = spark.createDataFrame([(9, 12.0)], "route_id bigint, baseline_min double")
    got = rows_by(probes.ingest_probe_responses(responses, routes), "seq")
    # 12 / 12.4166... * 100 = 96.64 -> 96.6
    assert got[3]["jam_score"] == "96.6"


def test_latest_usable_reply_wins(spark):
    day = dt.date(2025, 7, 29)
    at = dt.datetime(2025, 7, 29, 12, 0)
    rows = [(1, 5, day, "08:30", at, _body(600)),
            (2, 5, day, " 08:30", at, _body(700)),
            (3, 5, day, "08:30 ", at, "oops"),
            (4, 5, day, "8:30", at, _body(800))]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = rows_by(probes.latest_probe_per_request(df), "departure")
    assert (got["08:30"]["seq"], got["08:30"]["duration_s"], got["08:30"]["attempts"]) == (2, 700, 3)
    assert got["8:30"]["seq"] == 4


def test_departure_epoch(spark):
    routes = spark.createDataFrame(
        [(1, "a", "b", "America/New_York")], "route_id bigint, origin string, destination string, tz string")
    slots_df = spark.createDataFrame([(1, "08:30", True), (1, " 08:30", True), (1, "8.30", True),
                                      (1, "09:00", False)], "route_id bigint, departure string, enabled boolean")
    got = probes.plan_probe_requests(routes, slots_df, "2025-07-28", "2025-08-03").collect()
    assert len(got) == 5
    first = min(got, key=lambda r: r["date"])
    assert first["departure_epoch"] == 1753705800
    autumn = probes.plan_probe_requests(
        routes, spark.createDataFrame([(1, "01:30", True)], "route_id bigint, departure string, enabled boolean"),
        "2025-11-03", "2025-11-03").first()
    assert autumn["departure_epoch"] == 1762151400


def test_rolling_mean_counts_rows(spark):
    means = [9, 10, 10, 11, 12, 12, 13, 17.5, 30]
    start = dt.date(2025, 1, 6)
    days = [start + dt.timedelta(days=2 * i) for i in range(len(means))]
    daily_df = spark.createDataFrame([(1, d, float(m)) for d, m in zip(days, means)],
                                     "route_id bigint, date date, avg_travel_time_min double")
    got = [r["rolling_avg_travel_time_min"] for r in
           dashboard.rolling_trend(daily_df).orderBy("date").collect()]
    assert got[0] == pytest.approx(9.0)
    assert got[6] == pytest.approx(11.0)
    assert got[7] == pytest.approx(12.2142857, abs=1e-6)
    assert got[8] == pytest.approx(15.0714286, abs=1e-6)


def test_box_stats_on_mondays(spark):
    values = [9, 10, 10, 11, 12, 12, 13, 17.5, 30]
    start = dt.date(2025, 1, 6)
    clean = spark.createDataFrame(
        [(1, start + dt.timedelta(days=7 * i), "08:30", i, "Monday", 50.0, float(v))
         for i, v in enumerate(values)],
        "route_id bigint, date date, departure string, seq bigint, day string, "
        "jam_score double, travel_time_min double")
    box = statistics.weekday_box_stats(clean).first()
    assert (box["q1"], box["median"], box["q3"]) == (10.0, 12.0, 13.0)
    assert (box["whisker_low"], box["whisker_high"], box["fliers"]) == (9.0, 17.5, 1)
    fliers = statistics.weekday_fliers(clean).collect()
    assert [r["travel_time_min"] for r in fliers] == [30.0]


def test_regression_line(spark):
    clean = spark.createDataFrame([(1, 10.0, 90.0), (1, 15.0, 60.0), (1, 20.0, 45.0)],
                                  "route_id bigint, travel_time_min double, jam_score double")
    reg = statistics.score_regression(clean).first()
    assert reg["slope"] == pytest.approx(-4.5) and reg["intercept"] == pytest.approx(132.5)
    band = statistics.regression_band(clean).orderBy("point").collect()
    assert len(band) == 100
    assert band[0]["travel_time_min"] == 10.0 and band[-1]["travel_time_min"] == 20.0
    assert band[0]["fit"] == pytest.approx(87.5)
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in band)


def test_weekday_codes(spark):
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", None]
    log = raw_log(spark, [("2025-01-06", d, "08:30", "1", "1") for d in names])
    got = {r["day"]: r["day_num"] for r in audit.weekday_codes(log).collect()}
    assert got == {"Friday": 0, "Monday": 1, "Thursday": 2, "Tuesday": 3, "Wednesday": 4, None: -1}


def test_zero_filled_mean(spark):
    log = raw_log(spark, [("2025-01-06", "Monday", "08:30", "1", v) for v in ("10", "", "x", "20")])
    assert dashboard.zero_filled_means(log).first()["avg_travel_time_min"] == pytest.approx(7.5)


def test_worst_days_ties_keep_date_order(spark):
    start = dt.date(2025, 1, 6)
    daily_df = spark.createDataFrame(
        [(1, start + dt.timedelta(days=i), "x", 12.5, 70.0) for i in range(9)],
        "route_id bigint, date date, day string, avg_travel_time_min double, avg_jam_score double")
    got = ranking.worst_days(daily_df).orderBy("rank").collect()
    assert [r["date"] for r in got] == [start + dt.timedelta(days=i) for i in range(8)]


def test_log_tail_positions(spark):
    log = raw_log(spark, [("2025-01-06", "Monday", "08:30", "1", "1"),
                          ("2025-01-06", "Monday", "08:40", "1", "2"),
                          ("2025-01-06", "Monday", "08:50", "1", "3")])
    log = log.unionByName(log.filter(F.col("seq") == 3))  # a replayed append
    got = rows_by(digests.log_tail(log), "position")
    assert (got[1]["seq"], got[2]["seq"]) == (2, 3)


def test_digest_holds_previous_arrival_across_dates(spark):
    log = raw_log(spark, [("2025-08-05", "Tuesday", "09:10", "80.1", "11.24"),
                          ("2025-08-06", "Wednesday", " 08:40", "75", None)])
    got = digests.probe_digests(log, bucket_width=1).collect()
    assert len(got) == 1
    assert got[0]["subject"] == "Route 1 Jam Scores (Wednesday)"
    assert got[0]["body"] == ("Route 1 Traffic Update:\n\n"
                              "09:10 -- Travel Time: 11.24 - Jam Score: 80.1\n"
                              " 08:40 -- Travel Time:  - Jam Score: 75\n")


def test_previous_seq_does_not_depend_on_bucket_width(spark):
    log = raw_log(spark, [("2025-08-05", "Tuesday", f"08:{m % 6}0", "1", "1") for m in range(40)])
    for width in (1, 3, 7, 1000):
        got = {r["seq"]: r["previous"] for r in
               digests.previous_seqs(log.select("route_id", "seq"), 1, width).collect()}
        assert got == {s: [s - 1] if s > 1 else [] for s in range(1, 41)}


def test_baseline_drift_by_month(spark):
    clean = spark.createDataFrame(
        [(1, dt.date(2025, 3, 3), 8.0, 100.0), (1, dt.date(2025, 3, 4), 9.0, 100.0),
         (1, dt.date(2025, 3, 5), 20.0, 50.0), (1, dt.date(2025, 4, 1), 25.0, 40.0),
         (2, dt.date(2025, 3, 3), 7.0, 100.0)],
        "route_id bigint, date date, travel_time_min double, jam_score double")
    routes = spark.createDataFrame([(1, 10.0)], "route_id bigint, baseline_min double")
    got = rows_by(audit.baseline_drift(clean, routes), "route_id", "month")
    march = got[(1, 3)]
    assert (march["probes"], march["free_flow_probes"]) == (3, 2)
    assert march["free_flow_share"] == pytest.approx(2 / 3)
    assert march["median_free_flow_min"] == 8.5 and march["drift_min"] == -1.5
    assert got[(1, 4)]["median_free_flow_min"] is None and got[(1, 4)]["drift_min"] is None
    # A route missing from the routes table is measured against the default baseline.
    assert got[(2, 3)]["baseline_min"] == 9.0 and got[(2, 3)]["drift_min"] == -2.0


def test_replies_with_repeated_keys_are_read_and_cut_ones_are_not(spark):
    from travel_analytics.functions.probes import duration_seconds, is_json_object
    good = '{"rows":[{"elements":[{"duration_in_traffic":{"value":745}}]}],"status":"OK"'
    bodies = [good + "}", good + ',"status":"OK"}', good + ',"status":"OK"', good + ',"status":"OK"} more', "[1]", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string").orderBy("n").select(
        is_json_object("body").alias("ok"), duration_seconds("body").alias("s")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False]
    assert [r.s for r in rows] == [745, 745, None, None, None, None]
