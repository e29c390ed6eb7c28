"""Poisson-bootstrap bands checked against a brute-force recomputation.

The weights come from the library's own deterministic hash, for all rows at
once; every replicate regression, group mean and percentile is then
recomputed with numpy and compared with the distributed result.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from travel_analytics.config import WEEKDAYS
from travel_analytics.operators.bootstrap import Sums, _finished, bootstrap_confidence_bands, poisson_weights

REPLICATES, POINTS, SEED = 40, 6, 11
SLOTS = ("08:30", "08:40")
CLEAN_SCHEMA = ("route_id bigint, seq bigint, date date, day string, "
                "departure string, "
                "travel_time_min double, jam_score double")


def _clean_rows():
    rows, seq = [], 0
    start = dt.date(2025, 3, 3)  # a Monday
    rng = np.random.default_rng(3)
    # Route 1 spans weekdays and a weekend; route 2 is busier; route 3 has one
    # travel time only (no slope); route 4 has two rows (too few for a line).
    for route, days, per_day in ((1, 9, 3), (2, 12, 4)):
        for d in range(days):
            date = start + dt.timedelta(days=d)
            for _ in range(per_day):
                seq += 1
                t = float(round(rng.uniform(8, 25), 2))
                rows.append((route, seq, date, date.strftime("%A"), SLOTS[seq % 2], t,
                             float(min(round(8 / t * 100, 2), 100.0))))
    for d in range(4):
        seq += 1
        date = start + dt.timedelta(days=d)
        rows.append((3, seq, date, date.strftime("%A"), "08:30", 12.0, 66.67))
    for d in range(2):
        seq += 1
        date = start + dt.timedelta(days=d)
        rows.append((4, seq, date, date.strftime("%A"), "08:30", 10.0 + d, 80.0 - d))
    return rows


def _weights(rows):
    drawn = poisson_weights(SEED, np.array([r[1] for r in rows]), REPLICATES)
    return {(r[1], b): w for r, ws in zip(rows, drawn) for b, w in enumerate(ws)}


def _brute_force(rows, weights):
    out = {}
    by_route = {}
    for r in rows:
        by_route.setdefault(r[0], []).append(r)
    for route, rs in by_route.items():
        seqs = np.array([r[1] for r in rs])
        days = np.array([r[3] for r in rs])
        slots = np.array([r[4] for r in rs])
        x = np.array([r[5] for r in rs])
        y = np.array([r[6] for r in rs])
        has_line = len(rs) >= 3 and not np.all(x == x[0])
        grid = x.min() + (x.max() - x.min()) * np.arange(POINTS) / (POINTS - 1)
        fits, means_of = [], {}
        groups = {("weekday_mean", d, None): days == d for d in WEEKDAYS}
        groups |= {("slot_mean", None, s): slots == s for s in SLOTS}
        groups |= {("slot_weekday_mean", d, s): (days == d) & (slots == s) for d in WEEKDAYS for s in SLOTS}
        for b in range(REPLICATES):
            w = np.array([weights[(s, b)] for s in seqs])
            for group, members in groups.items():
                m = members & (w > 0)
                if m.any():
                    means_of.setdefault(group, []).append((w[m] * x[m]).sum() / w[m].sum())
            if not w.any():
                continue
            sw = w.sum()
            mx, my = (w * x).sum() / sw, (w * y).sum() / sw
            sxx = (w * x * x).sum() - (w * x).sum() ** 2 / sw
            sxy = (w * x * y).sum() - (w * x).sum() * (w * y).sum() / sw
            if sxx > 1e-12:
                fits.append(my + sxy / sxx * (grid - mx))
        for group, means in means_of.items():
            lo, hi = np.percentile(means, [2.5, 97.5])
            out[(route, *group, None)] = (
                x[groups[group]].mean(), lo, hi, len(means))
        if not has_line:
            continue
        f_slope, f_intercept = np.polyfit(x, y, 1)
        fits = np.array(fits)
        for p in range(POINTS):
            lo, hi = np.percentile(fits[:, p], [2.5, 97.5])
            out[(route, "regression", None, None, p)] = (
                f_intercept + f_slope * grid[p], lo, hi, len(fits))
    return out


def test_bands_match_brute_force(spark):
    rows = _clean_rows()
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    expected = _brute_force(rows, _weights(rows))
    got = bootstrap_confidence_bands(clean, replicates=REPLICATES, points=POINTS, seed=SEED)
    got = {(r["route_id"], r["target"], r["day"], r["departure"], r["point"]): r for r in got.collect()}
    assert set(got) == set(expected)
    assert {k[0] for k in got if k[1] == "regression"} == {1, 2}
    assert {k[0] for k in got if k[1] == "weekday_mean"} == {1, 2, 3, 4}
    for key, (estimate, lower, upper, count) in expected.items():
        row = got[key]
        assert row["estimate"] == pytest.approx(estimate, rel=1e-9, abs=1e-9)
        assert row["lower"] == pytest.approx(lower, rel=1e-9, abs=1e-9)
        assert row["upper"] == pytest.approx(upper, rel=1e-9, abs=1e-9)
        assert row["replicates"] == count
        assert row["lower"] <= row["upper"]


def test_weights_are_poisson_one():
    drawn = poisson_weights(SEED, np.arange(-500, 1500), 500)
    for k in range(6):
        expected = math.exp(-1) / math.factorial(k)
        assert (drawn == k).mean() == pytest.approx(expected, abs=0.002)
    assert drawn.max() > 6
    # Neither rows nor replicates go together.
    assert abs(np.corrcoef(drawn[:, 0], drawn[:, 1])[0, 1]) < 0.1
    assert abs(np.corrcoef(drawn[0], drawn[1])[0, 1]) < 0.2


def test_weights_do_not_depend_on_partitioning(spark):
    whole = poisson_weights(SEED, np.arange(5000), 20)
    assert (np.vstack([poisson_weights(SEED, part, 20) for part in np.array_split(np.arange(5000), 7)])
            == whole).all()
    clean = spark.createDataFrame(_clean_rows(), CLEAN_SCHEMA)
    one, many = (sorted(map(tuple, bootstrap_confidence_bands(c, 10, 2, SEED).select(
        "route_id", "target", F.coalesce("day", F.lit("")), F.coalesce("departure", F.lit("")),
        F.coalesce("point", F.lit(-1)), F.round("lower", 8), F.round("upper", 8)).collect()))
        for c in (clean.coalesce(1), clean.repartition(7)))
    assert one == many


def test_sums_are_kept_only_for_groups_that_may_span_tasks():
    """Groups that lie within a task leave it as bands; stored sums do not grow with the number of groups."""
    def runs(routes):
        for route in range(routes):
            for slot in SLOTS:
                for day in WEEKDAYS:
                    x = np.arange(4.0) + route
                    yield (route, slot, day), Sums.of(x, 90 - x, np.ones((4, REPLICATES)))

    few, many = ([r for r in _finished(runs(n), POINTS) if r[-1]] for n in (3, 30))
    assert len(few) == len(many) == 2 * (1 + len(WEEKDAYS) + 1 + 1)
    assert {r[1] for r in many} == {0, 29}
