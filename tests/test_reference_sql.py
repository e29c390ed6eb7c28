"""Spark queries against independent DuckDB statements of the same result."""

import math
import os

import duckdb
import pytest

from travel_analytics.operators.reference_sql import available, reference_sql
from travel_analytics.plans import jobs

TABLES = ("routes", "route_slots", "traffic_log", "probe_responses", "legacy_log")


def _duck(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19]
    return v


def _sort_key(row):
    # Order by the exact columns first, then by coarsely rounded numbers.
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 4) for v in row if isinstance(v, float) and not math.isnan(v))
    return exact, approx


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    expected, cols = _duck(base, reference_sql(name))
    got_df = getattr(jobs, name)(spark, base)
    assert got_df.columns == cols
    got = got_df.collect()
    assert len(got) == len(expected)
    for g, e in zip(_rows(got), _rows(expected)):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)
