"""Small builders shared by the tests."""

from __future__ import annotations

RAW_SCHEMA = ("seq bigint, route_id bigint, date string, day string, departure string, "
              "jam_score string, travel_time string")


def raw_log(spark, rows, route_id=1):
    """A raw log from (date, day, departure, jam_score, travel_time) tuples, seq in list order."""
    data = [(i + 1, route_id, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def rows_by(df, *key):
    """Rows as dicts keyed by the value of `key` (a tuple when several columns)."""
    if len(key) == 1:
        return {r[key[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
