"""Reading the travel-time service's JSON replies and scoring them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from travel_analytics.functions.values import col_of, strip_ws

# Path of the in-traffic duration in seconds: first element of the first row.
DURATION_PATH = "$.rows[0].elements[0].duration_in_traffic.value"
# The same trip on a free road.
FREE_FLOW_PATH = "$.rows[0].elements[0].duration.value"


def is_json_object(body: Column | str) -> Column:
    """True when the body parses as JSON and is an object."""
    body = col_of(body)
    return (F.coalesce(strip_ws(body).startswith("{"), F.lit(False))
            & (F.try_parse_json(body).isNotNull() | _whole_with_repeated_keys(body)))


def _whole_with_repeated_keys(body: Column) -> Column:
    """True for complete JSON that the strict parser refuses because an object repeats a key.

    As the only value of another object, text that is cut off or goes on after its end fails.
    """
    fields = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "map<string,string>")
    return F.coalesce(F.size(fields) == 1, F.lit(False))


def duration_seconds(body: Column | str, path: str = DURATION_PATH) -> Column:
    """Seconds at `path` as an integer, null when the body is not JSON or lacks the value."""
    body = col_of(body)
    strict = F.try_parse_json(body)
    repeated = F.when(strict.isNull() & _whole_with_repeated_keys(body),
                      F.get_json_object(body, path).try_cast("bigint"))
    return F.coalesce(F.try_variant_get(strict, path, "bigint"), repeated)


def congestion_score(minutes: Column | str, baseline: Column | str) -> Column:
    """min(baseline / minutes * 100, 100): 100 is a free-flowing road.

    Null when minutes is zero or null, so a failed probe never reads as a
    clear road (least() alone would turn a null into 100).
    """
    m = col_of(minutes)
    return F.when(m.isNotNull() & (m != 0), F.least(col_of(baseline) / m * 100, F.lit(100.0)))
