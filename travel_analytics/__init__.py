"""Spark-native travel-time and congestion analytics.

The package turns a raw, hand-appended observation log of commute travel
times (one row per probe: date, weekday, departure slot, congestion score and
minutes in traffic) into clean observations, per-row features, daily summaries
and the reports built on them, for any number of routes.  Every operator is a
function from DataFrame to DataFrame, so plans stay lazy and Catalyst decides
the physical strategy.
"""

__all__ = ["config"]
