"""Statistical summaries: regression, box plots, confidence intervals, bootstrap bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.config import FENCE_FACTOR, WEEKDAYS
from travel_analytics.functions.values import finite_number, snap

Z95 = 1.96


def score_regression(clean: DataFrame) -> DataFrame:
    """Least-squares line jam_score = intercept + slope * travel_time_min per route.

    Built from the regr_* aggregates, which merge partial sums; slope and
    intercept are null when every travel time is equal.
    """
    return clean.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("jam_score", "travel_time_min").alias("slope"),
        F.regr_intercept("jam_score", "travel_time_min").alias("intercept"))


def regression_band(clean: DataFrame, points: int = 100) -> DataFrame:
    """Fitted score with a 95% normal confidence band at `points` evenly spaced travel times."""
    x, y = "travel_time_min", "jam_score"
    stats = clean.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"))
    usable = stats.filter((F.col("n") >= 3) & (F.col("sxx") > 0) & F.col("slope").isNotNull())
    grid = usable.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    xi = F.col("min_x") + (F.col("max_x") - F.col("min_x")) * F.col("point") / F.lit(points - 1)
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    half = F.lit(Z95) * F.sqrt(sse / (F.col("n") - 2)
                               * (F.lit(1.0) / F.col("n")
                                  + F.pow(F.col("x") - F.col("mean_x"), 2) / F.col("sxx")))
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    return (grid.withColumn("x", xi)
            .select("route_id", F.col("point").cast("int"),
                    F.col("x").alias("travel_time_min"),
                    fit.alias("fit"), (fit - half).alias("lower"), (fit + half).alias("upper")))


def _box_fences(clean: DataFrame, k: float) -> DataFrame:
    on_weekdays = clean.filter(F.col("day").isin(list(WEEKDAYS)))
    q = F.percentile("travel_time_min", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = on_weekdays.groupBy("route_id", "day").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return stats.select(
        "route_id", "day", "records",
        snap(q1).alias("q1"), snap(F.col("_q")[1]).alias("median"), snap(q3).alias("q3"),
        snap(q1 - F.lit(k) * (q3 - q1)).alias("low_fence"),
        snap(q3 + F.lit(k) * (q3 - q1)).alias("high_fence"))


def weekday_box_stats(clean: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Box-plot statistics per route and weekday (Monday to Friday).

    Quartiles come from one grouped exact-percentile aggregate; whiskers and
    flier counts from a second pass of the rows against the (small) fence
    table, again as a partial aggregate.
    """
    fences = _box_fences(clean, k)
    t = F.col("travel_time_min")
    inside_low = t >= F.col("low_fence")
    inside_high = t <= F.col("high_fence")
    ends = clean.join(fences.select("route_id", "day", "low_fence", "high_fence"),
                      ["route_id", "day"]).groupBy("route_id", "day").agg(
        F.min(F.when(inside_low, t)).alias("whisker_low"),
        F.max(F.when(inside_high, t)).alias("whisker_high"),
        F.count_if(~inside_low | ~inside_high).alias("fliers"))
    return fences.join(ends, ["route_id", "day"]).select(
        "route_id", "day", "records", "q1", "median", "q3",
        "whisker_low", "whisker_high", "fliers")


def weekday_fliers(clean: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Clean weekday rows outside their own route-and-weekday box-plot fences."""
    fences = _box_fences(clean, k).select("route_id", "day", "low_fence", "high_fence")
    t = F.col("travel_time_min")
    return (clean.join(fences, ["route_id", "day"])
            .filter((t < F.col("low_fence")) | (t > F.col("high_fence")))
            .select("route_id", "date", "day", "departure", "travel_time_min"))


def _raw_travel(raw_log: DataFrame) -> DataFrame:
    return (raw_log.withColumn("travel_time_min", finite_number("travel_time"))
            .filter(F.col("travel_time_min").isNotNull()))


def weekday_distribution(raw_log: DataFrame) -> DataFrame:
    """Counts of each parsed raw travel time per route and logged weekday (no cleaning)."""
    return (_raw_travel(raw_log).groupBy("route_id", "day", "travel_time_min")
            .agg(F.count(F.lit(1)).alias("rows")))


def group_means_ci(raw_log: DataFrame, *by: str) -> DataFrame:
    """Mean raw travel time with a 95% normal interval per route and `by` (values as logged)."""
    stats = _raw_travel(raw_log).groupBy("route_id", *by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("travel_time_min").alias("avg_travel_time_min"),
        F.stddev_samp("travel_time_min").alias("_sd"))
    half = F.lit(Z95) * F.col("_sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return stats.select(
        "route_id", *by, "n", "avg_travel_time_min",
        F.when(ok, F.col("avg_travel_time_min") - half).alias("ci_low"),
        F.when(ok, F.col("avg_travel_time_min") + half).alias("ci_high"))
