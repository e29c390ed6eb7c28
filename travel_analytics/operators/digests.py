"""Arrival-order views of the raw log: the morning digest and the log tail.

"The row before" a trigger is by seq within a route, across dates and slots.
A window over a whole route would sort a very busy route in one task, so
the rows before are found in two levels instead: inside fixed seq buckets of
a route (bounded groups), and, for a bucket's first rows, from the last rows of
the route's previous non-empty buckets (one small row per bucket).
The bucket width only changes how work is spread, never the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_analytics.config import DIGEST_ROWS, DIGEST_TRIGGER_SLOT
from travel_analytics.functions.values import strip_ws

# Default seq span of one bucket.  The log's seq is an arrival clock in
# microseconds, so this is about one day of arrivals.
DEFAULT_BUCKET_WIDTH = 86_400_000_000


def previous_seqs(rows: DataFrame, count: int = 1, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add `previous`: up to `count` of the route's largest seqs below the row's seq, in rising order."""
    bucketed = rows.withColumn("_bucket", F.floor(F.col("seq") / F.lit(bucket_width)))
    in_bucket = Window.partitionBy("route_id", "_bucket").orderBy("seq").rowsBetween(-count, -1)
    newest = F.row_number().over(Window.partitionBy("route_id", "_bucket").orderBy(F.desc("seq")))
    tails = (bucketed.withColumn("_newest", newest).where(F.col("_newest") <= count)
             .groupBy("route_id", "_bucket").agg(F.sort_array(F.collect_list("seq")).alias("_tail")))
    # No bucket in this table is empty, so as many buckets as rows are enough.
    before = Window.partitionBy("route_id").orderBy("_bucket").rowsBetween(-count, -1)
    carried = tails.select("route_id", "_bucket", F.flatten(F.collect_list("_tail").over(before)).alias("_carried"))
    known = F.concat("_carried", "_within")
    return (bucketed.withColumn("_within", F.collect_list("seq").over(in_bucket))
            .join(carried, ["route_id", "_bucket"])
            .withColumn("previous", F.slice(known, F.greatest(F.size(known) - count + 1, F.lit(1)), count))
            .drop("_bucket", "_within", "_carried"))


def _line(prefix: str = "") -> F.Column:
    def text(name):
        return F.coalesce(F.col(prefix + name), F.lit(""))
    return F.concat(text("departure"), F.lit(" -- Travel Time: "), text("travel_time"),
                    F.lit(" - Jam Score: "), text("jam_score"), F.lit("\n"))


def digest_subject(route_id, day) -> F.Column:
    return F.concat(F.lit("Route "), route_id.cast("string"), F.lit(" Jam Scores ("),
                    F.coalesce(day, F.lit("")), F.lit(")"))


def digest_header(route_id) -> F.Column:
    return F.concat(F.lit("Route "), route_id.cast("string"), F.lit(" Traffic Update:\n\n"))


def probe_digests(raw_log: DataFrame, trigger: str = DIGEST_TRIGGER_SLOT,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH, length: int = DIGEST_ROWS) -> DataFrame:
    """A digest for every row logged at the trigger slot: it and the route's rows before it, `length` in all."""
    rows = raw_log.select("seq", "route_id", "day", "departure", "jam_score", "travel_time") \
        .dropDuplicates(["seq"])
    triggers = (previous_seqs(rows.select("route_id", "seq", "departure"), max(1, length - 1), bucket_width)
                .filter(strip_ws("departure") == trigger)
                .select("route_id", F.col("seq").alias("trigger_seq"),
                        F.explode(F.concat("previous" if length > 1 else F.array().cast("array<bigint>"),
                                           F.array("seq"))).alias("seq")))
    lines = triggers.join(rows, ["route_id", "seq"]).groupBy("route_id", "trigger_seq").agg(
        F.max_by("day", "seq").alias("day"), F.sort_array(F.collect_list(F.struct("seq", _line().alias("line")))).alias("lines"))
    return lines.select("route_id", F.col("trigger_seq").alias("seq"),
                        digest_subject(F.col("route_id"), F.col("day")).alias("subject"),
                        F.concat(digest_header(F.col("route_id")), F.array_join("lines.line", "")).alias("body"))


def log_tail(raw_log: DataFrame, n: int = 2) -> DataFrame:
    """Each route's last n raw rows by arrival, oldest first (position 1 is the oldest kept)."""
    w = Window.partitionBy("route_id").orderBy(F.desc("seq"))
    # dense_rank keeps replays of the same seq together; the partial limit
    # before the shuffle keeps only n seqs per route per task.
    top = (raw_log.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
           .dropDuplicates(["seq"]))
    pos = F.row_number().over(Window.partitionBy("route_id").orderBy("seq"))
    return top.select("route_id", pos.cast("int").alias("position"), "seq", "date", "day",
                      "departure", "jam_score", "travel_time")
