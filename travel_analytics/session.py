"""Session helpers: a tuned SparkSession and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.travel_analytics.outputDir"


def build_session(master: str | None = None, app_name: str = "travel_analytics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    AQE re-plans joins at run time: per-route statistics tables are broadcast
    only when their measured size is under the broadcast threshold, skewed
    shuffle partitions (one busy route) are split, and small partitions are
    coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session.  Only a local session without one gets a fresh
    temporary folder of its own (tests); a cluster session must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="travel-analytics-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/travel_analytics_outputs"


def fresh_location(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job; its first write makes the folder."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_location(spark: SparkSession, name: str) -> str:
    """Where a job keeps its output `name`.

    Under the folder that the session names for outputs the place is always the
    same, so a later run replaces, continues or reuses what an earlier one wrote.
    Without such a folder every run gets a new one.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else fresh_location(spark, name)


def materialize(df):
    """Compute a DataFrame once and cut its lineage (reliable checkpoint in the shared folder).

    Used where one expensive intermediate (the cleaned log) feeds several
    branches of a plan: without it each branch would re-scan and re-shuffle
    the raw log.  The checkpoint keeps the output partitioning, so later
    per-(route, date) steps need no new exchange.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
