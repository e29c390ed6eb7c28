"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from travel_analytics.session import checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder, not yet made, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Several later steps can then read it without computing it again, a lost
    executor costs nothing, and the planner knows its size, so that it
    broadcasts the table only below the session's broadcast threshold.
    """
    path = shared_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
