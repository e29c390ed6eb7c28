"""CSV scanning, stored outputs, approximate quantiles and the shape of physical plans."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_log
from travel_analytics.operators import cleaning
from travel_analytics.plans import jobs, refresh
from travel_analytics.sources.outputs import list_folders, write_csv
from travel_analytics.sources.tables import read_table, scan_raw_log_csv


def test_csv_log_keeps_file_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log")
    os.makedirs(folder)
    header = " Date ,Day,Departure,Jam Score,Travel Time\r\n"
    with open(os.path.join(folder, "a-0001.csv"), "w", newline="") as f:
        f.write(header + "2024-12-30,Monday,08:30,45,20\r\n2024-12-30,Monday,08:40,90,10")
    with open(os.path.join(folder, "a-0002.csv"), "w", newline="") as f:
        f.write(header + "2024-12-30,Monday,08:30,100,9\r\n")
    df = scan_raw_log_csv(spark, folder).withColumn("route_id", F.lit(1).cast("bigint"))
    assert sorted(r["seq"] for r in df.collect()) == [1, 2, 3]
    clean = cleaning.clean_observations(df).collect()
    by_slot = {r["departure"]: r for r in clean}
    assert by_slot["08:30"]["travel_time_min"] == 9.0


def test_refresh_stores_parquet_and_reuses_csv(spark, sf0001, scratch_dir):
    log = read_table(spark, sf0001, "traffic_log")
    built = refresh.load_or_build(spark, log, f"{scratch_dir}/new")
    assert list_folders(spark, f"{scratch_dir}/new/build-*/prepared/*.parquet")
    for table, name in zip(built, ("prepared", "daily")):
        write_csv(table, f"{scratch_dir}/old/build-0/{name}")
    for table, stored in zip(built, refresh.load_or_build(spark, log.limit(0), f"{scratch_dir}/old")):
        assert stored.dtypes == table.dtypes
        assert sorted(map(str, stored.collect())) == sorted(map(str, table.collect()))


def _ranks(values):
    return sorted(values)


def _exchange_inputs(plan):
    """For each shuffle in a plan's text, the operator directly below it."""
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = jobs.validate_slot_config(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<route_id:bigint,departure:string,enabled:boolean>" in plan
    log_plan = cleaning.clean_observations(read_table(spark, sf001, "traffic_log")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "day:string" not in log_plan.split("ReadSchema:")[1].split("\n")[0]


def test_routes_outside_the_routes_table_stay_clean(spark):
    log = raw_log(spark, [("2025-01-06", "Monday", "08:30", "80", "10")], route_id=999999)
    assert cleaning.clean_observations(log).count() == 1
    assert dt.date(2025, 1, 6) == cleaning.clean_observations(log).first()["date"]
