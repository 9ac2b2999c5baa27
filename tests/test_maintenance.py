"""Withdrawn deliveries, merged fact files, and whole folders of differing trip files."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from tripstar.plans import loads, warehouse
from tripstar.schemas import DELIVERY_KEY
from tripstar.session import conf
from tripstar.sources import raw


def fact_files(wh) -> dict[str, float]:
    import os

    return {f: os.path.getmtime(f) for f in glob.glob(f"{wh.path('fact_trips').removeprefix('file:')}/*/*.parquet")}


def test_files_are_grouped_by_layout_without_a_call_for_each(spark, small_dir, tmp_path):
    rows = spark.read.parquet(raw.table_path(small_dir, "trip_records")).drop("delivered_at", "source_file").limit(50)
    rows.repartition(40).write.parquet(f"{tmp_path}/a")
    rows.drop("ehail_fee").withColumn("payment_type", F.col("payment_type").cast("long")).repartition(40).write.parquet(f"{tmp_path}/b")
    files = spark.read.parquet(f"{tmp_path}/*").inputFiles()
    groups = raw.files_by_layout(spark, files)
    assert sorted(map(len, groups)) == sorted(len([f for f in files if f"/{d}/" in f]) for d in "ab")
    wh = warehouse.new_warehouse(spark, "files")
    load_time = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    loads.load_trip_files(wh, f"{tmp_path}/*", load_time)
    valid = rows.where("lpep_pickup_datetime <= lpep_dropoff_datetime")
    assert wh.read("bronze_trips").count() == 2 * valid.count()
    assert {r[0] for r in wh.read("bronze_trips").groupBy("payment_type").count().collect()} == {r[0] for r in valid.select("payment_type").distinct().collect()}


def test_loading_a_folder_needs_the_bronze_table(spark, small_dir):
    from pyspark.errors import AnalysisException

    wh = warehouse.new_warehouse(spark, "no-bronze")
    spark.sql(f"DROP TABLE {wh.table('bronze_trips')}")
    with pytest.raises(AnalysisException):
        loads.load_trip_files(wh, raw.table_path(small_dir, "trip_records"))
