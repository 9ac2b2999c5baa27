"""Trip files whose columns and types differ, and sorted files of the fact."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from tripstar.plans import warehouse
from tripstar.session import conf, configure
from tripstar.sources import raw


def test_files_of_different_schemas_lose_no_value(spark, small_dir, tmp_path):
    rows = spark.read.parquet(raw.table_path(small_dir, "trip_records")).where("passenger_count is not null").limit(60)
    folder = raw.table_path(str(tmp_path), "trip_records")
    fee = rows.withColumn("cbd_congestion_fee", F.lit(0.75))
    rows.drop("cbd_congestion_fee").coalesce(1).write.parquet(f"{folder}")
    fee.coalesce(1).write.mode("append").parquet(folder)
    fee.withColumn("passenger_count", F.col("passenger_count").cast("int")).coalesce(1).write.mode("append").parquet(folder)
    read = raw.typed_trips(spark, str(tmp_path))
    assert read.count() == 180
    assert read.where("cbd_congestion_fee = 0.75").count() == 120
    assert read.where("passenger_count is null").count() == 0


def test_delivery_filter_reaches_the_scan(spark, small_dir):
    from tripstar.operators.incremental import mark_literal

    one = raw.typed_trips(spark, small_dir).where(F.col("delivered_at") == mark_literal(1_707_000_000_000_000))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(delivered_at" in plan


def test_every_fact_file_is_sorted_by_location_keys(spark, small_dir):
    with conf(spark, spark__sql__files__maxPartitionBytes="20000", spark__sql__files__openCostInBytes="0"):
        wh = warehouse.initial_load(spark, small_dir, "sorted")
    files = glob.glob(f"{wh.path('fact_trips').removeprefix('file:')}/*/*.parquet")
    assert len(files) > 3
    for file in files:
        keys = [(r[0] or "", r[1] or "") for r in spark.read.parquet(file).coalesce(1).select("pickup_location_key", "dropoff_location_key").collect()]
        assert keys == sorted(keys)


def test_a_task_reads_little_of_large_files(spark, tmp_path):
    configure(spark)
    spark.range(3_000_000).select(F.rand(1).alias("fare_amount")).coalesce(1).write.parquet(f"{tmp_path}/trips")
    with conf(spark, spark__sql__files__minPartitionNum="1"):
        assert spark.read.parquet(f"{tmp_path}/trips").rdd.getNumPartitions() > 1
