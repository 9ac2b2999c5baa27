"""Streaming loads: results equal the batch loads, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir
from tripstar.plans import layers
from tripstar.plans.warehouse import new_warehouse
from tripstar.streaming import jobs, runs
from tripstar.streaming.sources import trip_file_stream


@pytest.mark.parametrize("name", ["stream_silver_upsert", "stream_hourly_pickups"])
def test_bronze_streams_match_sql(spark, name):
    d = sf_dir("sf0.001")
    df = getattr(runs, name)(spark, d)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_for(d), getattr(runs, name.upper() + "_SQL")))


def test_bronze_ingest_survives_lost_checkpoint(spark):
    d = sf_dir("sf0.001")
    wh = new_warehouse(spark, "test-ingest")
    landing = f"{wh.location}/_landing"
    typed = spark.read.parquet(f"{d}/trip_records.parquet")
    stamps = sorted(r.t for r in typed.select(F.unix_micros("delivered_at").alias("t")).distinct().collect())[:3]
    for i, stamp in enumerate(stamps):
        typed.where(F.unix_micros("delivered_at") == stamp).coalesce(1).write.parquet(f"{landing}/typed/{i:05d}")
        stream = trip_file_stream(spark, f"{landing}/typed", f"{landing}/text")
        jobs.bronze_ingest(wh, stream, f"{wh.location}/_ck").awaitTermination()
    first = rows_of_spark(wh.read("bronze_trips"))
    # A new checkpoint sees every landed file again: nothing may be appended twice.
    stream = trip_file_stream(spark, f"{landing}/typed", f"{landing}/text")
    jobs.bronze_ingest(wh, stream, f"{wh.location}/_ck_lost").awaitTermination()
    assert_same_rows(rows_of_spark(wh.read("bronze_trips")), first)
    expected = layers.bronze_trips(spark, d).where(
        F.unix_micros("ingestion_ts").isin(stamps)
    )
    assert_same_rows(first, rows_of_spark(expected))
