"""Streaming jobs of ``(spark, data_dir)`` that read bronze as an append stream.

Bronze is loaded delivery by delivery with the batch bronze load; after each
delivery the stream is triggered once (``availableNow``) from its checkpoint,
so every micro-batch is one delivery and every trigger is a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import loads
from ..plans.layers_sql import BRONZE_SQL, SILVER_TRIPS_SQL
from ..plans.warehouse import delivery_times, new_warehouse
from ..sources import raw
from . import jobs


def _deliver_and_trigger(spark: SparkSession, data_dir: str, label: str, start):
    trips = raw.all_trips(spark, data_dir)
    wh = new_warehouse(spark, label)
    checkpoint = f"{wh.location}/_checkpoints/{label}"
    for stamp in delivery_times(trips):
        loads.load_bronze_trips(wh, trips.where(F.unix_micros("delivered_at") == stamp))
        query = start(wh, checkpoint)
        query.awaitTermination()
    return wh


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current from the bronze stream, one upsert per delivery."""
    wh = _deliver_and_trigger(spark, data_dir, "silver-stream", jobs.silver_upsert)
    return wh.read("silver_trips")


STREAM_SILVER_UPSERT_SQL = SILVER_TRIPS_SQL


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per pickup hour and zone, from a stateful windowed stream."""
    wh = _deliver_and_trigger(spark, data_dir, "hourly-stream", jobs.hourly_pickups)
    return wh.read("hourly_pickups").select("window_start", "window_end", "PULocationID", "trips")


STREAM_HOURLY_PICKUPS_SQL = BRONZE_SQL + """
, hours AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS h, PULocationID FROM bronze
)
SELECT timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end,
       PULocationID, count(*) AS trips
FROM hours GROUP BY h, PULocationID"""
