"""Streaming loads of the warehouse.

Every query here is started with a trigger and a checkpoint folder and
returns the running query; ``availableNow`` processes what has landed and
stops, which is how a scheduled refresh runs. Micro-batches are applied by
the idempotent loads of ``tripstar.plans.loads``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.incremental import high_water_mark, mark_literal
from ..plans import loads
from ..operators.bronze import delivery_key
from ..plans.warehouse import catch_up, deliveries, load_delivery, zone_times
from ..schemas import DELIVERED_TRIPS
from ..sources.catalog import Warehouse
from ..session import conf
from ..sources.tables import recover, upsert
from .sources import table_stream


def _start(df: DataFrame, sink, checkpoint: str, name: str, available_now: bool = True,
           mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_ingest(wh: Warehouse, trips: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each landed trip delivery to bronze, stamped with its delivery time.

    A delivery that bronze already holds is skipped, so
    restarts never append a delivery twice; a file landing again with a new
    delivery time is a new delivery and is appended again.
    """
    wh.refresh_reads = True
    def sink(batch: DataFrame, batch_id: int) -> None:
        loads.put_bronze_trips(wh, batch.where(~delivery_key().isin(list(wh.deliveries()))))

    return _start(trips, sink, checkpoint, f"bronze_ingest_{wh.prefix}", available_now)


def silver_upsert(wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert silver from bronze read as an append stream, one micro-batch at a time.

    Each micro-batch is cleaned, reduced to the newest row per trip and
    upserted on ``trip_id``; replaying it gives the same silver.
    """
    wh.refresh_reads = True
    bronze = table_stream(wh.spark, wh.path("bronze_trips"), DELIVERED_TRIPS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        recover(wh)
        loads.put_silver_trips(wh, batch)

    return _start(bronze, sink, checkpoint, f"silver_upsert_{wh.prefix}", available_now)


def hourly_pickups(
    wh: Warehouse, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Bronze rows per pickup hour and zone, kept current as deliveries stream in.

    Stateful windowed count without a watermark: a row years late still
    updates its window. Only the windows a micro-batch changed are emitted
    (update mode) and upserted into the ``hourly_pickups`` table, partitioned
    by the window's month so an update rewrites only the months it touches.
    The state is split into ``state_partitions`` parts (default: the
    cluster's cores), fixed by the checkpoint when the query first starts.
    """
    wh.refresh_reads = True
    bronze = table_stream(wh.spark, wh.path("bronze_trips"), DELIVERED_TRIPS)
    counts = bronze.groupBy(F.window("lpep_pickup_datetime", "1 hour").alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        recover(wh)
        rows = batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "PULocationID",
            "trips",
            F.concat_ws("|", F.unix_micros("w.start").cast("string"),
                        F.coalesce(F.col("PULocationID").cast("string"), F.lit("null"))).alias("window_key"),
            F.trunc(F.to_date("w.start"), "month").alias("window_month"),
        )
        upsert(wh, "hourly_pickups", rows, "window_key", sort_by=["window_start", "PULocationID"])

    parts = state_partitions or wh.spark.sparkContext.defaultParallelism
    with conf(wh.spark, spark__sql__shuffle__partitions=str(parts)):
        return _start(counts, sink, checkpoint, f"hourly_pickups_{wh.prefix}", available_now, mode="update")


def warehouse_refresh(
    wh: Warehouse, trips: DataFrame, zones: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run every warehouse load for each landed trip delivery.

    A micro-batch appends its delivery to bronze (unless bronze already holds
    it), then loads zones stamped by then, silver, the dimensions and the
    fact, exactly as one run of the batch build.
    """
    wh.refresh_reads = True
    zone_stamps = zone_times(zones)

    def sink(batch: DataFrame, batch_id: int) -> None:
        for delivery in deliveries(batch):
            if delivery[1] in wh.deliveries():
                catch_up(wh, zones, zone_stamps)
            else:
                recover(wh)
                same_file = F.col("source_file").eqNullSafe(F.lit(delivery[2]))
                loads.prepare_bronze_trips(wh, batch.where((F.col("delivered_at") == mark_literal(delivery[0])) & same_file))
                load_delivery(wh, delivery, zones, zone_stamps)

    return _start(trips, sink, checkpoint, f"warehouse_refresh_{wh.prefix}", available_now)


def zone_dimension(
    wh: Warehouse, zones: DataFrame, checkpoint: str, load_time: dt.datetime, available_now: bool = True
) -> StreamingQuery:
    """Store each zone delivery in bronze and silver zones and upsert the location dimension.

    Rows without a stamp are stamped with ``load_time``. A replayed
    micro-batch is skipped when bronze zones already hold its stamp.
    """
    wh.refresh_reads = True
    def sink(batch: DataFrame, batch_id: int) -> None:
        recover(wh)
        stamped = batch.withColumn(
            "ingestion_ts", F.coalesce(F.col("ingestion_ts"), F.lit(load_time).cast("timestamp"))
        )
        mark = high_water_mark(wh.read("bronze_zones"))
        loads.load_bronze_zones(wh, stamped.where(F.col("ingestion_ts") > mark_literal(mark)))
        loads.load_silver_zones(wh)
        loads.load_dim_locations(wh)

    return _start(zones, sink, checkpoint, f"zone_dimension_{wh.prefix}", available_now)
