"""Jobs that run the warehouse loads on real tables and return what they wrote.

Each job creates a fresh warehouse under the session's shared folder (the
``spark.checkpoint.dir``), runs its loads in delivery order and returns the
written table read back. The ``*_SQL`` constants state the expected tables in
DuckDB SQL over the raw inputs.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from ..sources import raw
from . import layers, loads
from .layers_sql import (
    BRONZE_SQL,
    BRONZE_TRIPS_SQL,
    CLEAN_TRIPS_SQL,
    FACT_TRIPS_SQL,
    SILVER_TRIPS_SQL,
    STAR_SQL,
    TYPED_BRONZE_TRIPS_SQL,
    ZONES_SQL,
)
from .warehouse import deliveries, initial_load, new_warehouse, zone_times


def _append_each_delivery(spark: SparkSession, rows: DataFrame, label: str, after=None):
    """Load deliveries into bronze by landing time, all written in one pass; runs ``after`` at each time."""
    wh = new_warehouse(spark, label)
    found = deliveries(rows)
    loads.prepare_bronze_trips(wh, rows.where(F.col("delivered_at").isNotNull()))
    for _, landed in groupby(found, key=lambda delivery: delivery[0]):
        loads.publish_bronze_trips(wh, [key for _, key, _ in landed])
        if after:
            after(wh)
    return wh


def load_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each typed trip delivery to bronze, in arrival order; returns bronze."""
    configure(spark)
    wh = _append_each_delivery(spark, raw.typed_trips(spark, data_dir), "bronze")
    return wh.read("bronze_trips")


LOAD_BRONZE_TRIPS_SQL = TYPED_BRONZE_TRIPS_SQL


def load_bronze_trips_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each typed and text trip delivery to bronze; returns bronze."""
    configure(spark)
    wh = _append_each_delivery(spark, raw.all_trips(spark, data_dir), "bronze-mixed")
    return wh.read("bronze_trips")


LOAD_BRONZE_TRIPS_MIXED_TYPES_SQL = BRONZE_TRIPS_SQL


def load_bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every zone row into an empty bronze zone table; returns the table."""
    wh = new_warehouse(spark, "zones")
    loads.load_bronze_zones(wh, raw.zone_rows(spark, data_dir), layers.ZONE_LOAD_TIME)
    return wh.read("bronze_zones")


LOAD_BRONZE_ZONES_SQL = ZONES_SQL + "\nSELECT * FROM bronze_zones"


def clean_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips in silver form, before de-duplication."""
    return layers.clean_trips(spark, data_dir)


CLEAN_BRONZE_TRIPS_SQL = CLEAN_TRIPS_SQL


def load_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: append to bronze, then upsert silver from its mark; returns silver."""
    configure(spark)
    wh = _append_each_delivery(spark, raw.all_trips(spark, data_dir), "silver", loads.load_silver_trips)
    return wh.read("silver_trips")


LOAD_SILVER_TRIPS_SQL = SILVER_TRIPS_SQL


def _zone_runs(spark: SparkSession, data_dir: str, with_dimension: bool):
    wh = new_warehouse(spark, "silver-zones")
    loads.load_bronze_zones(wh, raw.zone_rows(spark, data_dir), layers.ZONE_LOAD_TIME)
    for stamp in zone_times(wh.read("bronze_zones")):
        loads.load_silver_zones(wh, upto=stamp)
        if with_dimension:
            loads.load_dim_locations(wh, upto=stamp)
    return wh


def load_silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver zone run per zone delivery, in stamp order; returns silver zones."""
    return _zone_runs(spark, data_dir, False).read("silver_zones")


LOAD_SILVER_ZONES_SQL = ZONES_SQL + "\nSELECT * FROM silver_zones"


def load_dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver zone runs, each followed by a location dimension upsert; returns the dimension."""
    return _zone_runs(spark, data_dir, True).read("dim_locations")


LOAD_DIM_LOCATIONS_SQL = STAR_SQL + "\nSELECT * FROM dim_locations"


def load_dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_load(spark, data_dir, "payments", last="dim_payments").read("dim_payments")


LOAD_DIM_PAYMENTS_SQL = STAR_SQL + "\nSELECT * FROM dim_payments"


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_load(spark, data_dir, "dates", last="dim_date").read("dim_date")


LOAD_DIM_DATE_SQL = STAR_SQL + "\nSELECT * FROM dim_date"


def load_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_load(spark, data_dir, "fact").read("fact_trips")


LOAD_FACT_TRIPS_SQL = FACT_TRIPS_SQL


def quarantine_unbillable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows the silver filter rejects, written to the quarantine table and read back."""
    wh = new_warehouse(spark, "quarantine")
    loads.load_bronze_trips(wh, raw.all_trips(spark, data_dir))
    loads.load_quarantine(wh)
    return wh.read("quarantine")


QUARANTINE_UNBILLABLE_TRIPS_SQL = BRONZE_SQL + """
SELECT *, CASE WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup'
               WHEN payment_type IN (1, 2) AND (total_amount < 0 OR total_amount IS NULL)
                 THEN 'card_or_cash_negative_total'
               ELSE 'unknown_payment_bad_total' END AS reason
FROM bronze
WHERE NOT coalesce(lpep_dropoff_datetime >= lpep_pickup_datetime
                   AND NOT (payment_type IN (1, 2) AND total_amount < 0), false)"""

