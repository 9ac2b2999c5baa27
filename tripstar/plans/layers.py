"""The warehouse layers computed straight from the raw inputs, as one plan each.

These give the same tables the delivery-by-delivery loads leave behind (see
``tripstar.plans.loads``), without writing anything: reports and checks read
them when they need complete silver or gold data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bronze as bronze_ops
from ..operators import gold as gold_ops
from ..operators import silver as silver_ops
from ..session import configure
from ..sources import raw

# Insert time given to zone rows that arrive without a stamp, fixed so that
# job runs are reproducible. Interactive loads pass the current time instead.
ZONE_LOAD_TIME = dt.datetime(2026, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def stamp_zones(zones: DataFrame, load_time: dt.datetime = ZONE_LOAD_TIME) -> DataFrame:
    """Bronze zone rows: values unchanged, a missing stamp set to the load time."""
    return zones.withColumn(
        "ingestion_ts", F.coalesce(F.col("ingestion_ts"), F.lit(load_time).cast("timestamp"))
    )


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips of all deliveries, typed and text files alike."""
    configure(spark)
    return bronze_ops.to_bronze(raw.all_trips(spark, data_dir))


def bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return stamp_zones(raw.zone_rows(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billable bronze row in silver form, before de-duplication."""
    return silver_ops.clean_trips(bronze_trips(spark, data_dir))


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips: the newest version of each trip."""
    return silver_ops.latest_trips(clean_trips(spark, data_dir))


def silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver zones: one row per distinct trimmed zone version."""
    return silver_ops.trim_zones(bronze_zones(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The gold dimensions and fact built from complete silver."""
    return gold_ops.star_from_silver(silver_trips(spark, data_dir), silver_zones(spark, data_dir))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir)["fact_trips"]


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_ops.location_rows(silver_zones(spark, data_dir))
