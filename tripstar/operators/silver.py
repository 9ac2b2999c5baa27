"""Bronze to silver: billable filter, snake-case names, decoded codes, one row per trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as tf
from ..schemas import (
    EARLIER_DATES,
    PAYMENT_TYPE_LABELS,
    PICKUP_MONTH,
    RATE_CODE_LABELS,
    SILVER_TRIPS,
    TRIP_TYPE_LABELS,
)


def billable() -> Column:
    """The silver filter on bronze values, in SQL three-valued logic.

    dropoff >= pickup AND NOT (payment_type IN (1, 2) AND total_amount < 0).
    A NULL result drops the row: card or cash with a NULL total, and a NULL
    payment type with a negative or NULL total, are dropped on purpose.
    """
    card_or_cash_negative = F.col("payment_type").isin(1.0, 2.0) & (F.col("total_amount") < 0)
    return (F.col("lpep_dropoff_datetime") >= F.col("lpep_pickup_datetime")) & ~card_or_cash_negative


def rejection_reason() -> Column:
    """Why :func:`billable` rejects a bronze row (NULL for kept rows)."""
    pay = F.col("payment_type")
    total = F.col("total_amount")
    negative_or_null = (total < 0) | total.isNull()
    return (
        F.when(billable(), F.lit(None).cast("string"))
        .when(F.col("lpep_dropoff_datetime") < F.col("lpep_pickup_datetime"), "dropoff_before_pickup")
        .when(pay.isin(1.0, 2.0) & negative_or_null, "card_or_cash_negative_total")
        .otherwise("unknown_payment_bad_total")
    )


def cleaned_columns() -> list[Column]:
    """Silver columns computed from bronze columns, in silver table order."""
    pax = F.col("passenger_count")
    return [
        F.col("trip_id"),
        F.col("VendorID").alias("vendor_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        tf.normalize_flag(F.col("store_and_fwd_flag")).alias("store_and_fwd_flag"),
        tf.decode(F.col("RatecodeID"), RATE_CODE_LABELS).alias("rate_code"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        tf.clean_passenger_count(pax).alias("passenger_count"),
        tf.passenger_count_status(pax).alias("passenger_count_status"),
        tf.null_if_negative(F.col("trip_distance")).alias("trip_distance"),
        F.col("fare_amount"),
        F.col("extra"),
        F.col("mta_tax"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        tf.null_if_negative(F.col("congestion_surcharge")).alias("congestion_surcharge"),
        tf.null_if_negative(F.col("cbd_congestion_fee")).alias("cbd_congestion_fee"),
        tf.null_if_negative(F.col("total_amount")).alias("total_amount"),
        tf.decode(F.col("payment_type"), PAYMENT_TYPE_LABELS).alias("payment_type"),
        tf.decode(F.col("trip_type"), TRIP_TYPE_LABELS).alias("trip_type"),
        F.col("ingestion_ts"),
        F.to_date(F.col("ingestion_ts")).alias("ingestion_date"),
    ]


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Silver-form rows of bronze trips, one per billable row, no deduplication."""
    return bronze.where(billable()).select(*cleaned_columns())


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() = 1`` over a key window is planned as a WindowGroupLimit,
    so each task keeps only its local best row per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def newest_trip_order() -> list[Column]:
    """Which version of a trip survives.

    The latest delivery wins; within it the largest cleaned total (NULL last),
    so a charge beats its reversal; then the smallest values of the remaining
    columns in table order (NULL first), so every tie is broken.
    """
    order = [F.col("ingestion_ts").desc_nulls_last(), F.col("total_amount").desc_nulls_last()]
    for field in SILVER_TRIPS.fields:
        if field.name not in ("trip_id", "ingestion_ts", "total_amount"):
            order.append(F.col(field.name).asc_nulls_first())
    return order


def latest_trips(clean: DataFrame) -> DataFrame:
    """One silver row per trip_id: the newest version of each trip."""
    return latest_per_key(clean, "trip_id", newest_trip_order())


def merge_versions(stored: DataFrame | None, clean: DataFrame) -> DataFrame:
    """Stored silver rows with the newest version of each trip of ``clean`` in place of its old one.

    Both sides meet in one shuffle, by pickup month and trip, which is also the
    order in which silver is stored: a trip's id fixes its pickup time. A replaced
    row leaves its ingestion dates to the new one.
    """
    fresh = clean.withColumns({
        EARLIER_DATES: F.array().cast("array<date>"), PICKUP_MONTH: F.trunc("pickup_datetime", "month"), "_fresh": F.lit(True),
    })
    rows = fresh if stored is None else fresh.unionByName(stored.withColumn("_fresh", F.lit(False)))
    trip = [PICKUP_MONTH, "trip_id"]
    versions = Window.partitionBy(*trip).orderBy(F.desc("_fresh"), *newest_trip_order())
    added = {"_rank": F.row_number().over(versions)}
    if stored is not None:
        whole = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        dates = F.when(~F.col("_fresh"), F.array_union(EARLIER_DATES, F.array("ingestion_date")))
        added["_dates"] = F.last(dates, ignorenulls=True).over(whole)
    merged = rows.repartitionByRange(*trip).withColumns(added).where("_rank = 1")
    if stored is not None:
        merged = merged.withColumn(EARLIER_DATES, F.when(F.col("_fresh") & F.col("_dates").isNotNull(), F.col("_dates")).otherwise(F.col(EARLIER_DATES)))
    return merged.drop("_fresh", *added)


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Silver as the incremental upserts leave it, computed in one pass.

    Loading deliveries one by one with an inclusive high-water mark and
    upserting the newest version per trip keeps, for every trip, its row from
    the latest delivery that carried it; this is the same selection made over
    all of bronze at once.
    """
    return latest_trips(clean_trips(bronze))


def trim_zones(bronze_zones: DataFrame) -> DataFrame:
    """Silver zone rows: snake-case names, text trimmed of Unicode white space, distinct."""
    return bronze_zones.select(
        F.col("LocationID").alias("location_id"),
        tf.trim_whitespace(F.col("Borough")).alias("borough"),
        tf.trim_whitespace(F.col("Zone")).alias("zone"),
        tf.trim_whitespace(F.col("service_zone")).alias("service_zone"),
        F.col("ingestion_ts"),
    ).distinct()
