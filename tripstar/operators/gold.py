"""Silver to the gold star schema: date, location and payment dimensions and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as tf
from ..schemas import DIM_DATE, DIM_LOCATIONS, FACT_TRIPS
from .silver import latest_per_key


def newest_zone_order():
    """Newest stamp first; among equal stamps the greatest names (NULL lowest)."""
    return [
        F.col("ingestion_ts").desc_nulls_last(),
        F.col("borough").desc_nulls_last(),
        F.col("zone").desc_nulls_last(),
        F.col("service_zone").desc_nulls_last(),
    ]


def location_key(location_id) -> F.Column:
    """Decimal text of a stable 64-bit hash of the id's decimal text."""
    return tf.hash_key(location_id.cast("string")).cast("string")


def location_rows(silver_zones: DataFrame) -> DataFrame:
    """One dimension row per non-NULL zone id: its newest name and a hashed key.

    A renamed zone keeps its key, because the key hashes the id only.
    """
    latest = latest_per_key(
        silver_zones.where(F.col("location_id").isNotNull()), "location_id", newest_zone_order()
    )
    return latest.select(
        location_key(F.col("location_id")).alias("location_key"),
        *[F.col(f.name) for f in DIM_LOCATIONS.fields if f.name != "location_key"],
    )


def payment_rows(silver_trips: DataFrame) -> DataFrame:
    """One row per payment label present in the trips, with its hashed key."""
    labels = silver_trips.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
    return labels.select(
        tf.hash_key(F.col("payment_type")).alias("payment_key"), F.col("payment_type")
    )


def trip_dates(silver_trips: DataFrame) -> DataFrame:
    """Distinct calendar dates on which a trip was picked up or dropped off.

    One scan: both dates of a row are exploded together, then de-duplicated
    with a partial (map-side) aggregation.
    """
    both = F.array(F.to_date("pickup_datetime"), F.to_date("dropoff_datetime"))
    return (
        silver_trips.select(F.explode(both).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each date (column ``full_date``)."""
    d = F.col("full_date")
    cols = {
        "date_key": tf.date_key(d),
        "full_date": d,
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "month_name": tf.month_name(d),
        "week_of_year": tf.week_of_year(d),
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_week": F.dayofweek(d).cast("bigint"),
        "day_name": tf.day_name(d),
        "is_weekend": tf.is_weekend(d),
    }
    return dates.select(*[cols[f.name].alias(f.name) for f in DIM_DATE.fields])


def date_rows(silver_trips: DataFrame) -> DataFrame:
    """Date dimension rows for every date seen in the trips; gaps are not filled."""
    return calendar_rows(trip_dates(silver_trips))


def fact_rows(
    silver_trips: DataFrame,
    dim_date: DataFrame,
    dim_locations: DataFrame,
    dim_payments: DataFrame,
) -> DataFrame:
    """Trip fact rows: five dimension keys resolved by left joins, plus measures.

    The dimensions are keyed (one row per date, zone id and label), so the
    joins never multiply trips; a failed lookup keeps the trip with a NULL
    key. The dimension sides are small and are broadcast by the planner (its
    size estimate, or the measured size under adaptive execution, decides), so
    the trip side is never shuffled for them.
    """
    def role(dim, key, value, key_alias, value_alias):
        return dim.select(F.col(key).alias(key_alias), F.col(value).alias(value_alias))

    trips = silver_trips.select(
        "*",
        F.to_date("pickup_datetime").alias("_pickup_date"),
        F.to_date("dropoff_datetime").alias("_dropoff_date"),
    )
    joined = (
        trips.join(role(dim_date, "full_date", "date_key", "_pickup_date", "pickup_date_key"),
                   "_pickup_date", "left")
        .join(role(dim_date, "full_date", "date_key", "_dropoff_date", "dropoff_date_key"),
              "_dropoff_date", "left")
        .join(role(dim_locations, "location_id", "location_key", "pickup_location_id",
                   "pickup_location_key"), "pickup_location_id", "left")
        .join(role(dim_locations, "location_id", "location_key", "dropoff_location_id",
                   "dropoff_location_key"), "dropoff_location_id", "left")
        .join(role(dim_payments, "payment_type", "payment_key", "payment_type",
                   "payment_type_key"), "payment_type", "left")
    )
    derived = {
        "trip_key": F.col("trip_id"),
        "trip_duration_seconds": tf.duration_seconds(
            F.col("pickup_datetime"), F.col("dropoff_datetime")
        ),
    }
    return joined.select(
        *[derived.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in FACT_TRIPS.fields]
    )


def star_from_silver(silver_trips: DataFrame, silver_zones: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables computed from complete silver in one plan each."""
    dims = {
        "dim_date": date_rows(silver_trips),
        "dim_locations": location_rows(silver_zones),
        "dim_payments": payment_rows(silver_trips),
    }
    dims["fact_trips"] = fact_rows(
        silver_trips, dims["dim_date"], dims["dim_locations"], dims["dim_payments"]
    )
    return dims


