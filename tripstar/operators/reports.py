"""Dashboard and audit aggregates over silver trips and the star schema.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot group (one busy pickup zone holds about a tenth of all trips) is reduced
inside each task before anything is shuffled. Windows only ever run over the
already aggregated, small per-group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as tf


def _duration() -> Column:
    return tf.duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def _pickup_month() -> Column:
    return tf.month_label(F.col("pickup_datetime")).alias("pickup_month")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_trip_summary(silver: DataFrame) -> DataFrame:
    """Trips, passengers, distance, fares, revenue and mean duration per pickup date."""
    return silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        F.sum("fare_amount").alias("fare"),
        F.sum("total_amount").alias("revenue"),
        F.avg(_duration()).alias("avg_duration_seconds"),
    )


def revenue_by_payment_month(silver: DataFrame) -> DataFrame:
    """Revenue, tips and mean charge per pickup month and payment label."""
    return silver.groupBy(_pickup_month(), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.avg("total_amount").alias("avg_total"),
    )


def borough_flow_matrix(fact: DataFrame, dim_date: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Trips per pickup month and (pickup borough, dropoff borough), over the star schema."""
    months = dim_date.select(
        F.col("date_key").alias("pickup_date_key"),
        tf.month_label(F.col("full_date")).alias("pickup_month"),
    )
    pick = dim_locations.select(
        F.col("location_key").alias("pickup_location_key"), F.col("borough").alias("pickup_borough")
    )
    drop = dim_locations.select(
        F.col("location_key").alias("dropoff_location_key"), F.col("borough").alias("dropoff_borough")
    )
    return (
        fact.select("pickup_date_key", "pickup_location_key", "dropoff_location_key")
        .join(months, "pickup_date_key", "left")
        .join(pick, "pickup_location_key", "left")
        .join(drop, "dropoff_location_key", "left")
        .groupBy("pickup_month", "pickup_borough", "dropoff_borough")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_pickup_zones_month(silver: DataFrame, dim_locations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones of each month, ties at the cut kept.

    The ranking window runs over one row per (month, zone), never over trips.
    """
    per_zone = (
        silver.where(F.col("pickup_location_id").isNotNull())
        .groupBy(_pickup_month(), "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = per_zone.withColumn(
        "trip_rank", F.rank().over(Window.partitionBy("pickup_month").orderBy(F.desc("trips")))
    ).where(F.col("trip_rank") <= top)
    names = dim_locations.select(F.col("location_id").alias("pickup_location_id"), "zone")
    return ranked.join(names, "pickup_location_id", "left").select(
        "pickup_month", "pickup_location_id", "zone", "trips", "trip_rank"
    )


def weekend_share_by_zone(silver: DataFrame) -> DataFrame:
    """Share of trips picked up on a Saturday or Sunday, per pickup zone."""
    weekend = tf.is_weekend(F.to_date("pickup_datetime"))
    agg = silver.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), _count_if(weekend).alias("weekend_trips")
    )
    return agg.withColumn("weekend_share", F.col("weekend_trips") / F.col("trips"))


def _pickup_boroughs(silver: DataFrame, dim_locations: DataFrame) -> DataFrame:
    names = dim_locations.select(
        F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough")
    )
    return silver.join(names, "pickup_location_id", "left")


def tip_rate_by_payment_borough(silver: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Tips over fares per payment label and pickup borough, on trips with a fare and a tip."""
    tipped = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    return (
        _pickup_boroughs(silver, dim_locations)
        .groupBy("payment_type", "pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _count_if(tipped).alias("tipped_fare_trips"),
            F.sum(F.when(tipped, F.col("tip_amount"))).alias("_tips"),
            F.sum(F.when(tipped, F.col("fare_amount"))).alias("_fares"),
        )
        .select(
            "payment_type", "pickup_borough", "trips", "tipped_fare_trips",
            (F.col("_tips") / F.col("_fares")).alias("tip_rate"),
        )
    )


def _monthly_share(silver: DataFrame, column: str) -> DataFrame:
    counts = silver.groupBy(_pickup_month(), column).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def rate_code_mix_month(silver: DataFrame) -> DataFrame:
    """Trips and share of the month per decoded rate code."""
    return _monthly_share(silver, "rate_code")


def vendor_share_month(silver: DataFrame) -> DataFrame:
    """Trips and market share of the month per meter vendor."""
    return _monthly_share(silver, "vendor_id")


def hourly_demand_profile(silver: DataFrame) -> DataFrame:
    """Trips, mean distance and mean duration per day of week and pickup hour."""
    return silver.groupBy(
        F.dayofweek(F.to_date("pickup_datetime")).alias("day_of_week"),
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(_duration()).alias("avg_duration_seconds"),
    )


def duration_percentiles_by_zone(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of duration per pickup zone.

    ``percentile`` keeps a value-to-count map per group, so memory follows the
    number of distinct durations, not the number of trips in a busy zone.
    """
    d = _duration()
    return (
        silver.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile(d, 0.5).alias("median_seconds"),
            F.percentile(d, 0.9).alias("p90_seconds"),
        )
    )


def zone_pair_speed(silver: DataFrame) -> DataFrame:
    """Mean speed in miles per hour per (pickup, dropoff) zone pair, over timed trips."""
    d = _duration()
    timed = (d > 0) & F.col("trip_distance").isNotNull()
    agg = (
        silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _count_if(timed).alias("timed_trips"),
            F.sum(F.when(timed, F.col("trip_distance"))).alias("_miles"),
            F.sum(F.when(timed, d)).alias("_seconds"),
        )
    )
    return agg.select(
        "pickup_location_id", "dropoff_location_id", "trips", "timed_trips",
        F.when(F.col("timed_trips") > 0, F.col("_miles") / (F.col("_seconds") / 3600.0)).alias("avg_mph"),
    )


def passenger_status_month(silver: DataFrame) -> DataFrame:
    """Trips and passengers per pickup month and passenger-count status."""
    return silver.groupBy(_pickup_month(), "passenger_count_status").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
    )


def rolling_7day_trips_borough(silver: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Trips per day and over the trailing seven calendar days, per pickup borough."""
    daily = (
        _pickup_boroughs(silver, dim_locations)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips_day"))
    )
    trailing = (
        Window.partitionBy("pickup_borough")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("trips_7d", F.sum("trips_day").over(trailing))


def revenue_month_over_month(silver: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's and the relative change."""
    ts = F.col("pickup_datetime")
    monthly = silver.groupBy(
        (F.year(ts) * 12 + F.month(ts) - 1).alias("_month_index"), _pickup_month()
    ).agg(F.sum("total_amount").alias("revenue"))
    previous = monthly.select(
        (F.col("_month_index") + 1).alias("_month_index"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(previous, "_month_index", "left")
    ratio = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return joined.select("pickup_month", "revenue", "prev_revenue", ratio.alias("change_ratio"))


def surcharge_revenue_month(silver: DataFrame) -> DataFrame:
    """Congestion surcharge and congestion-zone fee totals per pickup month."""
    return silver.groupBy(_pickup_month()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("congestion_surcharge").alias("congestion_total"),
        F.sum("cbd_congestion_fee").alias("cbd_total"),
        _count_if(F.col("cbd_congestion_fee") > 0).alias("cbd_trips"),
    )


def zone_daily_activity(silver: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone and day, from one scan and one aggregation."""
    ends = F.explode(
        F.array(
            F.struct(
                F.to_date("pickup_datetime").alias("activity_date"),
                F.col("pickup_location_id").alias("location_id"),
                F.lit(1).alias("p"), F.lit(0).alias("d"),
            ),
            F.struct(
                F.to_date("dropoff_datetime").alias("activity_date"),
                F.col("dropoff_location_id").alias("location_id"),
                F.lit(0).alias("p"), F.lit(1).alias("d"),
            ),
        )
    )
    return (
        silver.select(ends.alias("e"))
        .select("e.*")
        .where(F.col("location_id").isNotNull())
        .groupBy("activity_date", "location_id")
        .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
    )


def zone_name_history(silver_zones: DataFrame) -> DataFrame:
    """Validity intervals of each zone's versions, with a current flag and a change flag."""
    from .gold import newest_zone_order
    from .silver import latest_per_key

    versions = latest_per_key(
        silver_zones.where(F.col("location_id").isNotNull()),
        ["location_id", "ingestion_ts"],
        newest_zone_order()[1:],
    ).withColumnRenamed("ingestion_ts", "valid_from")
    w = Window.partitionBy("location_id").orderBy("valid_from")
    same = None
    for c in ("borough", "zone", "service_zone"):
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    valid_to = F.lead("valid_from").over(w)
    return versions.select(
        "location_id", "valid_from", valid_to.alias("valid_to"), "borough", "zone", "service_zone",
        valid_to.isNull().alias("is_current"),
        F.when(F.row_number().over(w) == 1, F.lit(True)).otherwise(~same).alias("changed"),
    )


def trip_revision_summary(clean: DataFrame) -> DataFrame:
    """Per pickup month: trips, and how many came in several deliveries or amounts.

    Silver holds exactly the trip ids of the clean rows, and all versions of a
    trip share its pickup time (it is part of the id), so one aggregation per
    trip followed by one per month gives every count.
    """
    per_trip = clean.groupBy("trip_id").agg(
        F.first(tf.month_label(F.col("pickup_datetime"))).alias("pickup_month"),
        F.count(F.lit(1)).alias("rows"),
        (F.min("ingestion_ts") < F.max("ingestion_ts")).alias("redelivered"),
        # A missing amount beside a known one is a change too.
        ((F.min("total_amount") < F.max("total_amount")) | F.count("total_amount").between(1, F.count(F.lit(1)) - 1)).alias("changed"),
    )
    return per_trip.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("redelivered")).alias("multi_delivery_trips"),
        _count_if(F.col("changed")).alias("amount_changed_trips"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"),
    )
