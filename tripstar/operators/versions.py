"""What trips looked like at an instant: restated revenue, reversals, trips under way, zone names of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as tf
from ..schemas import TRIP_MART
from .silver import latest_per_key, newest_trip_order


def _amount(total: Column) -> Column:
    """A total that can be added up: NaN counts as missing."""
    return F.when(~F.isnan(total), total)


def _sum(total: Column) -> Column:
    return F.coalesce(F.sum(total), F.lit(0.0))


def revenue_restatements(clean: DataFrame) -> DataFrame:
    """Each month's trips and revenue as known after each delivery that held trips of it.

    Every delivery of a trip becomes one entry of a change log, with the total
    that it replaces. Sums of the log per month and delivery are few, so the
    running totals over them need no trip again.
    """
    log = latest_per_key(clean.repartition("trip_id"), ["trip_id", "ingestion_ts"], newest_trip_order()[1:])
    versions = Window.partitionBy("trip_id").orderBy("ingestion_ts")
    total = _amount(F.col("total_amount"))
    log = log.select(
        tf.month_label(F.col("pickup_datetime")).alias("pickup_month"),
        F.col("ingestion_ts").alias("as_of"),
        total.alias("total"),
        F.lag(total).over(versions).alias("previous"),
        (F.row_number().over(versions) == 1).alias("is_new"),
    )
    changes = log.groupBy("pickup_month", "as_of").agg(
        F.count_if("is_new").alias("new_trips"),
        F.count_if(~F.col("is_new") & ~F.col("total").eqNullSafe(F.col("previous"))).alias("changed_trips"),
        F.sum(F.coalesce("total", F.lit(0.0)) - F.coalesce("previous", F.lit(0.0))).alias("change"),
    )
    so_far = Window.partitionBy("pickup_month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "pickup_month", "as_of", F.sum("new_trips").over(so_far).alias("trips"), "new_trips", "changed_trips",
        F.sum("change").over(so_far).alias("revenue"),
    )


def revenue_net_of_reversals(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Monthly revenue without charges that their own delivery also reversed.

    A reversal is a bronze row of the same trip and delivery with a negative
    total. Reversals of earlier deliveries don't count, since the charge came again.
    """
    reversals = bronze.where("total_amount < 0").select("trip_id", "ingestion_ts", F.lit(True).alias("reversal")).distinct()
    total = _amount(F.col("total_amount"))
    trips = silver.join(reversals, ["trip_id", "ingestion_ts"], "left").select(
        tf.month_label(F.col("pickup_datetime")).alias("pickup_month"),
        total.alias("total"),
        F.coalesce(F.col("reversal") & (total > 0), F.lit(False)).alias("reversed"),
    )
    return trips.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("reversed").alias("reversed_trips"),
        _sum(F.col("total")).alias("gross_revenue"),
        _sum(F.when(F.col("reversed"), F.col("total"))).alias("reversed_revenue"),
        _sum(F.when(~F.col("reversed"), F.col("total"))).alias("net_revenue"),
    )


def peak_trips_in_progress(silver: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Per pickup borough and day, the most trips under way at a pickup, and the first such pickup.

    Starts and ends are swept hour by hour: each hour begins with the trips
    that all earlier hours leave under way, so no task holds a whole borough.
    """
    boroughs = dim_locations.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    trips = silver.join(boroughs, "pickup_location_id", "left")
    lasts = (F.col("pickup_datetime") < F.col("dropoff_datetime")).cast("long")
    events = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), lasts.alias("change"), F.lit(True).alias("is_pickup")),
        F.struct(F.col("dropoff_datetime").alias("at"), (-lasts).alias("change"), F.lit(False).alias("is_pickup")),
    )
    instants = (
        trips.select("pickup_borough", F.inline(events)).groupBy("pickup_borough", "at")
        .agg(F.sum("change").alias("change"), F.max("is_pickup").alias("is_pickup"))
        .withColumn("hour", F.date_trunc("hour", F.col("at")))
    )
    earlier = Window.partitionBy("pickup_borough").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("pickup_borough", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(F.col("pickup_borough").alias("b"), F.col("hour").alias("h"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("pickup_borough", "hour").orderBy("at")
    swept = instants.withColumn("under_way", F.sum("change").over(within)).join(
        hours, F.col("pickup_borough").eqNullSafe(F.col("b")) & (F.col("hour") == F.col("h"))
    )
    most = F.min(F.struct((-F.col("before") - F.col("under_way")).alias("fewest"), "at"))
    peaks = swept.where("is_pickup").groupBy("pickup_borough", F.to_date("at").alias("pickup_date")).agg(most.alias("peak"))
    return peaks.select("pickup_borough", "pickup_date", (-F.col("peak.fewest")).alias("peak_trips"), F.col("peak.at").alias("peak_time"))


def trip_mart(silver: DataFrame, zone_history: DataFrame) -> DataFrame:
    """One wide row per trip, with zone and borough names as they were when it took place.

    All versions of a zone travel as one row, so the join can't repeat a trip;
    a trip before a zone's first version gets that version's names.
    """
    versions = zone_history.groupBy("location_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "borough", "zone"))).alias("versions")
    )

    def named(trips: DataFrame, end: str) -> DataFrame:
        at = F.col(f"{end}_datetime").cast("timestamp")
        known = F.filter("versions", lambda v: v["valid_from"] <= at)
        version = F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
        zones = versions.withColumnRenamed("location_id", f"{end}_location_id")
        return (
            trips.join(zones, f"{end}_location_id", "left").withColumn("version", version)
            .withColumns({f"{end}_borough": F.col("version.borough"), f"{end}_zone": F.col("version.zone")})
            .drop("versions", "version")
        )

    pickup = F.col("pickup_datetime")
    rows = named(named(silver, "pickup"), "dropoff").withColumns({
        "pickup_month": tf.month_label(pickup),
        "day_name": tf.day_name(F.to_date(pickup)),
        "is_weekend": tf.is_weekend(F.to_date(pickup)),
        "trip_duration_seconds": tf.duration_seconds(pickup, F.col("dropoff_datetime")),
    })
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_MART.fields])
