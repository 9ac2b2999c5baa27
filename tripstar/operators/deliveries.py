"""What became of each delivery's rows, and which deliveries repeat earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import BRONZE_TRIPS, TIME_COLUMNS
from .bronze import to_bronze, valid_times
from .silver import billable, cleaned_columns, newest_trip_order

# A trip_id already stands for these.
_IN_TRIP_ID = {"trip_id", "VendorID", *TIME_COLUMNS, "PULocationID", "DOLocationID"}


def reconcile_deliveries(raw: DataFrame) -> DataFrame:
    """Per delivery, its rows by what silver made of them, and the revenue it still carries.

    ``raw`` holds canonical trip rows of all deliveries. A row is invalid (its
    times), unbillable, superseded by a later delivery of its trip, current
    (silver's row of the trip), or outranked within its landing time.
    """
    delivery = F.struct("delivered_at", "source_file").alias("delivery")
    read = raw.groupBy(delivery).agg(
        F.count("*").alias("rows_read"), F.count_if(~F.coalesce(valid_times(), F.lit(False))).alias("rows_invalid")
    )
    kept = to_bronze(raw, keep=["source_file"]).where(billable()).select(*cleaned_columns(), "source_file")
    versions = Window.partitionBy("trip_id").orderBy(*newest_trip_order(), "source_file")
    current = F.col("place") == 1
    ranked = kept.select(
        F.struct(F.col("ingestion_ts").alias("delivered_at"), "source_file").alias("delivery"),
        "total_amount",
        F.row_number().over(versions).alias("place"),
        (~F.col("ingestion_ts").eqNullSafe(F.first("ingestion_ts").over(versions))).alias("superseded"),
    )
    used = ranked.groupBy("delivery").agg(
        F.count("*").alias("kept"),
        F.count_if("superseded").alias("superseded"),
        F.count_if(current).alias("current"),
        F.sum(F.when(current & ~F.isnan("total_amount"), F.col("total_amount"))).alias("revenue"),
    )

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return read.join(used, "delivery", "left").select(
        "delivery.source_file",
        "delivery.delivered_at",
        "rows_read",
        "rows_invalid",
        (F.col("rows_read") - F.col("rows_invalid") - count("kept")).alias("rows_unbillable"),
        count("superseded").alias("rows_superseded"),
        (count("kept") - count("superseded") - count("current")).alias("rows_outranked"),
        count("current").alias("rows_current"),
        F.coalesce("revenue", F.lit(0.0)).alias("current_revenue"),
    )


def find_resent_deliveries(raw: DataFrame) -> DataFrame:
    """Pairs of deliveries with trips in common, and how many of them came again unchanged.

    A trip's rows of one delivery travel as one set, so repeats within a
    delivery don't matter, and only trips of several deliveries form pairs.
    """
    details = [f.name for f in BRONZE_TRIPS.fields if f.name not in _IN_TRIP_ID and f.name != "ingestion_ts"]
    bronze = to_bronze(raw, keep=["source_file"]).repartition("trip_id")
    delivery = F.struct(F.col("ingestion_ts").alias("delivered_at"), "source_file").alias("delivery")
    held = bronze.groupBy("trip_id", delivery).agg(F.collect_set(F.struct(*details)).alias("rows"))
    later = held.withColumnsRenamed({"delivery": "later", "rows": "later_rows"})
    earlier = held.withColumnsRenamed({"delivery": "earlier", "rows": "earlier_rows"})
    pairs = (
        later.join(earlier, "trip_id").where(F.col("earlier") < F.col("later")).groupBy("later", "earlier")
        .agg(F.count("*").alias("shared_trips"), F.count_if(F.size(F.array_except("later_rows", "earlier_rows")) == 0).alias("resent_trips"))
    )
    trips = held.groupBy(F.col("delivery").alias("later")).agg(F.count("*").alias("trips"))
    return pairs.join(trips, "later").select(
        "later.source_file",
        "later.delivered_at",
        F.col("earlier.source_file").alias("earlier_file"),
        F.col("earlier.delivered_at").alias("earlier_delivered_at"),
        "trips",
        "shared_trips",
        "resent_trips",
    )
