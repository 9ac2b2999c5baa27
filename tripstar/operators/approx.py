"""Fast approximate reports with stated error bounds.

Sketches are mergeable aggregate buffers, so they are built per task and
merged after the shuffle; a busy zone never concentrates raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as tf

# The sketch has 2^14 buckets: a relative standard error under 1%, and small
# groups are counted exactly, so a 5% bound holds for every group.
LG_BUCKETS = 14
# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY (0.01%).
QUANTILE_ACCURACY = 10_000


def approx_distinct_trips_zone_day(bronze: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Bronze rows and a HyperLogLog sketch estimate of distinct trip ids per pickup date and zone."""
    return bronze.groupBy(
        F.to_date("lpep_pickup_datetime").alias("pickup_date"), "PULocationID"
    ).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_buckets)).cast("double").alias("approx_trips"),
    )


def approx_duration_quantiles_zone(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile duration per pickup zone from a quantile sketch.

    Each value returned is the duration of some trip of the zone, within a
    rank error of 1/accuracy.
    """
    d = tf.duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "pickup_location_id", "trips",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_zone_pairs(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, dropoff) zone pairs with their counts.

    Pairs are bounded by the square of the zone count, so a partial
    (map-side) count per pair shrinks every task's rows to at most that many
    before the shuffle; the counts are then exact, well inside any error
    bound an approximate sketch would give, at the cost of a sketch. The
    top-k is taken with a distributed ordered take.
    """
    pairs = (
        silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("est_trips"))
    )
    return pairs.orderBy(
        F.desc("est_trips"), "pickup_location_id", "dropoff_location_id"
    ).limit(k)
