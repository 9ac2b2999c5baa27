"""Approximate reports, zone graphs and models over complete silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, graph, models
from . import layers
from .layers_sql import SILVER_SQL


def approx_distinct_trips_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_trips_zone_day(layers.bronze_trips(spark, data_dir))


def approx_duration_quantiles_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_zone(layers.silver_trips(spark, data_dir))


def approx_top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_zone_pairs(layers.silver_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over the trip-weighted zone-to-zone graph."""
    return graph.pagerank(graph.trip_edges(layers.silver_trips(spark, data_dir)))


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone with the smallest zone id of its connected component."""
    return graph.connected_components(graph.trip_edges(layers.silver_trips(spark, data_dir)))


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_linear_model(layers.silver_trips(spark, data_dir))


_DURATION_MINUTES = (
    "date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) / 60.0"
)

FARE_LINEAR_MODEL_SQL = SILVER_SQL + f"""
, r AS (SELECT fare_amount AS y, trip_distance AS x1, {_DURATION_MINUTES} AS x2 FROM silver
        WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)
          AND trip_distance IS NOT NULL AND NOT isnan(trip_distance))
, m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2 FROM r)
, s AS (SELECT n, my, m1, m2,
               sum((x1 - m1) * (x1 - m1)) AS s11, sum((x1 - m1) * (x2 - m2)) AS s12,
               sum((x2 - m2) * (x2 - m2)) AS s22, sum((x1 - m1) * (y - my)) AS s1y,
               sum((x2 - m2) * (y - my)) AS s2y, sum((y - my) * (y - my)) AS syy
        FROM r, m GROUP BY n, my, m1, m2)
, c AS (SELECT n, syy, my, m1, m2,
               (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS per_mile,
               (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS per_minute FROM s)
, f AS (SELECT n, syy, per_mile, per_minute, my - per_mile * m1 - per_minute * m2 AS intercept FROM c)
SELECT f.n AS n_rows, f.intercept, f.per_mile, f.per_minute,
       1 - sum((r.y - f.intercept - f.per_mile * r.x1 - f.per_minute * r.x2)
               * (r.y - f.intercept - f.per_mile * r.x1 - f.per_minute * r.x2)) / f.syy AS r_squared
FROM r, f GROUP BY f.n, f.intercept, f.per_mile, f.per_minute, f.syy"""


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out card trips scored by a tip model trained on the others."""
    _, scored = models.tip_amount_model(layers.silver_trips(spark, data_dir))
    return scored


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per zone for each hour of the week after the trip history ends."""
    return models.zone_demand_forecast(layers.silver_trips(spark, data_dir))


def fare_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare is far from the typical fare of their route and time band."""
    return models.fare_anomalies(layers.silver_trips(spark, data_dir))
