"""Jobs on trips and zones as they stood at an instant, with each result in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import versions as ops
from . import layers, loads
from .layers_sql import CLEAN_SQL, SILVER_SQL, STAR_SQL
from .reports import ZONE_NAME_HISTORY_SQL
from .warehouse import new_warehouse


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_restatements(layers.clean_trips(spark, data_dir))


# Every month is computed anew at every instant.
REVENUE_RESTATEMENTS_SQL = CLEAN_SQL + """
, log AS (
  SELECT trip_id, strftime(pickup_datetime, '%Y-%m') AS pickup_month, ingestion_ts AS t,
         CASE WHEN isnan(max(total_amount) FILTER (WHERE total_amount IS NOT NULL)) THEN NULL ELSE max(total_amount) END AS total
  FROM clean GROUP BY ALL
), instants AS (SELECT DISTINCT pickup_month, t AS as_of FROM log),
instant_pairs AS (SELECT *, lag(as_of) OVER (PARTITION BY pickup_month ORDER BY as_of) AS before FROM instants),
known AS (
  SELECT i.pickup_month, i.as_of, l.trip_id, arg_max(struct_pack(v := l.total), l.t).v AS total,
         arg_max(struct_pack(v := l.total), l.t) FILTER (WHERE l.t <= i.before).v AS old_total, min(l.t) AS first_t
  FROM instant_pairs i JOIN log l ON l.pickup_month = i.pickup_month AND l.t <= i.as_of GROUP BY ALL
)
SELECT pickup_month, as_of, count(*) AS trips, count(*) FILTER (WHERE first_t = as_of) AS new_trips,
       count(*) FILTER (WHERE first_t < as_of AND total IS DISTINCT FROM old_total) AS changed_trips,
       coalesce(sum(total), 0) AS revenue
FROM known GROUP BY 1, 2"""


def revenue_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_net_of_reversals(layers.silver_trips(spark, data_dir), layers.bronze_trips(spark, data_dir))


REVENUE_NET_OF_REVERSALS_SQL = SILVER_SQL + """
, trips AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         CASE WHEN NOT isnan(total_amount) THEN total_amount END AS total,
         coalesce(total > 0, false) AND EXISTS (SELECT 1 FROM bronze b WHERE b.trip_id = s.trip_id
           AND b.ingestion_ts = s.ingestion_ts AND b.total_amount < 0) AS reversed
  FROM silver s
)
SELECT pickup_month, count(*) AS trips, count(*) FILTER (WHERE reversed) AS reversed_trips,
       coalesce(sum(total), 0) AS gross_revenue, coalesce(sum(total) FILTER (WHERE reversed), 0) AS reversed_revenue,
       coalesce(sum(total) FILTER (WHERE NOT reversed), 0) AS net_revenue
FROM trips GROUP BY 1"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peak_trips_in_progress(layers.silver_trips(spark, data_dir), layers.dim_locations(spark, data_dir))


# Counts the trips under way anew at every pickup.
PEAK_TRIPS_IN_PROGRESS_SQL = STAR_SQL + """
, trips AS MATERIALIZED (
  SELECT l.borough AS b, pickup_datetime AS p, dropoff_datetime AS d
  FROM silver s LEFT JOIN dim_locations l ON l.location_id = s.pickup_location_id
), instants AS (SELECT DISTINCT b, p AS t FROM trips),
counted AS (
  SELECT i.b, i.t, count(x.p) AS n FROM instants i
  LEFT JOIN trips x ON x.b IS NOT DISTINCT FROM i.b AND x.p <= i.t AND x.d > i.t GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY b, CAST(t AS DATE) ORDER BY n DESC, t) AS place FROM counted
)
SELECT b AS pickup_borough, CAST(t AS DATE) AS pickup_date, n AS peak_trips, t AS peak_time FROM ranked WHERE place = 1"""


def publish_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip mart table from all cleaned trips, and read it back."""
    wh = new_warehouse(spark, "mart")
    loads.publish_trip_mart(wh, layers.clean_trips(spark, data_dir), layers.silver_zones(spark, data_dir))
    return loads.read_trip_mart(wh)


_ZONE_VERSIONS = ZONE_NAME_HISTORY_SQL.removeprefix("WITH")
_NAMES = """(SELECT arg_max(struct_pack(b := v.borough, z := v.zone), CASE WHEN v.valid_from <= timezone('UTC', s.{0}_datetime)
    THEN epoch_us(v.valid_from) ELSE -epoch_us(v.valid_from) END) FROM versions v WHERE v.location_id = s.{0}_location_id)"""
PUBLISH_TRIP_MART_SQL = SILVER_SQL + ", versions AS (WITH" + _ZONE_VERSIONS + f""")
, named AS (SELECT *, {_NAMES.format('pickup')} AS pu, {_NAMES.format('dropoff')} AS dr FROM silver s)
SELECT trip_id, strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_datetime, dropoff_datetime,
       dayname(pickup_datetime) AS day_name, dayofweek(pickup_datetime) IN (0, 6) AS is_weekend, vendor_id, rate_code,
       trip_type, payment_type, pu.b AS pickup_borough, pu.z AS pickup_zone, dr.b AS dropoff_borough, dr.z AS dropoff_zone,
       passenger_count, trip_distance,
       date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS trip_duration_seconds,
       fare_amount, tip_amount, tolls_amount, total_amount
FROM named"""
