"""Report jobs over complete silver trips and the star schema.

Each job reads the raw inputs in ``data_dir``, derives silver (and the gold
tables where needed) in the same plan, and returns the report. The matching
``*_SQL`` constants state each report in DuckDB SQL over the same raw tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as ops
from . import layers
from .layers_sql import CLEAN_SQL, SILVER_SQL, SILVER_ZONES_CTE, STAR_SQL

_DURATION = "date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))"
_MONTH = "strftime(pickup_datetime, '%Y-%m')"
_LOCATIONS = STAR_SQL  # includes dim_locations


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_trip_summary(layers.silver_trips(spark, data_dir))


DAILY_TRIP_SUMMARY_SQL = SILVER_SQL + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(trip_distance) AS distance,
       sum(fare_amount) AS fare, sum(total_amount) AS revenue,
       avg({_DURATION}) AS avg_duration_seconds
FROM silver GROUP BY 1"""


def revenue_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_payment_month(layers.silver_trips(spark, data_dir))


REVENUE_BY_PAYMENT_MONTH_SQL = SILVER_SQL + f"""
SELECT {_MONTH} AS pickup_month, payment_type, count(*) AS trips, sum(total_amount) AS revenue,
       sum(tip_amount) AS tips, avg(total_amount) AS avg_total
FROM silver GROUP BY 1, 2"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    star = layers.star(spark, data_dir)
    return ops.borough_flow_matrix(star["fact_trips"], star["dim_date"], star["dim_locations"])


BOROUGH_FLOW_MATRIX_SQL = STAR_SQL + """
SELECT strftime(d.full_date, '%Y-%m') AS pickup_month, pl.borough AS pickup_borough,
       dl.borough AS dropoff_borough, count(*) AS trips
FROM fact f
LEFT JOIN dim_date d ON d.date_key = f.pickup_date_key
LEFT JOIN dim_locations pl ON pl.location_key = f.pickup_location_key
LEFT JOIN dim_locations dl ON dl.location_key = f.dropoff_location_key
GROUP BY 1, 2, 3"""


def top_pickup_zones_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_pickup_zones_month(
        layers.silver_trips(spark, data_dir), layers.dim_locations(spark, data_dir)
    )


TOP_PICKUP_ZONES_MONTH_SQL = _LOCATIONS + f"""
, per_zone AS (
  SELECT {_MONTH} AS pickup_month, pickup_location_id, count(*) AS trips
  FROM silver WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trips DESC) AS INTEGER) AS trip_rank
  FROM per_zone
)
SELECT r.pickup_month, r.pickup_location_id, l.zone, r.trips, r.trip_rank
FROM ranked r LEFT JOIN dim_locations l ON l.location_id = r.pickup_location_id
WHERE r.trip_rank <= 10"""


def weekend_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekend_share_by_zone(layers.silver_trips(spark, data_dir))


WEEKEND_SHARE_BY_ZONE_SQL = SILVER_SQL + """
SELECT pickup_location_id, count(*) AS trips,
       count(*) FILTER (WHERE dayofweek(pickup_datetime) IN (0, 6)) AS weekend_trips,
       (count(*) FILTER (WHERE dayofweek(pickup_datetime) IN (0, 6)))::DOUBLE / count(*) AS weekend_share
FROM silver GROUP BY 1"""


def tip_rate_by_payment_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tip_rate_by_payment_borough(
        layers.silver_trips(spark, data_dir), layers.dim_locations(spark, data_dir)
    )


TIP_RATE_BY_PAYMENT_BOROUGH_SQL = _LOCATIONS + """
SELECT s.payment_type, l.borough AS pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL) AS tipped_fare_trips,
       sum(tip_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)
         / sum(fare_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM silver s LEFT JOIN dim_locations l ON l.location_id = s.pickup_location_id
GROUP BY 1, 2"""


def rate_code_mix_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rate_code_mix_month(layers.silver_trips(spark, data_dir))


RATE_CODE_MIX_MONTH_SQL = SILVER_SQL + f"""
SELECT pickup_month, rate_code, trips, trips::DOUBLE / sum(trips) OVER (PARTITION BY pickup_month) AS share
FROM (SELECT {_MONTH} AS pickup_month, rate_code, count(*) AS trips FROM silver GROUP BY 1, 2) t"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_demand_profile(layers.silver_trips(spark, data_dir))


HOURLY_DEMAND_PROFILE_SQL = SILVER_SQL + f"""
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg({_DURATION}) AS avg_duration_seconds
FROM silver GROUP BY 1, 2"""


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_percentiles_by_zone(layers.silver_trips(spark, data_dir))


DURATION_PERCENTILES_BY_ZONE_SQL = SILVER_SQL + f"""
SELECT pickup_location_id, count(*) AS trips,
       quantile_cont({_DURATION}, 0.5) AS median_seconds,
       quantile_cont({_DURATION}, 0.9) AS p90_seconds
FROM silver WHERE pickup_location_id IS NOT NULL GROUP BY 1"""


def zone_pair_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zone_pair_speed(layers.silver_trips(spark, data_dir))


ZONE_PAIR_SPEED_SQL = SILVER_SQL + f"""
, d AS (SELECT *, {_DURATION} AS dur FROM silver
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL)
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       count(*) FILTER (WHERE dur > 0 AND trip_distance IS NOT NULL) AS timed_trips,
       CASE WHEN count(*) FILTER (WHERE dur > 0 AND trip_distance IS NOT NULL) > 0 THEN
         sum(trip_distance) FILTER (WHERE dur > 0 AND trip_distance IS NOT NULL)
         / (sum(dur) FILTER (WHERE dur > 0 AND trip_distance IS NOT NULL) / 3600.0) END AS avg_mph
FROM d GROUP BY 1, 2"""


def vendor_share_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vendor_share_month(layers.silver_trips(spark, data_dir))


VENDOR_SHARE_MONTH_SQL = SILVER_SQL + f"""
SELECT pickup_month, vendor_id, trips, trips::DOUBLE / sum(trips) OVER (PARTITION BY pickup_month) AS share
FROM (SELECT {_MONTH} AS pickup_month, vendor_id, count(*) AS trips FROM silver GROUP BY 1, 2) t"""


def passenger_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.passenger_status_month(layers.silver_trips(spark, data_dir))


PASSENGER_STATUS_MONTH_SQL = SILVER_SQL + f"""
SELECT {_MONTH} AS pickup_month, passenger_count_status, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM silver GROUP BY 1, 2"""


def rolling_7day_trips_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_7day_trips_borough(
        layers.silver_trips(spark, data_dir), layers.dim_locations(spark, data_dir)
    )


ROLLING_7DAY_TRIPS_BOROUGH_SQL = _LOCATIONS + """
, daily AS (
  SELECT CAST(s.pickup_datetime AS DATE) AS pickup_date, l.borough AS pickup_borough, count(*) AS trips_day
  FROM silver s LEFT JOIN dim_locations l ON l.location_id = s.pickup_location_id GROUP BY 1, 2
)
SELECT a.pickup_date, a.pickup_borough, a.trips_day, sum(b.trips_day) AS trips_7d
FROM daily a JOIN daily b
  ON b.pickup_borough IS NOT DISTINCT FROM a.pickup_borough
 AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2, 3"""


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_month_over_month(layers.silver_trips(spark, data_dir))


REVENUE_MONTH_OVER_MONTH_SQL = SILVER_SQL + f"""
, m AS (SELECT {_MONTH} AS pickup_month, date_trunc('month', pickup_datetime) AS ms,
               sum(total_amount) AS revenue FROM silver GROUP BY 1, 2)
SELECT a.pickup_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON b.ms = a.ms - INTERVAL 1 MONTH"""


def surcharge_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.surcharge_revenue_month(layers.silver_trips(spark, data_dir))


SURCHARGE_REVENUE_MONTH_SQL = SILVER_SQL + f"""
SELECT {_MONTH} AS pickup_month, count(*) AS trips, sum(congestion_surcharge) AS congestion_total,
       sum(cbd_congestion_fee) AS cbd_total, count(*) FILTER (WHERE cbd_congestion_fee > 0) AS cbd_trips
FROM silver GROUP BY 1"""


def zone_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zone_daily_activity(layers.silver_trips(spark, data_dir))


ZONE_DAILY_ACTIVITY_SQL = SILVER_SQL + """
, ends AS (
  SELECT CAST(pickup_datetime AS DATE) AS activity_date, pickup_location_id AS location_id, 1 AS p, 0 AS d FROM silver
  UNION ALL
  SELECT CAST(dropoff_datetime AS DATE), dropoff_location_id, 0, 1 FROM silver
)
SELECT activity_date, location_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM ends WHERE location_id IS NOT NULL GROUP BY 1, 2"""


def zone_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zone_name_history(layers.silver_zones(spark, data_dir))


ZONE_NAME_HISTORY_SQL = "WITH" + SILVER_ZONES_CTE + """
, v AS (
  SELECT location_id, ingestion_ts AS valid_from, borough, zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, ingestion_ts
      ORDER BY borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST) AS rn
    FROM silver_zones WHERE location_id IS NOT NULL) z WHERE rn = 1
), w AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
         lag(borough) OVER (PARTITION BY location_id ORDER BY valid_from) AS pb,
         lag(zone) OVER (PARTITION BY location_id ORDER BY valid_from) AS pz,
         lag(service_zone) OVER (PARTITION BY location_id ORDER BY valid_from) AS ps,
         row_number() OVER (PARTITION BY location_id ORDER BY valid_from) AS n
  FROM v
)
SELECT location_id, valid_from, valid_to, borough, zone, service_zone, valid_to IS NULL AS is_current,
       n = 1 OR borough IS DISTINCT FROM pb OR zone IS DISTINCT FROM pz
         OR service_zone IS DISTINCT FROM ps AS changed
FROM w"""


def trip_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_revision_summary(layers.clean_trips(spark, data_dir))


TRIP_REVISION_SUMMARY_SQL = CLEAN_SQL + """
, per_trip AS (
  SELECT trip_id, any_value(strftime(pickup_datetime, '%Y-%m')) AS pickup_month, count(*) AS n,
         count(DISTINCT ingestion_ts) AS deliveries,
         count(DISTINCT total_amount) + max(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) AS totals
  FROM clean GROUP BY trip_id
)
SELECT pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE deliveries > 1) AS multi_delivery_trips,
       count(*) FILTER (WHERE totals > 1) AS amount_changed_trips,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM per_trip GROUP BY 1"""


