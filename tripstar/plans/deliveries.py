"""Jobs that follow deliveries through the layers, with each result in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import deliveries as ops
from ..session import configure
from ..sources import raw
from .layers_sql import FILE_BRONZE_SQL, FILE_CLEAN_SQL, SILVER_ORDER


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return ops.reconcile_deliveries(raw.all_trips(spark, data_dir))


RECONCILE_DELIVERIES_SQL = FILE_CLEAN_SQL + f"""
, read AS (
  SELECT source_file, delivered_at, count(*) AS n,
         count(*) FILTER (WHERE (lpep_pickup_datetime <= lpep_dropoff_datetime) IS NOT TRUE) AS invalid
  FROM raw_trips GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY {SILVER_ORDER}, source_file) = 1 AS is_current,
         ingestion_ts < max(ingestion_ts) OVER (PARTITION BY trip_id) AS is_old
  FROM clean
), used AS (
  SELECT source_file, ingestion_ts, count(*) AS kept, count(*) FILTER (WHERE is_old) AS old,
         count(*) FILTER (WHERE is_current) AS current, count(*) FILTER (WHERE NOT is_old AND NOT is_current) AS outranked,
         sum(total_amount) FILTER (WHERE is_current AND NOT isnan(total_amount)) AS revenue
  FROM ranked GROUP BY ALL
)
SELECT r.source_file, r.delivered_at, n AS rows_read, invalid AS rows_invalid, n - invalid - coalesce(kept, 0) AS rows_unbillable,
       coalesce(old, 0) AS rows_superseded, coalesce(outranked, 0) AS rows_outranked, coalesce(current, 0) AS rows_current,
       coalesce(revenue, 0) AS current_revenue
FROM read r LEFT JOIN used u ON u.source_file IS NOT DISTINCT FROM r.source_file AND u.ingestion_ts IS NOT DISTINCT FROM r.delivered_at"""


def find_resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return ops.find_resent_deliveries(raw.all_trips(spark, data_dir))


FIND_RESENT_DELIVERIES_SQL = FILE_BRONZE_SQL + """
, held AS (
  SELECT source_file AS f, t, trip_id, list(DISTINCT CAST(b AS VARCHAR)) AS versions
  FROM (SELECT source_file, ingestion_ts AS t, trip_id, b FROM (SELECT source_file, ingestion_ts, trip_id, struct_pack(
    a := store_and_fwd_flag, c := RatecodeID, d := passenger_count, e := trip_distance, g := fare_amount, h := extra, i := mta_tax,
    j := tip_amount, k := tolls_amount, l := ehail_fee, m := improvement_surcharge, n := total_amount, o := payment_type,
    p := trip_type, q := congestion_surcharge, r := cbd_congestion_fee) AS b FROM bronze))
  GROUP BY ALL
), sizes AS (SELECT f, t, count(*) AS trips FROM held GROUP BY ALL)
SELECT l.f AS source_file, l.t AS delivered_at, e.f AS earlier_file, e.t AS earlier_delivered_at, any_value(s.trips) AS trips,
       count(*) AS shared_trips, count(*) FILTER (WHERE list_has_all(e.versions, l.versions)) AS resent_trips
FROM held l JOIN held e ON e.trip_id = l.trip_id AND (e.t < l.t OR e.t = l.t AND e.f < l.f)
JOIN sizes s ON s.f = l.f AND s.t = l.t
GROUP BY 1, 2, 3, 4"""
