"""Data-quality jobs over bronze trips, bronze zones and the raw deliveries.

Bronze here is what the bronze loads append from the raw inputs in
``data_dir``; it is derived in the same plan. The ``*_SQL`` constants state
each check in DuckDB SQL over the same raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as ops
from ..session import configure
from ..sources import raw
from . import layers
from .layers_sql import BRONZE_SQL, RAW_TRIPS_CTE, SILVER_SQL, SILVER_ZONES_CTE


def dq_vendor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vendor_values(layers.bronze_trips(spark, data_dir))


DQ_VENDOR_VALUES_SQL = BRONZE_SQL + "\nSELECT DISTINCT VendorID FROM bronze"


def dq_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows as delivered that the bronze load would reject for their times."""
    configure(spark)
    rows = raw.read_trip_files(spark, raw.table_path(data_dir, raw.TYPED_TRIPS))
    return ops.bad_timestamps(rows)


DQ_BAD_TIMESTAMPS_SQL = """
SELECT * FROM trip_records
WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL
   OR lpep_dropoff_datetime < lpep_pickup_datetime"""


def dq_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_values(layers.bronze_trips(spark, data_dir))


DQ_FLAG_VALUES_SQL = BRONZE_SQL + "\nSELECT DISTINCT store_and_fwd_flag FROM bronze"


def dq_rate_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rate_code_values(layers.bronze_trips(spark, data_dir))


DQ_RATE_CODE_VALUES_SQL = BRONZE_SQL + "\nSELECT DISTINCT RatecodeID FROM bronze"


def dq_null_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_locations(layers.bronze_trips(spark, data_dir))


DQ_NULL_LOCATIONS_SQL = BRONZE_SQL + """
SELECT DISTINCT PULocationID, DOLocationID FROM bronze
WHERE PULocationID IS NULL OR DOLocationID IS NULL"""


def dq_passenger_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.passenger_values(layers.bronze_trips(spark, data_dir))


DQ_PASSENGER_VALUES_SQL = BRONZE_SQL + "\nSELECT DISTINCT passenger_count FROM bronze"


def dq_nonpositive_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.nonpositive_passengers(layers.bronze_trips(spark, data_dir))


DQ_NONPOSITIVE_PASSENGERS_SQL = BRONZE_SQL + """
SELECT DISTINCT passenger_count FROM bronze WHERE passenger_count <= 0"""


def dq_null_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_zone_id(layers.bronze_zones(spark, data_dir))


DQ_NULL_ZONE_ID_SQL = "SELECT DISTINCT LocationID FROM zone_lookup WHERE LocationID IS NULL"


def dq_untrimmed_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.untrimmed(layers.bronze_zones(spark, data_dir), "Borough")


def dq_untrimmed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.untrimmed(layers.bronze_zones(spark, data_dir), "Zone")


def dq_untrimmed_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.untrimmed(layers.bronze_zones(spark, data_dir), "service_zone")


_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"


def _untrimmed_sql(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"SELECT DISTINCT LocationID FROM zone_lookup WHERE {trimmed} <> {column}"


DQ_UNTRIMMED_BOROUGH_SQL = _untrimmed_sql("Borough")
DQ_UNTRIMMED_ZONE_SQL = _untrimmed_sql("Zone")
DQ_UNTRIMMED_SERVICE_ZONE_SQL = _untrimmed_sql("service_zone")


def dq_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_locations(layers.silver_trips(spark, data_dir), layers.silver_zones(spark, data_dir))


DQ_ORPHAN_LOCATIONS_SQL = SILVER_SQL + "," + SILVER_ZONES_CTE + """
, ends AS (
  SELECT pickup_location_id AS location_id, 1 AS p, 0 AS d FROM silver
  UNION ALL SELECT dropoff_location_id, 0, 1 FROM silver
)
SELECT location_id, CAST(sum(p) AS BIGINT) AS pickup_trips, CAST(sum(d) AS BIGINT) AS dropoff_trips
FROM ends
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT location_id FROM silver_zones WHERE location_id IS NOT NULL)
GROUP BY 1"""


def dq_null_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = raw.read_trip_files(spark, raw.table_path(data_dir, raw.TYPED_TRIPS))
    return ops.null_counts_by_file(rows)


def _null_counts_sql() -> str:
    from ..schemas import TRIP_COLUMNS

    parts = [
        f"SELECT source_file, delivered_at, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM trip_records GROUP BY 1, 2"
        for c in TRIP_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


DQ_NULL_COUNTS_BY_FILE_SQL = _null_counts_sql()


def dq_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = raw.read_trip_files(spark, raw.table_path(data_dir, raw.TYPED_TRIPS))
    return ops.late_deliveries(rows)


DQ_LATE_DELIVERIES_SQL = """
WITH r AS (
  SELECT *, CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS m
  FROM trip_records
)
SELECT source_file, delivered_at, count(*) AS total_rows,
       count(*) FILTER (WHERE lpep_pickup_datetime < CAST(m AS TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE lpep_pickup_datetime >= CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AS early_rows,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS null_pickup_rows,
       min(lpep_pickup_datetime) AS earliest_pickup
FROM r GROUP BY 1, 2"""


def dq_duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_trip_ids(layers.bronze_trips(spark, data_dir))


DQ_DUPLICATE_TRIP_IDS_SQL = BRONZE_SQL + """
SELECT trip_id, count(*) AS rows, count(DISTINCT ingestion_ts) AS deliveries,
       count(DISTINCT total_amount) AS distinct_totals,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
FROM bronze GROUP BY trip_id HAVING count(*) > 1"""


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return ops.load_audit(raw.all_trips(spark, data_dir, with_kind=True))


BRONZE_LOAD_AUDIT_SQL = "WITH" + RAW_TRIPS_CTE + """
SELECT source_file, delivered_at, file_kind, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT coalesce(lpep_pickup_datetime <= lpep_dropoff_datetime, false)) AS rows_dropped,
       count(*) FILTER (WHERE coalesce(lpep_pickup_datetime <= lpep_dropoff_datetime, false)) AS rows_appended
FROM raw_trips GROUP BY 1, 2, 3"""



def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bronze rows each delivery loses to the billable filter, by reason."""
    return ops.quarantine_reasons(ops.unbillable_trips(layers.bronze_trips(spark, data_dir)))


QUARANTINE_REASON_SUMMARY_SQL = BRONZE_SQL + """
, rejected AS (
  SELECT ingestion_ts,
         CASE WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup'
              WHEN payment_type IN (1, 2) AND (total_amount < 0 OR total_amount IS NULL)
                THEN 'card_or_cash_negative_total'
              ELSE 'unknown_payment_bad_total' END AS reason
  FROM bronze
  WHERE NOT coalesce(lpep_dropoff_datetime >= lpep_pickup_datetime
                     AND NOT (payment_type IN (1, 2) AND total_amount < 0), false)
)
SELECT ingestion_ts, reason, count(*) AS rows FROM rejected GROUP BY 1, 2"""
