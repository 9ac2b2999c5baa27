"""The warehouse layers written as one DuckDB SQL query each, over the raw tables.

These are an independent statement of the loading rules, used by the tests
to check the Spark jobs. Each constant is a ``WITH`` list of named layers
(``bronze``, ``clean``, ``silver``, ``silver_zones``, ``dim_date``,
``dim_locations``, ``dim_payments``, ``fact``) that a query appends its final
``SELECT`` to. The raw tables are expected as views named ``trip_records``,
``trip_records_text`` and ``zone_lookup``.
"""

from __future__ import annotations

from ..schemas import DOUBLE_COLUMNS, INTEGER_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS

_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int_text(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _double_text(x: str) -> str:
    t = _trim(x)
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END"


def _time_text(x: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    return (
        f"CASE WHEN regexp_full_match({x}, '{pattern}') "
        f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END"
    )


def _iso(ts: str) -> str:
    return (
        f"strftime({ts}, '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN strftime({ts}, '%f') <> '000000' THEN '.' || strftime({ts}, '%f') ELSE '' END"
    )


def _hash(x: str) -> str:
    return f"('0x' || substr(md5({x}), 1, 15))::BIGINT"


def _text_select() -> str:
    cols = []
    for c in TRIP_COLUMNS:
        if c in INTEGER_COLUMNS:
            cols.append(f"{_int_text(c)} AS {c}")
        elif c in TIME_COLUMNS:
            cols.append(f"{_time_text(c)} AS {c}")
        elif c == "cbd_congestion_fee":
            cols.append("CAST(NULL AS DOUBLE) AS cbd_congestion_fee")
        elif c in DOUBLE_COLUMNS:
            cols.append(f"{_double_text(c)} AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


def _typed_select() -> str:
    cols = []
    for c in TRIP_COLUMNS:
        if c in INTEGER_COLUMNS:
            cols.append(f"CAST({c} AS BIGINT) AS {c}")
        elif c in TIME_COLUMNS:
            cols.append(f"CAST({c} AS TIMESTAMP) AS {c}")
        elif c in DOUBLE_COLUMNS:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


_BRONZE_VALUES = ", ".join(
    "coalesce(nullif(store_and_fwd_flag, ''), 'Unknown') AS store_and_fwd_flag"
    if c == "store_and_fwd_flag"
    else f"timezone('UTC', {c}) AS {c}" if c in TIME_COLUMNS
    else c
    for c in TRIP_COLUMNS
)

_TRIP_ID = (
    "md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), 'None'), "
    f"{_iso('lpep_pickup_datetime')}, {_iso('lpep_dropoff_datetime')}, "
    "coalesce(CAST(PULocationID AS VARCHAR), 'None'), "
    "coalesce(CAST(DOLocationID AS VARCHAR), 'None')))"
)

# Raw rows of both file layouts, coerced, with their delivery and file kind.
RAW_TRIPS_CTE = f"""
raw_trips AS (
  SELECT {_typed_select()}, source_file, delivered_at, 'typed' AS file_kind FROM trip_records
  UNION ALL
  SELECT {_text_select()}, source_file, delivered_at, 'text' AS file_kind FROM trip_records_text
)"""

TYPED_RAW_TRIPS_CTE = f"""
raw_trips AS (
  SELECT {_typed_select()}, source_file, delivered_at, 'typed' AS file_kind FROM trip_records
)"""

BRONZE_CTE = f"""
bronze AS (
  SELECT {_TRIP_ID} AS trip_id, {_BRONZE_VALUES}, delivered_at AS ingestion_ts
  FROM raw_trips
  WHERE lpep_pickup_datetime <= lpep_dropoff_datetime
)"""

_SILVER_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "rate_code", "pickup_location_id", "dropoff_location_id", "passenger_count",
    "passenger_count_status", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "cbd_congestion_fee", "total_amount", "payment_type", "trip_type", "ingestion_ts",
    "ingestion_date",
]


def _decode(x: str, labels: dict[int, str]) -> str:
    whens = " ".join(f"WHEN {x} = {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {whens} ELSE 'Unknown' END"


def _neg_null(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN NULL ELSE {x} END"


def _silver_order() -> str:
    rest = [
        f"{c} ASC NULLS FIRST"
        for c in _SILVER_COLUMNS
        if c not in ("trip_id", "ingestion_ts", "total_amount")
    ]
    return ", ".join(["ingestion_ts DESC NULLS LAST", "total_amount DESC NULLS LAST", *rest])


def _clean_cte() -> str:
    from ..schemas import PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, TRIP_TYPE_LABELS

    return f"""
clean AS (
  SELECT trip_id, VendorID AS vendor_id,
    CAST(timezone('UTC', lpep_pickup_datetime) AS TIMESTAMP) AS pickup_datetime,
    CAST(timezone('UTC', lpep_dropoff_datetime) AS TIMESTAMP) AS dropoff_datetime,
    CASE WHEN lower(store_and_fwd_flag) = 'y' THEN 'Yes'
         WHEN lower(store_and_fwd_flag) = 'n' THEN 'No' ELSE 'Unknown' END AS store_and_fwd_flag,
    {_decode('RatecodeID', RATE_CODE_LABELS)} AS rate_code,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
    CASE WHEN pax_n > 0 THEN pax_n END AS passenger_count,
    CASE WHEN passenger_count IS NULL THEN 'missing' WHEN pax_n IS NULL THEN 'invalid'
         WHEN pax_n = 0 THEN 'zero_reported' WHEN pax_n BETWEEN 1 AND 6 THEN 'valid'
         ELSE 'out_of_range' END AS passenger_count_status,
    {_neg_null('trip_distance')} AS trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    {_neg_null('congestion_surcharge')} AS congestion_surcharge,
    {_neg_null('cbd_congestion_fee')} AS cbd_congestion_fee,
    {_neg_null('total_amount')} AS total_amount,
    {_decode('payment_type', PAYMENT_TYPE_LABELS)} AS payment_type,
    {_decode('trip_type', TRIP_TYPE_LABELS)} AS trip_type,
    ingestion_ts, CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingestion_date
  FROM (
    SELECT *, CASE WHEN isfinite(passenger_count)
                   THEN TRY_CAST(round(passenger_count) AS BIGINT) END AS pax_n
    FROM bronze
  ) b
  WHERE lpep_dropoff_datetime >= lpep_pickup_datetime
    AND NOT (payment_type IN (1, 2) AND total_amount < 0)
)"""


CLEAN_CTE = _clean_cte()

SILVER_CTE = f"""
silver AS (
  SELECT {', '.join(_SILVER_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY {_silver_order()}) AS rn
    FROM clean
  ) c WHERE rn = 1
)"""

SILVER_ZONES_CTE = f"""
bronze_zones AS (
  SELECT LocationID, Borough, Zone, service_zone,
         coalesce(ingestion_ts, TIMESTAMPTZ '2026-01-31 00:00:00+00') AS ingestion_ts
  FROM zone_lookup
),
silver_zones AS (
  SELECT DISTINCT LocationID AS location_id, {_trim('Borough')} AS borough,
         {_trim('Zone')} AS zone, {_trim('service_zone')} AS service_zone, ingestion_ts
  FROM bronze_zones
)"""

DIMENSIONS_CTE = f"""
dim_locations AS (
  SELECT CAST({_hash('CAST(location_id AS VARCHAR)')} AS VARCHAR) AS location_key,
         location_id, borough, zone, service_zone, ingestion_ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_id ORDER BY ingestion_ts DESC NULLS LAST,
      borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST) AS rn
    FROM silver_zones WHERE location_id IS NOT NULL
  ) z WHERE rn = 1
),
dim_payments AS (
  SELECT DISTINCT {_hash('payment_type')} AS payment_key, payment_type
  FROM silver WHERE payment_type IS NOT NULL
),
trip_dates AS (
  SELECT CAST(pickup_datetime AS DATE) AS full_date FROM silver
  UNION
  SELECT CAST(dropoff_datetime AS DATE) FROM silver
),
dim_date AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_key, full_date,
         CAST(year(full_date) AS BIGINT) AS year, CAST(quarter(full_date) AS BIGINT) AS quarter,
         CAST(month(full_date) AS BIGINT) AS month, monthname(full_date) AS month_name,
         CAST(strftime(full_date, '%U') AS BIGINT) AS week_of_year,
         CAST(day(full_date) AS BIGINT) AS day_of_month,
         CAST(dayofweek(full_date) + 1 AS BIGINT) AS day_of_week,
         dayname(full_date) AS day_name, dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM trip_dates WHERE full_date IS NOT NULL
)"""

FACT_CTE = """
fact AS (
  SELECT s.trip_id AS trip_key, pd.date_key AS pickup_date_key, dd.date_key AS dropoff_date_key,
         pl.location_key AS pickup_location_key, dl.location_key AS dropoff_location_key,
         p.payment_key AS payment_type_key, s.passenger_count, s.trip_distance, s.fare_amount,
         s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge,
         s.congestion_surcharge, s.total_amount,
         date_diff('second', date_trunc('second', s.pickup_datetime),
                   date_trunc('second', s.dropoff_datetime)) AS trip_duration_seconds,
         s.ingestion_ts, s.ingestion_date
  FROM silver s
  LEFT JOIN dim_date pd ON pd.full_date = CAST(s.pickup_datetime AS DATE)
  LEFT JOIN dim_date dd ON dd.full_date = CAST(s.dropoff_datetime AS DATE)
  LEFT JOIN dim_locations pl ON pl.location_id = s.pickup_location_id
  LEFT JOIN dim_locations dl ON dl.location_id = s.dropoff_location_id
  LEFT JOIN dim_payments p ON p.payment_type = s.payment_type
)"""

# WITH lists to which a query appends its final SELECT.
BRONZE_SQL = "WITH" + RAW_TRIPS_CTE + "," + BRONZE_CTE
CLEAN_SQL = BRONZE_SQL + "," + CLEAN_CTE
SILVER_SQL = CLEAN_SQL + "," + SILVER_CTE
# Bronze and cleaned rows that also name the file they came in.
FILE_BRONZE_SQL = BRONZE_SQL.replace("delivered_at AS ingestion_ts", "delivered_at AS ingestion_ts, source_file")
FILE_CLEAN_SQL = FILE_BRONZE_SQL + "," + CLEAN_CTE.replace("SELECT trip_id", "SELECT source_file, trip_id", 1)
SILVER_ORDER = _silver_order()
ZONES_SQL = "WITH" + SILVER_ZONES_CTE
STAR_SQL = SILVER_SQL + "," + SILVER_ZONES_CTE + "," + DIMENSIONS_CTE + "," + FACT_CTE

BRONZE_TRIPS_SQL = BRONZE_SQL + "\nSELECT * FROM bronze"
TYPED_BRONZE_TRIPS_SQL = "WITH" + TYPED_RAW_TRIPS_CTE + "," + BRONZE_CTE + "\nSELECT * FROM bronze"
CLEAN_TRIPS_SQL = CLEAN_SQL + "\nSELECT * FROM clean"
SILVER_TRIPS_SQL = SILVER_SQL + "\nSELECT * FROM silver"
FACT_TRIPS_SQL = STAR_SQL + "\nSELECT * FROM fact"
