"""Table layouts and code labels of the warehouse.

Every column is nullable and no table declares a key; keys are enforced by the
loads (one row per ``trip_id`` in silver, per ``trip_key`` in the fact, ...).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 trip columns a raw monthly file is read for, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "cbd_congestion_fee",
]
INTEGER_COLUMNS = ["VendorID", "PULocationID", "DOLocationID"]
TIME_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
FLAG_COLUMN = "store_and_fwd_flag"
DOUBLE_COLUMNS = [
    c for c in TRIP_COLUMNS if c not in INTEGER_COLUMNS + TIME_COLUMNS + [FLAG_COLUMN]
]
# Columns that say which delivery a raw row came with.
DELIVERY_COLUMNS = ["source_file", "delivered_at"]
# Partition column of bronze trips: which delivery (file and landing time) brought a row.
DELIVERY_KEY = "delivery"


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in SQL DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


BRONZE_TRIPS = _struct(
    "trip_id string, VendorID bigint, lpep_pickup_datetime timestamp, "
    "lpep_dropoff_datetime timestamp, store_and_fwd_flag string, RatecodeID double, "
    "PULocationID bigint, DOLocationID bigint, passenger_count double, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, "
    "trip_type double, congestion_surcharge double, cbd_congestion_fee double, "
    "ingestion_ts timestamp"
)
# Bronze trips as stored, each row with its delivery.
DELIVERED_TRIPS = T.StructType([*BRONZE_TRIPS.fields, T.StructField(DELIVERY_KEY, T.StringType())])
BRONZE_ZONES = _struct(
    "LocationID bigint, Borough string, Zone string, service_zone string, "
    "ingestion_ts timestamp"
)
SILVER_TRIPS = _struct(
    "trip_id string, vendor_id bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, rate_code string, "
    "pickup_location_id bigint, dropoff_location_id bigint, passenger_count bigint, "
    "passenger_count_status string, trip_distance double, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, congestion_surcharge double, "
    "cbd_congestion_fee double, total_amount double, payment_type string, "
    "trip_type string, ingestion_ts timestamp, ingestion_date date"
)
# Silver trips as stored: with the dates under which earlier versions of the
# trip were ingested, and in a partition that a trip never leaves, since its
# pickup time is part of its id.
EARLIER_DATES = "earlier_ingestion_dates"
PICKUP_MONTH = "pickup_month"
STORED_SILVER_TRIPS = T.StructType([
    *SILVER_TRIPS.fields,
    T.StructField(EARLIER_DATES, T.ArrayType(T.DateType())),
    T.StructField(PICKUP_MONTH, T.DateType()),
])
SILVER_ZONES = _struct(
    "location_id bigint, borough string, zone string, service_zone string, "
    "ingestion_ts timestamp"
)
DIM_LOCATIONS = _struct(
    "location_key string, location_id bigint, borough string, zone string, "
    "service_zone string, ingestion_ts timestamp"
)
DIM_PAYMENTS = _struct("payment_key bigint, payment_type string")
DIM_DATE = _struct(
    "date_key bigint, full_date date, year bigint, quarter bigint, month bigint, "
    "month_name string, week_of_year bigint, day_of_month bigint, day_of_week bigint, "
    "day_name string, is_weekend boolean"
)
FACT_TRIPS = _struct(
    "trip_key string, pickup_date_key bigint, dropoff_date_key bigint, "
    "pickup_location_key string, dropoff_location_key string, payment_type_key bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, congestion_surcharge double, total_amount double, "
    "trip_duration_seconds bigint, ingestion_ts timestamp, ingestion_date date"
)

TRIP_MART = _struct(
    "trip_id string, pickup_month string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, day_name string, is_weekend boolean, vendor_id bigint, "
    "rate_code string, trip_type string, payment_type string, pickup_borough string, "
    "pickup_zone string, dropoff_borough string, dropoff_zone string, passenger_count bigint, "
    "trip_distance double, trip_duration_seconds bigint, fare_amount double, "
    "tip_amount double, tolls_amount double, total_amount double"
)

HOURLY_PICKUPS = _struct(
    "window_start timestamp, window_end timestamp, PULocationID bigint, trips bigint, "
    "window_key string, window_month date"
)

# Code labels of the trip record layout.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_TYPE_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}
UNKNOWN_LABEL = "Unknown"
