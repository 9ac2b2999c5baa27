"""Data-quality profiles, violation checks and load audits.

Profiles list distinct values for a person to review; violation checks return
rows that break a rule and are empty when the data is clean. All are
aggregations or filters that run where the data lies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as tf
from ..schemas import TRIP_COLUMNS
from .bronze import bad_times, valid_times
from .silver import billable, rejection_reason


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of the columns; NULL and NaN each count as one value."""
    return df.select(*columns).distinct()


def vendor_values(bronze: DataFrame) -> DataFrame:
    return distinct_values(bronze, "VendorID")


def flag_values(bronze: DataFrame) -> DataFrame:
    return distinct_values(bronze, "store_and_fwd_flag")


def rate_code_values(bronze: DataFrame) -> DataFrame:
    return distinct_values(bronze, "RatecodeID")


def passenger_values(bronze: DataFrame) -> DataFrame:
    return distinct_values(bronze, "passenger_count")


def bad_timestamps(raw: DataFrame) -> DataFrame:
    """Raw rows with a missing time or dropoff before pickup (equal times pass)."""
    return raw.where(bad_times())


def null_locations(bronze: DataFrame) -> DataFrame:
    """Distinct (pickup, dropoff) zone pairs where either id is missing."""
    missing = F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()
    return bronze.where(missing).select("PULocationID", "DOLocationID").distinct()


def nonpositive_passengers(bronze: DataFrame) -> DataFrame:
    """Distinct passenger counts of zero or less (NULL and NaN never qualify)."""
    return bronze.where(F.col("passenger_count") <= 0).select("passenger_count").distinct()


def null_zone_id(bronze_zones: DataFrame) -> DataFrame:
    """One NULL row when some zone row lacks its id, otherwise nothing."""
    return bronze_zones.where(F.col("LocationID").isNull()).select("LocationID").distinct()


def untrimmed(bronze_zones: DataFrame, column: str) -> DataFrame:
    """Distinct zone ids whose text in ``column`` has white space at either end."""
    return (
        bronze_zones.where(tf.has_edge_whitespace(F.col(column)))
        .select("LocationID")
        .distinct()
    )


def orphan_locations(silver: DataFrame, silver_zones: DataFrame) -> DataFrame:
    """Zone ids used by trips that no zone row defines, with pickup and dropoff counts."""
    ends = F.explode(
        F.array(
            F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
        )
    )
    used = (
        silver.select(ends.alias("e"))
        .select("e.*")
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("p").cast("bigint").alias("pickup_trips"), F.sum("d").cast("bigint").alias("dropoff_trips"))
    )
    defined = silver_zones.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return used.join(defined, "location_id", "left_anti")


def null_counts_by_file(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per delivery and column: rows, and rows where the column is NULL (NaN is not NULL).

    One aggregation computes every count; the per-column rows come from an
    unpivot of that small result.
    """
    columns = columns or TRIP_COLUMNS
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)]
    per_file = raw.groupBy("source_file", "delivered_at").agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ])
    )
    return per_file.select("source_file", "delivered_at", "total_rows", stacked.alias("s")).select(
        "source_file", "delivered_at", "s.column_name", "total_rows", "s.null_rows"
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    """Per delivery: trips picked up before or after the month its file is named for."""
    month = F.to_date(
        F.concat(F.nullif(F.regexp_extract("source_file", r"(\d{4}-(?:0[1-9]|1[0-2]))", 1), F.lit("")), F.lit("-01"))
    )
    start = month.cast("timestamp_ntz")
    end = F.add_months(month, 1).cast("timestamp_ntz")
    pickup = F.col("lpep_pickup_datetime")
    return raw.groupBy("source_file", "delivered_at").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(pickup < start, 1)).alias("late_rows"),
        F.count(F.when(pickup >= end, 1)).alias("early_rows"),
        F.count(F.when(pickup.isNull(), 1)).alias("null_pickup_rows"),
        F.min(pickup).alias("earliest_pickup"),
    )


def duplicate_trip_ids(bronze: DataFrame) -> DataFrame:
    """Trip ids held by two or more bronze rows, with delivery and amount spreads.

    Distinct counts multiply their input, so trips with a single row, nearly all, are left out first.
    """
    rows = bronze.select("trip_id", "ingestion_ts", "total_amount", F.count(F.lit(1)).over(Window.partitionBy("trip_id")).alias("_rows"))
    return (
        rows.where(F.col("_rows") > 1)
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingestion_ts").alias("deliveries"),
            F.count_distinct("total_amount").alias("distinct_totals"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows read, dropped by time validation and appended to bronze.

    ``raw`` carries ``file_kind`` ('typed' or 'text') and the delivery columns.
    """
    kept = F.coalesce(valid_times(), F.lit(False))
    agg = raw.groupBy("source_file", "delivered_at", "file_kind").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~kept, 1)).alias("rows_dropped"),
    )
    return agg.withColumn("rows_appended", F.col("rows_read") - F.col("rows_dropped"))


def unbillable_trips(bronze: DataFrame) -> DataFrame:
    """Bronze rows the silver filter rejects, with the reason, repeats included."""
    passes = F.coalesce(billable(), F.lit(False))
    return bronze.where(~passes).withColumn("reason", rejection_reason())


def key_duplicates(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table, key) pairs whose key occurs more than once; empty on a correct build."""
    parts = [
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_key_coverage(
    fact: DataFrame, dim_date: DataFrame, dim_locations: DataFrame, dim_payments: DataFrame
) -> DataFrame:
    """Per fact key column: rows, NULL keys and keys that match no dimension row."""
    checks = [
        ("pickup_date_key", dim_date, "date_key"),
        ("dropoff_date_key", dim_date, "date_key"),
        ("pickup_location_key", dim_locations, "location_key"),
        ("dropoff_location_key", dim_locations, "location_key"),
        ("payment_type_key", dim_payments, "payment_key"),
    ]
    flagged = fact
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, (column, dim, dim_key) in enumerate(checks):
        keys = dim.select(F.col(dim_key).alias(column), F.lit(True).alias(f"_m{i}")).distinct()
        flagged = flagged.join(keys, column, "left")
        aggs.append(F.count(F.when(F.col(column).isNull(), 1)).alias(f"_null{i}"))
        aggs.append(F.count(F.when(F.col(column).isNotNull() & F.col(f"_m{i}").isNull(), 1)).alias(f"_orph{i}"))
    totals = flagged.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(
                F.lit(column).alias("key_column"),
                F.col(f"_null{i}").alias("null_rows"),
                F.col(f"_orph{i}").alias("orphan_rows"),
            )
            for i, (column, _, _) in enumerate(checks)
        ])
    )
    return totals.select("total_rows", stacked.alias("s")).select(
        "s.key_column", "total_rows", "s.null_rows", "s.orphan_rows"
    )


def quarantine_reasons(rejected: DataFrame) -> DataFrame:
    """Rows set aside per delivery (``ingestion_ts``) and rejection reason."""
    return rejected.groupBy("ingestion_ts", "reason").agg(F.count(F.lit(1)).alias("rows"))


def partition_health(table: DataFrame, partition_column: str) -> DataFrame:
    """Rows, files and bytes per partition of a table, from Spark's file metadata.

    Repeated upserts rewrite partitions; many small files per partition show
    up here as a high file count and a low byte count per file.
    """
    per_file = table.select(
        partition_column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).groupBy(partition_column, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
    return per_file.groupBy(partition_column).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
