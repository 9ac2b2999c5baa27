"""Column functions on hand-picked edge cases with expected values written out."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import functions as tf
from tripstar.operators import bronze, silver


def _one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", kind)]))


def test_integer_coercion(spark):
    doubles = _one_column(spark, [2.7, -2.7, float("nan")], T.DoubleType())
    got = [r[0] for r in doubles.select(tf.to_integer(F.col("x"), T.DoubleType())).collect()]
    assert got == [2, -2, None]
    # Made-up messy text values as legacy exports write them.
    texts = _one_column(spark, ["7", " 2 ", "+3", "2.7", "2.0", "n/a", "", None, " 4"], T.StringType())
    got = [r[0] for r in texts.select(tf.integer_from_text(F.col("x"))).collect()]
    assert got == [7, 2, 3, None, None, None, None, None, 4]


def test_double_coercion(spark):
    texts = _one_column(spark, ["1.5", "abc", "NaN", " 1.50 ", "#VALUE!", "", "1e3", "-inf", "1.5d", ".5"], T.StringType())
    got = [r[0] for r in texts.select(tf.double_from_text(F.col("x"))).collect()]
    assert got[0] == 1.5 and got[1] is None and math.isnan(got[2]) and got[3] == 1.5
    assert got[4] is None and got[5] is None and got[6] == 1000.0 and got[7] == float("-inf")
    assert got[8] is None and got[9] == 0.5


def test_time_text(spark):
    texts = _one_column(
        spark,
        ["2023-10-05 14:03:22", "2023-10-05T14:03:22", "2023-10-05 14:03:22.123456",
         "20231005T140322", "10/05/2023 02:03:22 PM", "0000-00-00 00:00:00", "", "2023-02-30 00:00:00"],
        T.StringType(),
    )
    got = [r[0] for r in texts.select(tf.wall_clock_from_text(F.col("x"))).collect()]
    assert got[:3] == [
        dt.datetime(2023, 10, 5, 14, 3, 22),
        dt.datetime(2023, 10, 5, 14, 3, 22),
        dt.datetime(2023, 10, 5, 14, 3, 22, 123456),
    ]
    assert got[3:] == [None] * 5


def test_flags(spark):
    flags = _one_column(spark, [None, "", "y", " Y", "N", "n "], T.StringType())
    rows = flags.select(
        tf.default_flag(F.col("x")).alias("b"), tf.normalize_flag(tf.default_flag(F.col("x"))).alias("s")
    ).collect()
    assert [r.b for r in rows] == ["Unknown", "Unknown", "y", " Y", "N", "n "]
    assert [r.s for r in rows] == ["Unknown", "Unknown", "Yes", "Unknown", "No", "Unknown"]


def test_trip_id_text(spark):
    rows = [
        (2, dt.datetime(2025, 1, 1, 0, 3, 1), dt.datetime(2025, 1, 1, 0, 17, 12), 75, 235),
        (None, dt.datetime(2025, 1, 1, 0, 3, 1), dt.datetime(2025, 1, 1, 0, 17, 12), 75, None),
        (2, dt.datetime(2025, 1, 1, 0, 3, 1, 120000), dt.datetime(2025, 1, 1, 0, 17, 12), 75, 235),
    ]
    df = spark.createDataFrame(rows, "v bigint, p timestamp_ntz, d timestamp_ntz, u bigint, o bigint")
    got = [r[0] for r in df.select(tf.trip_id(*[F.col(c) for c in "vpduo"])).collect()]
    assert got == [
        "b8c9e38512724285becbbba71b3747f7",
        "6411448ced1dd892a2ecbe4a4f8197c3",
        "dbad784facb97aa2bc72be2bd6b5014f",
    ]


def test_passenger_count(spark):
    values = [None, float("nan"), float("inf"), 1e30, 0.0, 0.4, -0.4, 0.5, 2.5, 6.5, -0.5, -1.0]
    df = _one_column(spark, values, T.DoubleType())
    rows = df.select(
        tf.clean_passenger_count(F.col("x")).alias("n"), tf.passenger_count_status(F.col("x")).alias("s")
    ).collect()
    assert [r.n for r in rows] == [None, None, None, None, None, None, None, 1, 3, 7, None, None]
    assert [r.s for r in rows] == [
        "missing", "invalid", "invalid", "invalid", "zero_reported", "zero_reported", "zero_reported",
        "valid", "valid", "out_of_range", "out_of_range", "out_of_range",
    ]


def test_billable_truth_table(spark):
    rows = []
    for pay in (1.0, 2.0, 3.0, None):
        for total in (-5.0, 5.0, None):
            rows.append((pay, total))
    df = spark.createDataFrame(
        [(p, t, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5)) for p, t in rows],
        "payment_type double, total_amount double, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp",
    )
    kept = {(r.payment_type, r.total_amount) for r in df.where(silver.billable()).collect()}
    assert kept == {(1.0, 5.0), (2.0, 5.0), (3.0, -5.0), (3.0, 5.0), (3.0, None), (None, 5.0)}
    reasons = {(r.payment_type, r.total_amount): r.reason
               for r in df.where(~F.coalesce(silver.billable(), F.lit(False)))
               .withColumn("reason", silver.rejection_reason()).collect()}
    assert reasons[(1.0, None)] == "card_or_cash_negative_total"
    assert reasons[(None, -5.0)] == "unknown_payment_bad_total"


def test_calendar(spark):
    dates = [dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 2, 29)]
    df = _one_column(spark, dates, T.DateType())
    rows = df.select(
        tf.date_key(F.col("x")), tf.week_of_year(F.col("x")), F.dayofweek("x"), tf.day_name(F.col("x")),
        tf.is_weekend(F.col("x")), tf.month_name(F.col("x")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (20230101, 1, 1, "Sunday", True, "January"),
        (20231231, 53, 1, "Sunday", True, "December"),
        (20240101, 0, 2, "Monday", False, "January"),
        (20240106, 0, 7, "Saturday", True, "January"),
        (20240229, 8, 5, "Thursday", False, "February"),
    ]


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(tf.duration_seconds(F.col("a"), F.col("b"))).collect()] == [1, 0]


def test_trim_and_keys(spark):
    # Made-up padded names: tab, no-break space and ideographic space.
    df = _one_column(spark, ["\tQueens ", " Bronx　", "Staten  Island", None], T.StringType())
    rows = df.select(tf.trim_whitespace(F.col("x")), tf.has_edge_whitespace(F.col("x")), tf.hash_key(F.col("x"))).collect()
    assert [r[0] for r in rows] == ["Queens", "Bronx", "Staten  Island", None]
    assert [r[1] for r in rows] == [True, True, False, None]
    assert rows[3][2] is None and rows[0][2] != rows[1][2]


def test_bronze_keeps_equal_times_and_drops_bad(spark):
    from tripstar.sources.raw import canonical_trips

    rows = [
        ("1", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "a.parquet"),
        ("1", "junk", "2024-01-01 10:00:00", "a.parquet"),
        ("1", None, "2024-01-01 10:00:00", "a.parquet"),
        ("1", "2024-01-01 11:00:00", "2024-01-01 10:00:00", "a.parquet"),
    ]
    df = spark.createDataFrame(rows, "VendorID string, lpep_pickup_datetime string, lpep_dropoff_datetime string, source_file string")
    df = df.withColumn("delivered_at", F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)))
    out = bronze.to_bronze(canonical_trips(df)).collect()
    assert len(out) == 1
    assert out[0].lpep_pickup_datetime == out[0].lpep_dropoff_datetime
