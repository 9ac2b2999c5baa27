"""Silver's merge: one shuffle brings stored rows and newly delivered versions together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripstar.operators import silver
from tripstar.schemas import EARLIER_DATES, PICKUP_MONTH, SILVER_TRIPS, STORED_SILVER_TRIPS


def _clean(spark, rows):
    """Silver rows from (trip_id, pickup, total, day of July 2025 on which the row came)."""
    given = spark.createDataFrame(rows, "trip_id string, pickup_datetime timestamp_ntz, total_amount double, day int")
    arrived = F.make_timestamp(F.lit(2025), F.lit(7), "day", F.lit(0), F.lit(0), F.lit(0))
    given = given.withColumns({"ingestion_ts": arrived, "ingestion_date": F.to_date(arrived), "dropoff_datetime": F.col("pickup_datetime")})
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER_TRIPS.fields])


def _merged(spark):
    june, may = dt.datetime(2025, 6, 3, 8), dt.datetime(2025, 5, 3, 8)
    stored = silver.merge_versions(None, _clean(spark, [("a", june, 5.0, 1), ("b", june, 6.0, 1)]))
    again = silver.merge_versions(stored, _clean(spark, [("a", june, 7.0, 2), ("a", june, -7.0, 2), ("c", may, 1.0, 2)]))
    return again, silver.merge_versions(again, _clean(spark, [("a", june, 8.0, 3)]))


def test_newest_version_replaces_the_stored_one_and_keeps_its_dates(spark):
    first, second = ({r.trip_id: (r.total_amount, [d.day for d in r[EARLIER_DATES]]) for r in df.collect()} for df in _merged(spark))
    assert first == {"a": (7.0, [1]), "b": (6.0, []), "c": (1.0, [])}
    assert second == {"a": (8.0, [1, 2]), "b": (6.0, []), "c": (1.0, [])}


def test_rows_are_shuffled_once_and_stored_by_month(spark, tmp_path):
    _merged(spark)[0].select(*STORED_SILVER_TRIPS.fieldNames()).write.parquet(f"{tmp_path}/silver")
    rows = silver.merge_versions(spark.read.schema(STORED_SILVER_TRIPS).parquet(f"{tmp_path}/silver"), _clean(spark, [("d", dt.datetime(2025, 6, 1), 1.0, 3)]))
    plan = rows.sortWithinPartitions(PICKUP_MONTH, "trip_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
