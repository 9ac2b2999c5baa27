"""Delivery-by-delivery warehouse runs: oracle agreement, reruns, restarts and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark, sf_dir
from tripstar.operators import silver as silver_ops
from tripstar.operators.bronze import delivery_key
from tripstar.plans import loads, warehouse
from tripstar.plans.warehouse import HaltAt, run_deliveries
from tripstar.sources import raw
from tripstar.sources.tables import DuplicateKeyError, LoadInterrupted, append, pending_replacements, upsert

# Deliveries up to the July 2024 resend: text files, two zone deliveries with
# renames, late trips and one file landing twice.
CUTOFF = dt.datetime(2024, 9, 20, 14, 30, tzinfo=dt.timezone.utc)


def _inputs(spark):
    d = sf_dir("sf0.01")
    trips = raw.all_trips(spark, d).where(F.col("delivered_at") <= F.lit(CUTOFF))
    return trips, raw.zone_rows(spark, d)


def _duck_subset():
    import duckdb

    d = sf_dir("sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cut = "TIMESTAMPTZ '2024-09-20 14:30:00+00'"
    for t in ("trip_records", "trip_records_text"):
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet') WHERE delivered_at <= {cut}"
        )
    con.execute(f"CREATE VIEW zone_lookup AS SELECT * FROM read_parquet('{d}/zone_lookup.parquet')")
    return con


@pytest.fixture(scope="module")
def built(spark):
    trips, zones = _inputs(spark)
    wh = warehouse.new_warehouse(spark, "test-build")
    return run_deliveries(wh, trips, zones)


def test_build_matches_oracle(built):
    assert_same_rows(
        rows_of_spark(built.read("fact_trips")),
        rows_of_duck(_duck_subset(), warehouse.BUILD_WAREHOUSE_SQL),
    )


def test_silver_matches_oracle(built):
    from tripstar.plans.layers_sql import SILVER_TRIPS_SQL

    assert_same_rows(rows_of_spark(built.read("silver_trips")), rows_of_duck(_duck_subset(), SILVER_TRIPS_SQL))


def test_keys_unique_and_covered(built):
    from tripstar.operators import quality

    dups = quality.key_duplicates({
        "silver": (built.read("silver_trips"), "trip_id"),
        "fact": (built.read("fact_trips"), "trip_key"),
        "locations": (built.read("dim_locations"), "location_id"),
        "payments": (built.read("dim_payments"), "payment_type"),
        "dates": (built.read("dim_date"), "full_date"),
    })
    assert dups.count() == 0
    coverage = quality.fact_key_coverage(
        built.read("fact_trips"), built.read("dim_date"), built.read("dim_locations"), built.read("dim_payments")
    )
    assert all(r.orphan_rows == 0 for r in coverage.collect())


def test_emptied_partition_is_dropped(spark, built):
    # The July file lands again on 2024-09-20: every trip of the first landing
    # moves to the later partition, leaving the 2024-08-10 partition empty.
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {built.table('fact_trips')}").collect()]
    assert "ingestion_date=2024-08-10" not in parts
    assert "ingestion_date=2024-09-20" in parts
    fact_dates = {r[0] for r in built.read("fact_trips").select("ingestion_date").distinct().collect()}
    assert dt.date(2024, 8, 10) not in fact_dates


def test_rerun_changes_nothing(spark, built):
    before = {k: built.read(k).count() for k in ("bronze_trips", "silver_trips", "silver_zones",
                                                  "dim_locations", "dim_payments", "dim_date", "fact_trips")}
    fact_before = rows_of_spark(built.read("fact_trips"))
    trips, zones = _inputs(spark)
    run_deliveries(built, trips, zones)
    after = {k: built.read(k).count() for k in before}
    assert after == before
    assert_same_rows(rows_of_spark(built.read("fact_trips")), fact_before)


def test_resume_after_interruptions_equals_build(spark, built):
    trips, zones = _inputs(spark)
    times = warehouse.delivery_times(trips)
    wh = warehouse.new_warehouse(spark, "test-resume")
    stops = [
        HaltAt(warehouse._from_micros(times[3]), "silver", "staged"),
        HaltAt(warehouse._from_micros(times[-1]), "fact", "replacing"),
    ]
    for stop in stops:
        with pytest.raises(LoadInterrupted):
            run_deliveries(wh, trips, zones, halt=stop)
    run_deliveries(wh, trips, zones)
    assert_same_rows(rows_of_spark(wh.read("fact_trips")), rows_of_spark(built.read("fact_trips")))
    assert_same_rows(rows_of_spark(wh.read("silver_trips")), rows_of_spark(built.read("silver_trips")))
    assert wh.read("bronze_trips").count() == built.read("bronze_trips").count()


def test_silver_computed_ahead_changes_nothing_before_its_load(spark):
    trips = raw.all_trips(spark, sf_dir("sf0.001"))
    first, second = [key for _, key, _ in warehouse.deliveries(trips)[:2]]
    wh = warehouse.new_warehouse(spark, "test-ahead")
    loads.prepare_bronze_trips(wh, trips.where(delivery_key().isin([first, second])))
    loads.publish_bronze_trips(wh, [first])
    loads.load_silver_trips(wh)
    before = rows_of_spark(wh.read("silver_trips"))

    ahead = loads.compute_silver_ahead(wh, second)
    assert wh.deliveries() == {first} and pending_replacements(wh) == []
    assert_same_rows(rows_of_spark(wh.read("silver_trips")), before)

    loads.publish_bronze_trips(wh, [second])
    loads.load_silver_trips(wh, ahead=ahead)
    assert_same_rows(rows_of_spark(wh.read("silver_trips")), rows_of_spark(silver_ops.silver_trips(wh.read("bronze_trips"))))


def test_upsert_rejects_repeated_keys(spark):
    wh = warehouse.new_warehouse(spark, "test-dup")
    rows = spark.createDataFrame(
        [(1, "a", "b", "c", None), (1, "x", "y", "z", None)],
        "location_id bigint, borough string, zone string, service_zone string, ingestion_ts timestamp",
    ).select(F.lit("k").alias("location_key"), "*")
    with pytest.raises(DuplicateKeyError):
        upsert(wh, "dim_locations", rows, "location_id")


def test_append_needs_existing_table(spark):
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([(1,)], "x bigint")
    with pytest.raises(AnalysisException):
        append(df, "no_such_namespace.no_such_table")


def test_partition_health_counts_every_row(built):
    from tripstar.operators import quality

    health = quality.partition_health(built.read("fact_trips"), "ingestion_date").collect()
    assert sum(r.rows for r in health) == built.read("fact_trips").count()
    assert all(r.files >= 1 and r.bytes > 0 for r in health)
    assert len(health) == built.read("fact_trips").select("ingestion_date").distinct().count()
