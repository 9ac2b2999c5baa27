"""Load rules on tiny made-up deliveries: marks, reversals, corrections and zone versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.plans import loads
from tripstar.plans.warehouse import HaltAt, new_warehouse, run_deliveries
from tripstar.sources.raw import canonical_trips
from tripstar.sources.tables import LoadInterrupted

UTC = dt.timezone.utc
# Made-up trips: (vendor, pickup, dropoff, pu, do, payment, total, delivered_at).
T1 = dt.datetime(2024, 2, 10, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 3, 10, 6, 0, tzinfo=UTC)
T0 = dt.datetime(2024, 1, 5, 6, 0, tzinfo=UTC)
RIDE = (2, dt.datetime(2024, 1, 3, 8, 0), dt.datetime(2024, 1, 3, 8, 20), 74, 75)


def _rows(spark, rows):
    df = spark.createDataFrame(
        rows,
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, payment_type double, total_amount double, "
        "delivered_at timestamp",
    ).withColumn("source_file", F.lit("green_tripdata_2024-01.parquet"))
    return canonical_trips(df)


def test_charge_beats_reversal_and_late_stamp_is_skipped(spark):
    wh = new_warehouse(spark, "scenario-marks")
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 20.0, T1), (*RIDE, 3.0, -20.0, T1)]))
    loads.load_silver_trips(wh)
    silver = wh.read("silver_trips").collect()
    assert len(silver) == 1 and silver[0].payment_type == "Credit card" and silver[0].total_amount == 20.0
    # A row stamped before silver's mark is never read again.
    other = (1, dt.datetime(2024, 1, 4, 9, 0), dt.datetime(2024, 1, 4, 9, 5), 10, 11)
    loads.load_bronze_trips(wh, _rows(spark, [(*other, 2.0, 7.0, T0)]))
    loads.load_silver_trips(wh)
    assert wh.read("silver_trips").count() == 1


def test_correction_moves_trip_and_empties_old_partition(spark):
    wh = new_warehouse(spark, "scenario-correction")
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 20.0, T1)]))
    loads.load_silver_trips(wh)
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 25.0, T2)]))
    loads.load_silver_trips(wh)
    rows = wh.read("silver_trips").collect()
    assert len(rows) == 1 and rows[0].total_amount == 25.0 and rows[0].ingestion_date == dt.date(2024, 3, 10)
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.table('silver_trips')}").collect()]
    assert parts == ["pickup_month=2024-01-01"]
    # Rerunning with no new bronze rows changes nothing.
    loads.load_silver_trips(wh)
    assert [tuple(r) for r in wh.read("silver_trips").collect()] == [tuple(r) for r in rows]


def test_zone_versions_and_strict_mark(spark):
    wh = new_warehouse(spark, "scenario-zones")
    zones = spark.createDataFrame(
        [(7, " Queens\t", "Astoria", "Boro Zone", dt.datetime(2023, 12, 20, tzinfo=UTC)),
         (7, "Queens", "Astoria North", "Boro Zone", dt.datetime(2024, 8, 1, tzinfo=UTC))],
        "LocationID bigint, Borough string, Zone string, service_zone string, ingestion_ts timestamp",
    )
    loads.load_bronze_zones(wh, zones)
    loads.load_silver_zones(wh)
    loads.load_silver_zones(wh)
    assert wh.read("silver_zones").count() == 2
    loads.load_dim_locations(wh)
    dim = wh.read("dim_locations").collect()
    assert len(dim) == 1 and dim[0].zone == "Astoria North" and dim[0].borough == "Queens"


def test_upsert_can_skip_unchanged_rows(spark):
    from tripstar.operators import silver as silver_ops
    from tripstar.sources.tables import upsert

    wh = new_warehouse(spark, "scenario-skip")
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 20.0, T1)]))
    batch = silver_ops.latest_trips(silver_ops.clean_trips(wh.read("bronze_trips")))
    assert upsert(wh, "silver_trips", batch, "trip_id", skip_unchanged=True)
    before = [tuple(r) for r in wh.read("silver_trips").collect()]
    # The same rows again change nothing, so nothing is staged or rewritten.
    assert not upsert(wh, "silver_trips", batch, "trip_id", skip_unchanged=True)
    assert [tuple(r) for r in wh.read("silver_trips").collect()] == before
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 25.0, T2)]))
    newer = silver_ops.latest_trips(silver_ops.clean_trips(wh.read("bronze_trips")))
    assert upsert(wh, "silver_trips", newer, "trip_id", skip_unchanged=True)
    rows = wh.read("silver_trips").collect()
    assert len(rows) == 1 and rows[0].total_amount == 25.0


def test_deliveries_sharing_a_time_or_landing_late_are_loaded_once(spark):
    wh = new_warehouse(spark, "scenario-late")
    other = (1, dt.datetime(2024, 1, 4, 9, 0), dt.datetime(2024, 1, 4, 9, 5), 10, 11)
    newest = _rows(spark, [(*RIDE, 1.0, 25.0, T1)])
    same_time = _rows(spark, [(*other, 2.0, 7.0, T1)]).withColumn("source_file", F.lit("second.parquet"))
    # Lands last with the oldest stamp: an old version of the first ride, and a new one.
    third = (1, dt.datetime(2024, 1, 5, 9, 0), dt.datetime(2024, 1, 5, 9, 5), 12, 13)
    late = _rows(spark, [(*RIDE, 1.0, 20.0, T0), (*third, 2.0, 9.0, T0)])
    landed = newest
    for delivery in (None, same_time, late, None):
        landed = landed if delivery is None else landed.unionByName(delivery)
        run_deliveries(wh, landed, None)
    assert wh.read("bronze_trips").count() == 4
    assert sorted(r.total_amount for r in wh.read("silver_trips").collect()) == [7.0, 9.0, 25.0]
    assert sorted(r.total_amount for r in wh.read("fact_trips").collect()) == [7.0, 9.0, 25.0]


def test_late_delivery_survives_a_stop_before_silver(spark):
    wh = new_warehouse(spark, "scenario-late-stop")
    other = (1, dt.datetime(2024, 1, 4, 9, 0), dt.datetime(2024, 1, 4, 9, 5), 10, 11)
    newest = _rows(spark, [(*RIDE, 1.0, 25.0, T1)])
    landed = newest.unionByName(_rows(spark, [(*other, 2.0, 7.0, T0)]))
    run_deliveries(wh, newest, None)
    with pytest.raises(LoadInterrupted):
        run_deliveries(wh, landed, None, halt=HaltAt(T0, "fact", "staged"))
    run_deliveries(wh, landed, None)
    assert wh.read("bronze_trips").count() == 2
    assert sorted(r.total_amount for r in wh.read("fact_trips").collect()) == [7.0, 25.0]


def test_raw_rows_are_read_once_for_all_deliveries(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(vendor):
        seen.add(1)
        return vendor

    rides = [(vendor, *RIDE[1:], 1.0, 20.0, stamp) for vendor, stamp in enumerate((T0, T1, T2))]
    trips = _rows(spark, rides).withColumn("VendorID", counted.asNondeterministic()("VendorID"))
    wh = run_deliveries(new_warehouse(spark, "scenario-one-pass"), trips, None)
    assert wh.read("fact_trips").count() == len(wh.deliveries()) == 3
    assert seen.value == 3


def test_upsert_moves_staged_files_into_the_table(spark):
    wh = new_warehouse(spark, "scenario-moved")
    loads.load_bronze_trips(wh, _rows(spark, [(*RIDE, 1.0, 20.0, T1)]))
    staged = []

    def note(point):
        if point == "staged":
            staged.extend(spark.read.parquet(f"{wh.staging}/*/*/data").inputFiles())

    loads.load_silver_trips(wh, halt=note)
    stored = wh.read("silver_trips").inputFiles()
    assert [f.rsplit("/", 1)[1] for f in stored] == [f.rsplit("/", 1)[1] for f in staged] != []
