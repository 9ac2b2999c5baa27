"""Physical plans: pruning, pushdown, broadcast dimensions and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from compare import sf_dir
from tripstar.operators import gold as gold_ops
from tripstar.operators import quality
from tripstar.plans import checks, layers, loads, reports, warehouse
from tripstar.session import conf, configure
from tripstar.sources import raw


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def loaded(spark):
    return warehouse.initial_load(spark, sf_dir("sf0.001"), "test-plans")


def test_reports_have_no_python_evaluation(spark):
    d = sf_dir("sf0.001")
    for job in (reports.daily_trip_summary, reports.zone_name_history, checks.dq_null_counts_by_file,
                layers.fact_trips):
        plan = plan_of(job(spark, d))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
            assert node not in plan


def test_profile_reads_only_needed_columns(spark):
    plan = plan_of(checks.dq_vendor_values(spark, sf_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "VendorID" in line
        assert "fare_amount" not in line and "tip_amount" not in line


def test_dimension_joins_are_broadcast(loaded):
    rows = gold_ops.fact_rows(
        loads.silver_batch(loaded, 0), loaded.read("dim_date"), loaded.read("dim_locations"),
        loaded.read("dim_payments"),
    )
    plan = plan_of(rows)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_marks_reach_the_scan(loaded):
    mark = 1_700_000_000_000_000
    plan = plan_of(loads.silver_batch(loaded, mark))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("ingestion_ts" in line for line in pushed)


def test_bronze_load_is_one_stage(spark):
    from tripstar.operators import bronze

    plan = plan_of(bronze.to_bronze(raw.read_trip_files(spark, raw.table_path(sf_dir("sf0.001"), "trip_records"))
                                    .transform(raw.canonical_trips)))
    assert "Exchange" not in plan


def test_only_repeated_trips_are_counted_distinct(spark, small_dir):
    plan = plan_of(quality.duplicate_trip_ids(layers.bronze_trips(spark, small_dir)))
    # Plans print from the result down: below the copying of rows for each distinct count stands the filter.
    assert "(_rows" in plan[plan.index("Expand"):]


def test_cached_rows_of_a_small_delivery_fill_few_partitions(spark, small_dir):
    configure(spark)
    with conf(spark, spark__sql__shuffle__partitions="100"):
        trips = layers.silver_trips(spark, small_dir).persist()
        trips.count()
        assert trips.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        trips.unpersist()


def test_shuffles_of_trips_start_from_many_partitions(spark, small_dir):
    plan = plan_of(layers.silver_trips(spark, small_dir))
    assert re.search(r"hashpartitioning\(trip_id#\d+, 1000\)", plan)


def test_tables_are_written_with_zstd(loaded):
    import pyarrow.parquet as pq

    file = loaded.read("silver_trips").inputFiles()[0].removeprefix("file://")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
