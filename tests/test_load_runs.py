"""Load jobs on real tables agree with the DuckDB statements (sf0.001 and odd inputs)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir
from tripstar.plans import load_runs

JOBS = [
    "load_bronze_trips",
    "load_bronze_trips_mixed_types",
    "load_bronze_zones",
    "clean_bronze_trips",
    "load_silver_zones",
    "load_dim_locations",
    "load_dim_payments",
    "load_dim_date",
    "load_fact_trips",
    "quarantine_unbillable_trips",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_load_matches_sql(spark, folder, name):
    d = sf_dir(folder)
    df = getattr(load_runs, name)(spark, d)
    sql = getattr(load_runs, name.upper() + "_SQL")
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_for(d), sql))


def test_silver_by_delivery_matches_sql(spark):
    d = sf_dir("sf0.001")
    assert_same_rows(
        rows_of_spark(load_runs.load_silver_trips(spark, d)),
        rows_of_duck(duck_for(d), load_runs.LOAD_SILVER_TRIPS_SQL),
    )


def test_quarantine_and_clean_partition_bronze(spark):
    d = sf_dir("odd")
    clean = load_runs.clean_bronze_trips(spark, d).count()
    rejected = load_runs.quarantine_unbillable_trips(spark, d).count()
    bronze = load_runs.load_bronze_trips_mixed_types(spark, d).count()
    assert clean + rejected == bronze
