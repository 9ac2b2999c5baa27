"""Bronze, silver and gold computed in one pass agree with the DuckDB statement of the rules."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir
from tripstar.plans import layers, layers_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_matches_oracle(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(
        rows_of_spark(layers.bronze_trips(spark, d)),
        rows_of_duck(duck_for(d), layers_sql.BRONZE_TRIPS_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_matches_oracle(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(
        rows_of_spark(layers.silver_trips(spark, d)),
        rows_of_duck(duck_for(d), layers_sql.SILVER_TRIPS_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_matches_oracle(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(
        rows_of_spark(layers.fact_trips(spark, d)),
        rows_of_duck(duck_for(d), layers_sql.FACT_TRIPS_SQL),
    )


def test_silver_one_row_per_trip(spark):
    from pyspark.sql import functions as F

    silver = layers.silver_trips(spark, sf_dir("sf0.01"))
    assert silver.groupBy("trip_id").count().where(F.col("count") > 1).count() == 0
