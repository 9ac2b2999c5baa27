"""Approximate reports, graphs and models checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir
from tripstar import functions as tf
from tripstar.operators import graph, models as model_ops
from tripstar.plans import layers, models


@pytest.fixture(scope="module")
def silver(spark):
    return layers.silver_trips(spark, sf_dir("sf0.01")).cache()


def test_approx_distinct_within_five_percent(spark):
    d = sf_dir("sf0.01")
    approx = models.approx_distinct_trips_zone_day(spark, d)
    exact = layers.bronze_trips(spark, d).groupBy(
        F.to_date("lpep_pickup_datetime").alias("pickup_date"), "PULocationID"
    ).agg(F.count_distinct("trip_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    a, e = approx.alias("a"), exact.alias("e")
    cond = F.col("a.pickup_date").eqNullSafe(F.col("e.pickup_date")) & F.col("a.PULocationID").eqNullSafe(
        F.col("e.PULocationID")
    )
    joined = a.join(e, cond, "full").collect()
    assert all(r.approx_trips is not None and r.exact is not None for r in joined)
    assert all(r.rows == r.bronze_rows for r in joined)
    assert all(abs(r.approx_trips - r.exact) <= 0.05 * r.exact for r in joined)


def test_approx_quantiles_rank_bounds(spark, silver):
    out = {r.pickup_location_id: r for r in models.approx_duration_quantiles_zone(spark, sf_dir("sf0.01")).collect()}
    dur = tf.duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    values = {}
    for r in silver.where(F.col("pickup_location_id").isNotNull()).select("pickup_location_id", dur.alias("d")).collect():
        values.setdefault(r.pickup_location_id, []).append(r.d)
    assert set(out) == set(values)
    for zone, vals in values.items():
        n = len(vals)
        assert out[zone].trips == n
        for q, v in ((0.5, out[zone].p50), (0.9, out[zone].p90), (0.99, out[zone].p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_top_pairs_bounds(spark, silver):
    top = models.approx_top_zone_pairs(spark, sf_dir("sf0.01")).collect()
    exact = {
        (r.pickup_location_id, r.dropoff_location_id): r.c
        for r in silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    n = sum(exact.values())
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.est_trips - exact[(r.pickup_location_id, r.dropoff_location_id)]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    chosen = {(r.pickup_location_id, r.dropoff_location_id) for r in top}
    for pair, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert pair in chosen


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    # Made-up edges: two components and a self-loop island.
    edges = spark.createDataFrame(
        [(5, 3, 1.0), (3, 9, 2.0), (7, 8, 1.0), (11, 11, 4.0), (9, 5, 1.0)], "src bigint, dst bigint, w double"
    )
    got = {r.location_id: r.component_id for r in graph.connected_components(edges).collect()}
    expected = _brute_components([(r.src, r.dst) for r in edges.collect()])
    assert got == {k: v for k, v in expected.items()}


def test_components_on_trips(spark, silver):
    edges = graph.trip_edges(silver)
    got = {r.location_id: r.component_id for r in graph.connected_components(edges).collect()}
    expected = _brute_components([(r.src, r.dst) for r in edges.collect()])
    assert got == expected


def test_pagerank_solves_the_linear_system(spark, silver):
    import numpy as np

    edges = graph.trip_edges(silver.where(F.col("pickup_location_id") < 60)).cache()
    got = {r.location_id: r.flow_rank for r in graph.pagerank(edges).collect()}
    ids = sorted(got)
    flow = np.zeros((len(ids), len(ids)))
    for r in edges.collect():
        flow[ids.index(r.dst), ids.index(r.src)] += r.w
    out = flow.sum(axis=0)
    step = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids)))
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k, rank in zip(ids, exact, strict=True):
        assert math.isclose(got[k], rank, rel_tol=1e-7)


def test_graph_jobs_raise_when_rounds_do_not_suffice(spark):
    edges = spark.createDataFrame([(k, k + 1, 1.0) for k in range(6)], "src bigint, dst bigint, w double")
    with pytest.raises(RuntimeError):
        graph.connected_components(edges, max_iter=2)
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, max_iter=2)


def test_pagerank_dangling_node(spark):
    # Made-up graph: node 3 has no out-flow, so its rank spreads evenly.
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (2, 1, 1.0)], "src bigint, dst bigint, w double")
    r = {x.location_id: x.flow_rank for x in graph.pagerank(edges).collect()}
    n, d = 3, 0.85
    assert math.isclose(r[1], (1 - d) / n + d * (r[2] * 0.5 + r[3] / n), rel_tol=1e-9)
    assert math.isclose(r[2], (1 - d) / n + d * (r[1] + r[3] / n), rel_tol=1e-9)
    assert math.isclose(r[3], (1 - d) / n + d * (r[2] * 0.5 + r[3] / n), rel_tol=1e-9)


def test_fare_linear_model_matches_sql(spark):
    d = sf_dir("odd")
    assert_same_rows(rows_of_spark(models.fare_linear_model(spark, d)),
                     rows_of_duck(duck_for(d), models.FARE_LINEAR_MODEL_SQL))


def test_tip_model_beats_mean_on_held_out(spark, silver):
    _, scored = model_ops.tip_amount_model(silver)
    train_mean = model_ops.tip_features(silver).agg(F.avg("label")).first()[0]
    s = scored.agg(
        F.avg((F.col("tip_amount") - F.col("predicted_tip")) ** 2).alias("mse"),
        F.avg((F.col("tip_amount") - F.lit(train_mean)) ** 2).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert s.n > 100
    assert s.mse < s.base


def test_forecast_beats_zero_on_last_week(spark, silver):
    end = model_ops.history_end(silver)
    import datetime as dt

    as_of = end - dt.timedelta(days=7)
    forecast = model_ops.zone_demand_forecast(silver, as_of=as_of)
    actual = model_ops.hourly_pickups_by_zone(silver).where(
        (F.col("hour") > F.lit(as_of)) & (F.col("hour") <= F.lit(end))
    ).select("location_id", F.col("hour").cast("timestamp_ntz").alias("forecast_hour"), "pickups")
    joined = forecast.join(actual, ["location_id", "forecast_hour"], "full").fillna(0.0, ["expected_pickups"]).fillna(0, ["pickups"])
    # The forecast is an expected count, so it is judged by squared error.
    s = joined.agg(
        F.avg((F.col("expected_pickups") - F.col("pickups")) ** 2).alias("mse"),
        F.avg(F.col("pickups") ** 2).alias("zero_mse"),
    ).first()
    assert s.mse < s.zero_mse
    hours = forecast.select("forecast_hour").distinct().count()
    assert hours == 168


def test_fare_anomalies_match_brute_force(spark):
    # Made-up route: steady fares and one extreme fare.
    import datetime as dt

    base = dt.datetime(2024, 5, 1, 12, 0)
    rows = [(f"t{i}", 1, 2, base, 10.0 + (i % 5)) for i in range(30)] + [("big", 1, 2, base, 90.0)]
    df = spark.createDataFrame(rows, "trip_id string, pickup_location_id bigint, dropoff_location_id bigint, "
                                     "pickup_datetime timestamp_ntz, fare_amount double")
    flagged = model_ops.fare_anomalies(df).collect()
    fares = sorted(r[4] for r in rows)
    med = fares[len(fares) // 2]
    mad = sorted(abs(f - med) for f in fares)[len(fares) // 2]
    scale = 1.4826 * mad + 0.5
    expected = {r[0] for r in rows if abs((r[4] - med) / scale) > 6.0}
    assert {r.trip_id for r in flagged} == expected == {"big"}


def _counted(spark, rows, schema):
    """Made-up rows, and a counter of how many were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(count), schema), seen


@pytest.mark.parametrize("solve", [graph.pagerank, graph.connected_components])
def test_graphs_read_their_edges_once(spark, solve):
    rows = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (4, 4, 1.0)]
    edges, seen = _counted(spark, rows, "src bigint, dst bigint, w double")
    assert solve(edges).count() == 4
    assert seen.value == len(rows)


def test_forecast_reads_the_trips_once(spark):
    day = dt.datetime(2024, 3, 4, 8, 30)
    rows = [(zone, day, dt.datetime(2024, 4, 1)) for zone in (7, 7, 9, None)]
    trips, seen = _counted(spark, rows, "pickup_location_id bigint, pickup_datetime timestamp_ntz, ingestion_ts timestamp")
    assert model_ops.zone_demand_forecast(trips).count() == 2 * 168
    assert seen.value == len(rows)
