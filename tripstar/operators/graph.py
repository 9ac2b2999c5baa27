"""Zone graphs from trips: flow ranking (PageRank) and connected components.

Edges are aggregated from trips with a partial aggregation, so the graph
has at most one edge per zone pair however many trips there are. The
iterations run as DataFrame joins and aggregations over that edge list,
cutting lineage with ``checkpoint()`` (the session's shared checkpoint
folder) every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

DAMPING = 0.85


def trip_edges(silver: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, w): trips from pickup to dropoff zone."""
    return (
        silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _cut(df: DataFrame, step: int, every: int = 8) -> DataFrame:
    if step % every == 0:
        shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """Ranks of the weighted graph, summing to 1; zones without out-flow spread evenly.

    r(v) = (1-d)/N + d * (sum over u with out-weight of r(u) w(u,v) / W(u)
                           + sum over u without out-weight of r(u) / N)

    Power iteration converges at rate ``d`` per round to the unique solution;
    it stops when no rank moves by more than ``tol``, and raises if that takes
    more than ``max_iter`` rounds.
    """
    spark = edges.sparkSession
    edges = _cut(edges, 0)  # the trips behind the edges are read once
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    links = _cut(links, 0)
    nodes = _nodes(edges)
    nodes = _cut(nodes, 0)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id bigint, flow_rank double")
    dangling = nodes.join(out_weight.select(F.col("src").alias("id")), "id", "left_anti")
    dangling = _cut(dangling, 0)
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r"))
    for step in range(1, max_iter + 1):
        spread = dangling.join(ranks, "id").agg(F.sum("r")).first()[0] or 0.0
        flow = links.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("p") * F.col("r")).alias("inflow"))
        new = nodes.join(flow, "id", "left").select(
            "id",
            (F.lit((1 - damping) / n) + damping * (F.coalesce(F.col("inflow"), F.lit(0.0)) + spread / n)).alias("r"),
        )
        new = _cut(new, step, every=1)
        delta = new.join(ranks.withColumnRenamed("r", "old"), "id").agg(
            F.max(F.abs(F.col("r") - F.col("old")))
        ).first()[0]
        ranks = new
        if delta is not None and delta <= tol:
            return ranks.select(F.col("id").alias("location_id"), F.col("r").alias("flow_rank"))
    raise RuntimeError(f"ranks still move after {max_iter} rounds")


def connected_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Each node with the smallest node id of its undirected connected component.

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours; it stops when no label changes (after
    as many rounds as the graph's diameter), and raises if ``max_iter`` do not do.
    """
    edges = _cut(edges, 0)  # the trips behind the edges are read once
    undirected = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    undirected = _cut(undirected, 0)
    labels = _cut(_nodes(edges).select("id", F.col("id").alias("label")), 0)
    for step in range(1, max_iter + 1):
        offered = undirected.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        new = labels.union(offered).groupBy("id").agg(F.min("label").alias("label"))
        new = _cut(new, step, every=1)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if not changed:
            return labels.select(F.col("id").alias("location_id"), F.col("label").alias("component_id"))
    raise RuntimeError(f"components still change after {max_iter} rounds")
