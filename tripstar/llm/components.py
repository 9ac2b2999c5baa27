"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Rows (node, component): the smallest node reachable from each node with a link.

    ``edges`` has two columns of node ids, in any order, repeats and loops
    allowed; rows with a null end are no links. Every round re-hangs nodes onto
    the smallest neighbour, first of the larger ends and then of the smaller
    ones, which at least halves the depth of a chain. Neighbourhoods are only
    ever reduced to their minimum, so a node with very many links needs no
    more memory than others. Rounds are checkpointed to the shared folder.
    Raises if ``most_rounds`` do not suffice, rather than return partial ids.
    """
    spark = edges.sparkSession
    shared_root(spark)
    one, two = edges.columns
    links = (
        edges.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
        .where(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    for _ in range(most_rounds):
        links = _hang_low(_hang_high(links)).checkpoint()
        state, before = _state(links), state
        if state == before:
            roots = links.select(F.col("low").alias("node")).distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
    raise RuntimeError(f"components did not settle within {most_rounds} rounds")


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    )


def _hang_high(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest one."""
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        ends.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _hang_low(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.withColumnRenamed("least", "low").union(others).where("high > low").distinct()
