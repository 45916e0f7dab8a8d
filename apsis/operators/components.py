"""Connected components of a large graph with DataFrame joins and aggregates.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turns the edge list into one
star per component, centred on the component's smallest node, in a
logarithmic number of rounds, whatever the length of the chains.  Each step
is a grouped minimum per node joined back to the edges: the minimum combines
map-side, so a hub node holding a third of all edges is reduced before the
shuffle, and adaptive execution splits the hub's side of the join.  Both sides
are sorted, so that the nodes never pass through the driver.  Every
round's edges are checkpointed to the session's checkpoint folder, so the
lineage stays one round long and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once as (small, large), self-loops dropped."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(low.hint("merge"), "u")
    return _undirected(linked.select(F.col("v").alias("u"),
                                     F.least("m", "u").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    up = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    low = up.groupBy("u").agg(F.min("v").alias("m"))
    linked = up.join(low.hint("merge"), "u")
    return _undirected(linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(low.select("u", F.col("m").alias("v"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no centre has one."""
    roles = (edges.select(F.col("v").alias("node"), F.col("u").alias("parent"),
                          F.lit(1).alias("child"), F.lit(0).alias("centre"))
             .unionByName(edges.select(F.col("u").alias("node"),
                                       F.lit(None).cast(edges.schema["u"].dataType).alias("parent"),
                                       F.lit(0).alias("child"), F.lit(1).alias("centre"))))
    bad = roles.groupBy("node").agg(
        F.min("parent").alias("lo"), F.max("parent").alias("hi"),
        F.max("child").alias("child"), F.max("centre").alias("centre")).where(
        (F.col("lo") != F.col("hi")) | ((F.col("child") == 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``; any
    orderable type), where component is the smallest node connected to it.

    Nodes that only have self-loops form their own component.
    """
    nodes = edges.select(F.col("u").alias("node")).unionByName(
        edges.select(F.col("v").alias("node"))).distinct()
    current = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    parent = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.join(parent.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
