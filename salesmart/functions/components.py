"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Each node of ``edges`` with the smallest node it is connected to.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node. Edges with a null end or two equal ends tie nothing together
    and are ignored, so an empty edge table gives an empty result.

    Every round links all neighbours of a node to the smallest of them, first
    upwards and then downwards, so whole groups move together: a chain of n nodes
    settles in about log2(n) rounds, however its nodes are numbered. Rounds end
    when the edges stop changing. Minima are combined before each shuffle, and a
    hub's edges are joined back with a join that adaptive execution can split.
    """
    current = stored(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"),
                     (F.col(left) != F.col(right)).alias("apart"))
        .where("apart and node is not null").select("node", "component").distinct(),
        "components")
    before = _signature(current)
    while before[0]:
        current = stored(_pull_down(_pull_up(current)), "components")
        after = _signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("component").alias("node"), "component").distinct()
    return current.union(roots)


def _pull_up(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select("component", "node")).toDF("hub", "other")
    lowest = both.groupBy("hub").agg(F.min("other").alias("low"))
    return (both.where("other > hub").join(lowest, "hub")
            .select(F.col("other").alias("node"), F.least("hub", "low").alias("component"))
            .distinct())


def _pull_down(edges: DataFrame) -> DataFrame:
    """Tie a node and all its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
    tied = edges.join(lowest, "node").where("component > low").select("component", "low")
    return tied.union(lowest).toDF("node", "component").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)")),
                           F.bit_xor(F.xxhash64("component", "node"))).first())
