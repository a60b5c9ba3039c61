"""Connected components of an undirected graph given as an edge DataFrame.

Each component is labelled with its smallest node. The work alternates the
large-star and small-star steps of Kiveris et al. (2014), "Connected
Components in MapReduce and Beyond": both are a per-node ``min`` aggregate
(combined map-side) joined back to the edges, so a node with millions of
neighbours is split across tasks by the shuffle and by adaptive skew-join
handling instead of being gathered into one task. The number of rounds grows
with the logarithm of the component size, not with its diameter. Every
round's edges are checkpointed to the cluster's checkpoint folder, which cuts
the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_HI, _LO = "_hi", "_lo"


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (larger node, smaller node), self-loops dropped, once each."""
    return (edges.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias(_HI), F.least(a, b).alias(_LO))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col(_HI).alias("u"), F.col(_LO).alias("v")).unionByName(
        edges.select(F.col(_LO).alias("u"), F.col(_HI).alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return _canonical(moved, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(_HI).agg(F.min(_LO).alias("m"))
    joined = edges.join(smallest, _HI)
    return _canonical(
        joined.select(F.col(_LO).alias("x"), "m").unionByName(
            joined.select(F.col(_HI).alias("x"), "m")),
        "x", "m")


def connected_components(edges: DataFrame, src: str, dst: str,
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node.

    ``src`` and ``dst`` must have the same orderable type and no nulls. Nodes
    without edges are not in the result; callers add them as their own
    component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _canonical(edges, src, dst).checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        # A forest of stars is the fixed point: every node has at most one
        # smaller neighbour, and no such parent has a parent itself.
        parents = current.select(F.col(_LO).alias(_HI)).distinct()
        if (current.join(parents, _HI, "left_semi").isEmpty()
                and current.groupBy(_HI).count().where(F.col("count") > 1).isEmpty()):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    children = current.select(F.col(_HI).alias("node"), F.col(_LO).alias("component"))
    roots = current.select(F.col(_LO).alias("node")).distinct().join(
        children.select("node"), "node", "left_anti").withColumn("component", F.col("node"))
    return children.unionByName(roots)
