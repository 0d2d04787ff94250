"""Connected components of a large graph, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node of the edges between ``a`` and ``b``.

    ``component`` is the smallest node that can be reached.  In each round
    every node moves to the neighbour, itself included, that comes first in an
    order, and the graph shrinks to the nodes moved to.  The first order is by
    node, which folds stars around their smallest node at once; the later ones
    are shuffled anew, so that a fixed share of a chain goes in each round.
    """
    left = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
    placed, seed = None, 0
    while placed is None or not left.isEmpty():
        def rank(col: str, seed: int = seed) -> F.Column:
            return F.struct((F.xxhash64(col, F.lit(seed)) if seed else F.col(col)).alias("order"),
                            F.col(col).alias("id"))

        ways = left.union(left.select("v", "u")).toDF("u", "v")
        moves = cut_lineage(ways.groupBy("u").agg(F.min(rank("v")).alias("best"))
                            .select("u", F.least("best", rank("u"))["id"].alias("to")))
        if placed is None:
            placed = moves.toDF("node", "at")
        else:
            placed = placed.join(moves, placed["at"] == moves["u"], "left").select(
                "node", F.coalesce("to", "at").alias("at"))
        left = cut_lineage(left.join(moves, "u").select(F.col("to").alias("p"), "v")
                           .join(moves.select(F.col("u").alias("v"), "to"), "v")
                           .select(F.col("p").alias("u"), F.col("to").alias("v"))
                           .filter("u != v").distinct())
        seed += 1
    smallest = placed.groupBy("at").agg(F.min("node").alias("component"))
    return cut_lineage(placed.join(smallest, "at").select("node", "component"))
