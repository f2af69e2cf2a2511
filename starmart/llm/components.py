"""Connected components of a graph given by its edges, as repeated joins and aggregations.

Each round hangs every node's neighbours on the smallest node among them, first the larger
neighbours and then the smaller ones, until each node hangs on the smallest of its component.
The rounds grow with the logarithm of the number of nodes.  A round's edges are written once,
so a lost executor costs a part of one round.  Nodes with many neighbours only meet minimum
aggregations, which combine before the shuffle, and joins that deal their edges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common_keys import join_common
from starmart.operators.materialize import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node, its smallest neighbour and how often it has one."""
    return edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("often"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of ids, the smallest id that each node reaches: (id, component).

    Loops, repeated edges and null ends are ignored.  A node that is the smallest of its
    component has no row, and so has one without edges: both are their own component.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        larger = (join_common(both.where("b > a"), low.drop("often"), low, ["a"], 2 * now[0], ["b"])
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest(larger)
        smaller = (join_common(larger, low.drop("often"), low, ["a"], now[0], ["b"])
                   .where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = materialize(smaller.unionAll(low.select("a", F.col("low").alias("b"))).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
