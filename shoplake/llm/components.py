"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import cut


def _pull_to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Hang neighbours of each node ``u`` under the smallest node next to it.

    Moves the larger neighbours, or with ``only_smaller`` the smaller ones, and
    keeps the graph connected. The minimum is pre-aggregated in each task, so a
    node with very many neighbours does not gather them in one place.
    """
    if only_smaller:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.union(least.select("u", F.col("m").alias("v")))
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has two long columns, in any direction and with any repeats.
    Returns id, component. Alternates the two pulls above until every node hangs
    right under the smallest one of its component, which takes a number of
    rounds logarithmic in the length of the longest path. No edges, no rows.
    """
    a, b = edges.columns
    now = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    now, before = cut(now), None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = cut(_pull_to_smallest(_pull_to_smallest(now, False), True).distinct())
    roots = now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
