"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b`` (64-bit numbers); the root is the smallest node reachable.

    Two steps alternate until nothing changes: each node passes its larger
    neighbours to the smallest node around it, then its smaller ones. Each round
    reads and writes at most as many edges as the one before, and is saved, so a
    lost executor costs one round. Loops and repeated edges do no harm; no edges
    give no rows.
    """
    stars = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while state != (now := _state(stars)):
        state = now
        if not now[0]:
            break
        stars = saved(_small_star(_large_star(stars)), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(b as decimal(38, 0)))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges run from the larger to the smaller node here, so a node's own edges are its smaller neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select("b", "least")
    return moved.union(least.select("a", "least")).toDF("a", "b").distinct()
