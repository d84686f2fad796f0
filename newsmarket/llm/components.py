"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmarket.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's component, named by its smallest node.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops
    don't matter, and an edge with a null end is skipped.  Returns ``node`` and
    ``component`` for every node that has an edge to another one.

    Two steps alternate until nothing changes: hang each node's larger
    neighbours below its smallest neighbour, then each node and its smaller
    neighbours below the smallest of them.  Edges never become more, a
    component turns into a star after a few rounds, and the smallest neighbour
    is a partial aggregate, so that a node with very many edges does no harm.
    """
    current = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = None
    while (state := _state(current)) != before:
        before = state
        current = stage(_hang_smaller(_hang_larger(current)), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
