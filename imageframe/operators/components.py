"""Connected components of a graph given as pairs of long ids, by alternating star contraction.

Every round links each node's larger neighbours to its smallest one, then each node's smaller
neighbours likewise, until every edge joins a node to the smallest id of its component. Rounds grow
with the logarithm of the component's size. A round is written to the shared checkpoint folder, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import scratch_path


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written and read back, and a digest that tells whether a round changed them."""
    path = scratch_path(edges.sparkSession, "components")
    edges.write.parquet(path)
    edges = edges.sparkSession.read.parquet(path)
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the smallest v of each u as ``m``."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def component_roots(edges: DataFrame) -> DataFrame:
    """(a, b) with ``b`` the smallest id in the component of ``a``, for every node but the roots.

    ``edges`` holds pairs of ids named ``a`` and ``b`` in any order; loops and repeats do no harm.
    """
    edges, before = _kept(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("a"), F.least("m", "u").alias("b")).distinct()
        down = _to_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        small = down.select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a <> b").union(
            down.select("u", "m")).distinct()
        edges, after = _kept(small)
        if after == before:
            break
        before = after
    return edges
