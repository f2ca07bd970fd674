"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.settings import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node but the smallest ones.

    ``edges`` has two columns of one type, ``a`` and ``b``. Each round points every node and its
    larger neighbours at the smallest neighbour, first over all edges and then over those to
    smaller nodes, until only stars are left; the number of rounds grows with the logarithm of
    the longest path. Minima combine before the shuffle and the joins can be split, so a node
    with very many edges is no bottleneck. Rounds are cut by checkpoints.
    """
    shared_dir(edges.sparkSession)
    edges = _falling(edges).distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _falling(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _falling(moved.union(least.select("a", "least"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _falling(edges: DataFrame) -> DataFrame:
    """Edges from the larger node to the smaller one, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())
