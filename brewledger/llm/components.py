"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Alternating large-star and small-star contraction: the number of rounds grows with
    the logarithm of the longest chain, each round is two joins over the links, and no
    node's neighbours are ever gathered in one task. Each round is checkpointed.
    Links of a node to itself and repeated links have no effect; an empty table of links
    gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    mark = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    seen = links.agg(*mark).first()
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(*mark).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
