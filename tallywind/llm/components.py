"""Connected components of a graph given as pairs of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Each larger neighbour of a node is linked to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    moved = down.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", "least")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(u, v)`` for every node but the smallest of its component, which is ``v``.

    ``edges`` has long columns ``u`` and ``v``. Large-star and small-star steps alternate until
    the links are stars. Minima are aggregated before each shuffle, so no node's neighbours are
    gathered; each step is written to the shared folder, which keeps plans short.
    """
    edges = stored(edges.select("u", "v").where("u != v").distinct(), "components")
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return edges
        seen = now
