"""Connected components of a graph of any size.

Alternates two star operations (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) until every node hangs on the smallest node of its component.  Each is
an aggregation of minima and a join, so a node with very many links is combined before
the shuffle and its rows may be split over tasks.  Every round is checkpointed in the
shared folder, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat and go either way; a link of a node with itself is ignored.
    """
    stars = _links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        stars = stars.checkpoint()
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = size
        stars = _small_star(_large_star(stars))


def _links(rows: DataFrame) -> DataFrame:
    return rows.where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked with the node's smallest neighbour (or the node)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = both.where("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node's smaller neighbours, and the node itself, are linked with the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _links(smaller.union(least))
