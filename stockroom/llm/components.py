"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored


def _least(pairs: DataFrame) -> DataFrame:
    """The least of each ``a`` of ``pairs`` and all its ``b`` as ``least``."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node that has a link.

    ``links`` has integer columns ``a`` and ``b``. Every round joins all nodes to the least
    one nearby, which takes a number of rounds that grows with the logarithm of the longest
    chain; each round's links are kept in the shared folder.
    """
    seen = None
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        # A group's centre may hold most links. With the other side stored, Spark can split the join there.
        large = both.join(stored(_least(both), "least-nodes"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(links.groupBy("a").agg(F.min("b").alias("b"))).where("a != b").distinct()
        near = large.join(_least(large), "a")
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", "least")).where("a != b").distinct()
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        seen = state
