"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node, the lowest node among itself and those it has a row for."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: each node of the stored ``links`` (a, b: long) and the lowest node it can reach.

    Alternates two steps until nothing changes: every node hands its higher
    neighbours to the lowest one, then its lower neighbours.  The links stay a
    table throughout, never more than at the start, and each round is stored,
    so rounds neither repeat earlier work nor lose it with an executor.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.filter("b > a").join(_lowest(both), "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
