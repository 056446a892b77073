"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of every node to the smallest node
    among them and itself.  Only the smallest one is gathered per node, so a node with very
    many neighbours needs no memory for them."""
    both = links if not larger else links.union(links.select("b", "a").toDF("a", "b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
    joined = both.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return joined.where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b")).union(
        smallest.select("a", F.col("_least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link to another one.

    ``links`` has two columns of comparable identifiers; ``component`` is the smallest one
    reachable.  Links are redirected to ever smaller nodes until each component is a star
    around its smallest node, which takes a number of rounds that grows with the logarithm
    of the longest chain.  An empty table gives an empty result.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = settle(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        before = state
        larger = _to_smallest(links, larger=True).distinct()
        links = settle(_to_smallest(larger, larger=False).where("a != b").distinct())
