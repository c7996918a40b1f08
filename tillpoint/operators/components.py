"""Connected components of links that may span any number of hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import freeze


def _to_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Add ``low``, the least of u and its partners v; partial sums keep hot nodes cheap."""
    lows = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lows, "u").withColumn("low", F.least("u", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node that can be reached. Links are turned
    into stars in alternating steps: larger neighbours move to a node's least
    neighbour, then a node and its smaller neighbours do. Each step keeps what
    is connected, and the number of steps grows with the logarithm of the
    longest chain, not with its length. Links from a node to itself are
    ignored, so a node without another partner has no row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = freeze(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        both = links.union(links.select("v", "u"))
        larger = _to_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _to_least_neighbour(larger)
        moved = near.select("u", F.col("low").alias("v")).union(near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = freeze(moved.distinct())
