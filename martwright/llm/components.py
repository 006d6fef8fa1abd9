"""Connected components of a graph that no single task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to the larger neighbours, then to the smaller ones.  Both keep
    the components, and the links turn into stars around the smallest nodes in
    about as many rounds as the logarithm of the longest path.  Returns
    ``node`` and ``component``; an empty table gives an empty result.
    """
    near = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.unionByName(near.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        near = saved(smaller.where("a <> b").distinct())
        now = tuple(near.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return near.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(near.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
