"""Connected components of links between rows, by star contraction.

Each round links all neighbours of a node to the least of them, first those
above the node and then those below. Chains shrink by half or better, until
each component is a star around its least member. No group is gathered: a
round is two counts of minima and two joins, whose hot keys Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least member) for each end of a link ``a``, ``b``; no row for others."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m")).select("_u", F.least("_u", "m").alias("m"))
        above = both.join(least, F.col("u") == F.col("_u")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))
        below = above.join(least, F.col("u") == F.col("_u"))
        edges = stored(below.select("u", F.col("m").alias("v")).unionByName(below.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
