"""Connected components of a graph, by alternating stars.

Every round rewires each node to the least node near it: first its greater
neighbours (large star), then its lesser ones (small star). The graph ends as one
star per component, after a number of rounds that grows with the logarithm of the
longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficflow.session import run_dir, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for the nodes of ``edges`` (a, b).

    Nodes may be of any type with an order. Loops, repeated and reversed edges do no
    harm; a node with no edge to another is not returned.
    """
    def fingerprint(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    folder = run_dir(edges.sparkSession, "components")
    stars = stored(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), folder)
    before = None
    while (now := fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        ends = F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                                 F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        stars = stored(low.select(ends).select("e.*").where(F.col("u") != F.col("v")).distinct(), folder)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
