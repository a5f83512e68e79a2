"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficflow.llm.common import discard, staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach: ``node, component``.

    Every round, a node takes the smallest component among its own, its
    neighbours' and that of the node its component is named after. The last of
    these doubles the reach, so long chains need few rounds. A node with very many
    links costs no more than its share: minima are formed before rows are moved.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.where("a <> b").distinct(), "links")
    now = staged(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        named = now.select(F.col("node").alias("b"), "component")
        seen = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        further = now.select(F.col("node").alias("component"), F.col("component").alias("far"))
        after = staged(
            now.join(seen, "node").join(further, "component", "left")
            .select("node", F.least("component", "near", "far").alias("component"),
                    (F.least("component", "near", "far") < F.col("component")).alias("moved")),
            "components",
        )
        discard(now)
        now = after
        if now.where("moved").isEmpty():
            discard(both)
            return now.drop("moved")
