"""Joining trajectory rows with the road network.

The road network is a fixed dimension table (hundreds of links). It is
joined with plain equi-joins; Spark broadcasts it when its measured size is
below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join when it is not, so no side is broadcast unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_road(traj: DataFrame, links: DataFrame) -> DataFrame:
    """``traj`` with ``on_road``: true when ``link`` is a road link (exact text)."""
    flags = links.select("link", F.lit(True).alias("on_road"))
    return traj.join(flags, "link", "left").withColumn(
        "on_road", F.coalesce(F.col("on_road"), F.lit(False))
    )
