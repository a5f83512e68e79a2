"""Traffic jams: connected regions of standing traffic in time and on the network.

The log is reduced to one row per jammed link and minute. Consecutive minutes of a
link join into stretches, and only the stretches of neighbouring links that share a
minute become edges, so the graph is small next to the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import slot_of
from trafficflow.operators.components import connected_components
from trafficflow.schema import RECORD_FIELDS


def jammed_minutes(traj: DataFrame, links: DataFrame, share: float = 0.25, width: float = 60.0) -> DataFrame:
    """``link``, ``minute`` and ``stopped`` where at least ``share`` of a link's records stand still.

    Exact duplicate rows count once; rows without a finite time and speed, or with a
    negative speed, don't count.
    """
    finite = (F.abs("t") < float("inf")) & (F.col("v") >= 0) & (F.col("v") < float("inf"))
    counted = traj.where(finite).join(links.select("link"), "link").dropDuplicates(list(RECORD_FIELDS))
    per = counted.groupBy("link", slot_of("t", width).alias("minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("v") == 0).alias("stopped"))
    return per.where((F.col("stopped") > 0) & (F.col("stopped") >= F.lit(share) * F.col("_n"))).drop("_n")


def traffic_jams(traj: DataFrame, links: DataFrame, share: float = 0.25, width: float = 60.0) -> DataFrame:
    """One row per jam: its start, first link, end, links, link-minutes and records standing still.

    Jammed minutes touch if they follow each other on one link, or coincide on two
    links of which one leads into the other; a road's two directions don't touch.
    """
    by_time = Window.partitionBy("link").orderBy("minute")
    jammed = jammed_minutes(traj, links, share, width)
    stretch = F.col("minute") - F.lit(float(width)) * F.row_number().over(by_time)
    jammed = jammed.withColumn("_stretch", stretch).withColumn(
        "node", F.struct(F.min("minute").over(Window.partitionBy("link", "_stretch")).alias("minute"), "link"),
    ).drop("_stretch").checkpoint()
    a, b = (links.select(F.col("link").alias(x), F.col("start_node").alias(f"{x}_start"), F.col("end_node").alias(f"{x}_end"))
            for x in ("into", "onto"))
    turns = a.join(b, F.col("into_end") == F.col("onto_start")).where(
        F.col("into_start") != F.col("onto_end")).select("into", "onto")
    here = jammed.select("minute", F.col("link").alias("into"), F.col("node").alias("a"))
    there = jammed.select("minute", F.col("link").alias("onto"), F.col("node").alias("b"))
    found = connected_components(here.join(turns, "into").join(there, ["minute", "onto"]).select("a", "b").distinct())
    whole = jammed.join(found, "node", "left").withColumn("jam", F.coalesce("component", "node"))
    return whole.groupBy("jam").agg(
        F.min(F.struct("minute", "link")).alias("_first"),
        (F.max("minute") + F.lit(float(width))).alias("end_t"),
        F.countDistinct("link").alias("links"),
        F.count(F.lit(1)).alias("link_minutes"),
        F.sum("stopped").alias("stopped_records"),
    ).select(F.col("_first.minute").alias("start_t"), F.col("_first.link").alias("first_link"),
             "end_t", "links", "link_minutes", "stopped_records")
