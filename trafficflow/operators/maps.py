"""Traffic on the map: speeds per square and hour, and platoon positions at regular times.

Links run straight between their nodes; a position on a link lies on that line in
proportion to the link's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import hour_of, is_moving


def _lines(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``link``, ``length``, its end nodes, and ``line``: where it begins and how far it goes in x and y."""
    a, b = (nodes.select(F.col("node").alias(f"{p}_node"), F.col("x").alias(f"{p}_x"), F.col("y").alias(f"{p}_y"))
            for p in ("start", "end"))
    line = F.struct(F.col("start_x").alias("x"), F.col("start_y").alias("y"),
                    (F.col("end_x") - F.col("start_x")).alias("dx"), (F.col("end_y") - F.col("start_y")).alias("dy"))
    return links.join(a, "start_node").join(b, "end_node").select("link", "length", "start_node", "end_node", line.alias("line"))


def _point(line: Column, share: Column) -> tuple[Column, Column]:
    return line["x"] + line["dx"] * share, line["y"] + line["dy"] * share


def _on_road(traj: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows with a finite time and a position on a road link, joined with ``lines``."""
    return traj.where((F.abs("t") < float("inf")) & (F.col("x") >= 0)).join(lines, "link").where(F.col("x") <= F.col("length"))


def link_speed_map_tiles(traj: DataFrame, links: DataFrame, nodes: DataFrame, side: float = 100.0) -> DataFrame:
    """Moving records and their mean speed per hour and square of the map, ``side`` wide.

    Coordinates are rounded to three decimals before they are dealt to squares.
    Repeated rows count.
    """
    rows = _on_road(traj.where(is_moving("v")).select("t", "link", "x", "v"), _lines(links, nodes).select("link", "length", "line"))
    tiles = [F.floor(F.round(p, 3) / F.lit(float(side))).cast("int").alias(name)
             for name, p in zip(("tile_x", "tile_y"), _point(F.col("line"), F.col("x") / F.col("length")))]
    return rows.groupBy(hour_of("t").alias("hour"), *tiles).agg(F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed"))


def platoon_map_positions(traj: DataFrame, links: DataFrame, nodes: DataFrame,
                          every: float = 2.0, gap: float = 5.0) -> DataFrame:
    """Where each platoon is at every multiple of ``every`` seconds.

    Between two records at most ``gap`` seconds apart, on one link or on two that meet, a
    platoon moves at constant speed along the road. Longer gaps give no positions. Of
    rows with the same name and time, the least link and then the greatest x counts.
    """
    lines = _lines(links, nodes)
    records = _on_road(traj.select("name", "t", "link", "x"), lines).groupBy("name", "t").agg(
        F.min(F.struct("link", (-F.col("x")).alias("back"))).alias("_r")).select("name", "t", "_r.link", (-F.col("_r.back")).alias("x"))
    here = records.join(lines, "link")
    following = F.lead(F.struct("t", "link", "x", "start_node", "length", "line")).over(Window.partitionBy("name").orderBy("t"))
    moves = here.withColumn("to", following)
    same = F.col("to.link") == F.col("link")
    linked = (F.col("to.t") - F.col("t") <= gap) & (same | (F.col("to.start_node") == F.col("end_node")))
    first = F.ceil(F.col("t") / every)
    last = F.when(linked, F.ceil(F.col("to.t") / every) - 1).otherwise(F.floor(F.col("t") / every))
    frames = moves.where(first <= last).withColumn("frame", F.explode(F.sequence(first, last))).withColumn(
        "frame_t", F.col("frame") * F.lit(float(every)))
    rest = F.col("length") - F.col("x")
    way = F.when(same, F.col("to.x") - F.col("x")).otherwise(rest + F.col("to.x"))
    done = F.when(F.col("frame_t") == F.col("t"), F.lit(0.0)).otherwise(
        way * (F.col("frame_t") - F.col("t")) / (F.col("to.t") - F.col("t")))
    ahead = ~same & (done > rest)
    x_here, y_here = _point(F.col("line"), (F.col("x") + done) / F.col("length"))
    x_next, y_next = _point(F.col("to.line"), (done - rest) / F.col("to.length"))
    return frames.select("frame_t", "name", F.when(ahead, x_next).otherwise(x_here).alias("map_x"),
                         F.when(ahead, y_next).otherwise(y_here).alias("map_y"))


# Reference SQL over views ``trajectories``, ``road_links`` and ``road_nodes``, used by the tests.
LINK_SPEED_MAP_TILES_SQL = """
WITH p AS (
  SELECT t, v, a.x + (b.x - a.x) * (r.x / length) AS px, a.y + (b.y - a.y) * (r.x / length) AS py
  FROM trajectories r JOIN road_links l ON l.link = r.link
  JOIN road_nodes a ON a.node = start_node JOIN road_nodes b ON b.node = end_node
  WHERE v > 0 AND NOT isnan(v) AND isfinite(t) AND r.x BETWEEN 0 AND length)
SELECT CAST(FLOOR(t / 3600) AS INT) AS hour, CAST(FLOOR(ROUND(px, 3) / 100) AS INT) AS tile_x,
       CAST(FLOOR(ROUND(py, 3) / 100) AS INT) AS tile_y, COUNT(*) AS vcount, AVG(v) AS vspeed
FROM p GROUP BY ALL
"""
