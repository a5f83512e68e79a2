"""How platoons use the road network: turns, link users, occupancy, speed profiles, runs compared.

Everything known per platoon is gathered in one aggregate by name, whose groups are
bounded by the length of a trip; what follows works on one row per platoon and link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import hour_of, is_moving, is_number, slot_of
from trafficflow.operators.network import tag_road
from trafficflow.operators.traversals import traversals_from, platoon_series
from trafficflow.schema import RECORD_FIELDS


def _finite(name: str) -> Column:
    return is_number(name) & (F.abs(name) < float("inf"))


def turning_movements(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Platoons and vehicles turning from one road link into the next, per hour and node.

    A movement is a pair of traversals of one platoon without a row between them, where
    the second link starts at the node at which the first ends.
    """
    series = platoon_series(traj, links).withColumn("_size", F.max("dn").over(Window.partitionBy("name")))
    runs = traversals_from(series, extra=(
        F.min("_rn").alias("_first"), F.max("_rn").alias("_last")), per_platoon=("_size",))
    order = Window.partitionBy("name").orderBy("_first")
    pairs = runs.select(
        hour_of("enter_t").alias("hour"), F.lag("link").over(order).alias("from_link"),
        F.col("link").alias("to_link"), "_size", (F.lag("_last").over(order) + 1 == F.col("_first")).alias("_next"),
    ).where("_next")
    counts = pairs.groupBy("hour", "from_link", "to_link").agg(
        F.count(F.lit(1)).alias("movements"), F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("vehicles"))
    ends = links.select(F.col("link").alias("from_link"), F.col("end_node").alias("node"))
    starts = links.select(F.col("link").alias("to_link"), F.col("start_node").alias("node"))
    share = F.col("movements") / F.sum("movements").over(Window.partitionBy("hour", "from_link"))
    return counts.join(ends, "from_link").join(starts, ["to_link", "node"]).select(
        "hour", "node", "from_link", "to_link", "movements", "vehicles", share.alias("share"))


def select_link_analysis(traj: DataFrame, links: DataFrame) -> DataFrame:
    """For every road link, the origin-destination pairs of the platoons that use it."""
    platoons = tag_road(traj, links).groupBy("name").agg(
        F.min("orig").alias("orig"), F.min("dest").alias("dest"), F.max("dn").alias("_size"),
        F.collect_set(F.when(F.col("on_road"), F.col("link"))).alias("_links"))
    users = platoons.select("orig", "dest", "_size", F.explode("_links").alias("link"))
    pairs = users.groupBy("link", "orig", "dest").agg(
        F.count(F.lit(1)).alias("platoons"), F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("vehicles"))
    return pairs.withColumn("share", F.col("platoons") / F.sum("platoons").over(Window.partitionBy("link")))


def link_occupancy_heatmap(traj: DataFrame, links: DataFrame, width: int = 60) -> DataFrame:
    """Platoons and vehicles present per time window and road link, with zeros where nobody is.

    Windows run from the first to the last with a record on a road link.
    """
    place = F.struct(F.floor(F.col("t") / width).alias("slot"), "link")
    platoons = tag_road(traj, links).groupBy("name").agg(
        F.coalesce(F.max("dn"), F.lit(0)).alias("_size"),
        F.collect_set(F.when(F.col("on_road") & _finite("t"), place)).alias("_places"))
    present = platoons.select("_size", F.explode("_places").alias("_p")).groupBy("_p.slot", "_p.link").agg(
        F.count(F.lit(1)).alias("platoons"), F.sum("_size").alias("vehicles"))
    # One row of bounds, spread over the links: the matrix itself is the result asked for.
    span = present.agg(F.min("slot").alias("_from"), F.max("slot").alias("_to")).where("_from IS NOT NULL")
    cells = links.select("link").join(span).select("link", F.explode(F.sequence("_from", "_to")).alias("slot"))
    return cells.join(present, ["slot", "link"], "left").select(
        (F.col("slot") * F.lit(float(width))).alias("window_start"), "link",
        F.coalesce("platoons", F.lit(0)).cast("long").alias("platoons"),
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"))


def platoon_speed_profile(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Speed and acceleration of every platoon over the distance travelled along its route."""
    order = Window.partitionBy("name").orderBy("t", "link")
    # Copies of a record stand side by side in the order that the series already has.
    copies = order.rangeBetween(Window.currentRow, Window.currentRow)
    records = platoon_series(traj, links).where(F.col("on_road") & _finite("t")).select(
        "name", "t", "link", *[F.max(F.when(~F.isnan(c), F.col(c))).over(copies).alias(c) for c in ("x", "v")],
        F.min("_trav").over(copies).alias("_trav"), (F.row_number().over(order) == F.rank().over(order)).alias("_first"),
    ).where("_first")
    steps = records.join(links.select("link", "length"), "link").select(
        "name", "t", "link", "x", "v",
        F.when(F.lag("_trav").over(order) != F.col("_trav"), F.lag("length").over(order)).alias("_passed"),
        (F.col("t") - F.lag("t").over(order)).alias("_dt"), (F.col("v") - F.lag("v").over(order)).alias("_dv"))
    before = F.coalesce(F.sum("_passed").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    return steps.select(
        "name", "t", "link", (before + F.col("x")).alias("distance"), "v",
        F.when(F.col("_dt") > 0, F.col("_dv") / F.col("_dt")).alias("acceleration"))


def compare_runs(live: DataFrame, recorded: DataFrame, links: DataFrame, width: float = 300.0) -> DataFrame:
    """Distinct platoons and mean moving speed per window and road link, of two runs side by side.

    Records equal in all fields count once within a run.
    """
    def counted(run: DataFrame, is_live: bool) -> DataFrame:
        rows = run.select(*RECORD_FIELDS).where(_finite("t") & is_moving("v"))
        return rows.join(links.select("link"), "link", "left_semi").withColumn("_live", F.lit(is_live))

    rows = counted(live, True).unionByName(counted(recorded, False)).dropDuplicates()
    names = rows.groupBy(slot_of("t", width).alias("window_start"), "link", "_live", "name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("v").alias("_v"))

    def side(flag: Column, prefix: str) -> list[Column]:
        speed = F.try_divide(F.sum(F.when(flag, F.col("_v"))), F.sum(F.when(flag, F.col("_n"))))
        return [F.count(F.when(flag, F.col("name"))).alias(f"{prefix}_platoons"), speed.alias(f"{prefix}_speed")]

    both = names.groupBy("window_start", "link").agg(
        *side(F.col("_live"), "live"), *side(~F.col("_live"), "recorded"))
    return both.withColumn("speed_ratio", F.col("live_speed") / F.col("recorded_speed"))


# Reference SQL over views ``trajectories`` and ``road_links``, used by the tests.
_PLATOONS = """SELECT name, MIN(orig) AS orig, MIN(dest) AS dest, COALESCE(MAX(dn), 0) AS size
               FROM trajectories GROUP BY name"""

SELECT_LINK_ANALYSIS_SQL = f"""
WITH p AS ({_PLATOONS}),
u AS (SELECT DISTINCT name, link FROM trajectories WHERE link IN (SELECT link FROM road_links))
SELECT link, orig, dest, COUNT(*) AS platoons, CAST(SUM(size) AS BIGINT) AS vehicles,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY link) AS share
FROM u JOIN p ON u.name IS NOT DISTINCT FROM p.name GROUP BY link, orig, dest
"""

LINK_OCCUPANCY_HEATMAP_SQL = f"""
WITH p AS ({_PLATOONS}),
u AS (SELECT DISTINCT name, link, CAST(FLOOR(t / 60) AS BIGINT) AS slot FROM trajectories
      WHERE isfinite(t) AND link IN (SELECT link FROM road_links)),
c AS (SELECT slot, link, COUNT(*) AS n, SUM(size) AS s FROM u JOIN p ON u.name IS NOT DISTINCT FROM p.name
      GROUP BY slot, link),
m AS (SELECT UNNEST(range((SELECT MIN(slot) FROM u), (SELECT MAX(slot) + 1 FROM u))) AS slot)
SELECT m.slot * 60.0::DOUBLE AS window_start, r.link, COALESCE(n, 0) AS platoons, CAST(COALESCE(s, 0) AS BIGINT) AS vehicles
FROM m CROSS JOIN road_links r LEFT JOIN c ON c.slot = m.slot AND c.link = r.link
"""
