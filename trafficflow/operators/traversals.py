"""Link traversals, routes and stop episodes from each platoon's time series.

A platoon's rows are put in time order and cut into runs of consecutive
rows on one road link (gaps and islands). The log is shuffled once, by
platoon name, and sorted once: copies of a row lie side by side in that
order, so they are dropped and the runs are numbered on the way, and every
later step is keyed by name as well. A platoon's rows are bounded by the
length of its trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import hour_of
from trafficflow.operators.network import tag_road
from trafficflow.session import spread

# A platoon's rows are ordered by time, then link, then position; the other
# fields only break ties between rows that differ in nothing else, so the
# order, and every run cut from it, is deterministic.
_ORDER = ("t", "link", "x", "s", "v", "dn", "orig", "dest")


def platoon_series(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Each platoon's distinct rows in order, tagged with run boundaries.

    Adds ``on_road``, ``_rn`` (position in the platoon's order), ``_next_t``
    (time of the next row), ``_trav`` (traversal run number, on road rows)
    and ``_stop`` (stop-episode run number, on stopped road rows).
    """
    w = Window.partitionBy("name").orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER])
    # Copies of a row share its rank; only the first of them has an equal row number.
    distinct = tag_road(spread(traj, "name"), links).select(
        "*", F.dense_rank().over(w).alias("_rn"), (F.row_number().over(w) == F.rank().over(w)).alias("_first")
    ).where("_first").drop("_first")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_link = F.lag("link").over(w)
    prev_stopped = F.lag(F.col("on_road") & (F.col("v") == 0)).over(w)
    stopped = F.col("on_road") & F.coalesce(F.col("v") == 0, F.lit(False))
    starts_trav = F.col("on_road") & ~F.col("_prev_link").eqNullSafe(F.col("link"))
    starts_stop = stopped & ~(
        F.col("_prev_link").eqNullSafe(F.col("link")) & F.coalesce(F.col("_prev_stopped"), F.lit(False))
    )
    series = distinct.select(
        "*",
        F.lead("t").over(w).alias("_next_t"),
        prev_link.alias("_prev_link"),
        prev_stopped.alias("_prev_stopped"),
    )
    return series.select(
        "*",
        stopped.alias("_stopped"),
        F.sum(starts_trav.cast("int")).over(run).alias("_trav"),
        F.sum(starts_stop.cast("int")).over(run).alias("_stop"),
    )


def traversals_from(series: DataFrame, extra=(), per_platoon=()) -> DataFrame:
    """One row per traversal, with the aggregates ``extra`` and the columns ``per_platoon``.

    What is the same in all rows of a run is a key of the grouping: text among the
    aggregates would have all rows sorted once more.
    """
    runs = series.where(F.col("on_road")).groupBy("name", "_trav", "link", *per_platoon).agg(
        F.min("t").alias("enter_t"),
        F.max("t").alias("last_t"),
        F.max_by("_next_t", "_rn").alias("exit_t"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("v") == 0).alias("stopped"),
        *extra,
    )
    return runs.withColumn("travel_time", F.col("exit_t") - F.col("enter_t"))


def link_traversals(traj: DataFrame, links: DataFrame) -> DataFrame:
    """One row per traversal: entry, last and exit time, records, stopped records, travel time."""
    return traversals_from(platoon_series(traj, links)).select(
        "name", "link", "enter_t", "last_t", "exit_t", "records", "stopped", "travel_time"
    )


def link_travel_times(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Traversal time statistics per hour of entry and road link, against free-flow time."""
    trav = link_traversals(traj, links).where(F.col("travel_time").isNotNull())
    stats = trav.groupBy(hour_of("enter_t").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias("traversals"),
        F.avg("travel_time").alias("mean_time"),
        F.min("travel_time").alias("min_time"),
        F.max("travel_time").alias("max_time"),
    )
    net = links.select("link", (F.col("length") / F.col("free_flow_speed")).alias("free_flow_time"))
    return stats.join(net, "link").select(
        "hour", "link", "traversals", "mean_time", "min_time", "max_time", "free_flow_time",
        (F.col("mean_time") / F.col("free_flow_time")).alias("delay_ratio"),
    )


def vehicle_routes(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Each platoon's route: the links of its traversals in order of entry.

    The platoon-wide orig and dest come from a window over the same name
    partitioning, so the route aggregate needs no join. Position, speed and size do
    not change which links follow one another, so they are left out of the shuffle.
    """
    unused = {c: F.lit(None).cast(traj.schema[c].dataType) for c in ("dn", "x", "s", "v")}
    series = platoon_series(traj.withColumns(unused), links)
    whole = Window.partitionBy("name")
    series = series.select(
        "*", F.min("orig").over(whole).alias("_orig"), F.min("dest").over(whole).alias("_dest")
    )
    routes = traversals_from(series, per_platoon=("_orig", "_dest")).groupBy("name").agg(
        F.first("_orig").alias("orig"),
        F.first("_dest").alias("dest"),
        F.array_sort(F.collect_list(F.struct("enter_t", "link"))).alias("_legs"),
    )
    route = F.transform(F.col("_legs"), lambda leg: leg["link"])
    return routes.select(
        "name", "orig", "dest", route.alias("route"), F.size(route).cast("int").alias("n_links")
    )


def top_routes(traj: DataFrame, links: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes taken by the most platoons; ties by the route text ascending."""
    counts = vehicle_routes(traj, links).groupBy("route").agg(
        F.count(F.lit(1)).alias("platoons")
    ).withColumn("_text", F.array_join("route", ">"))
    order = [F.col("platoons").desc(), F.col("_text").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "route", F.size("route").cast("int").alias("n_links"), "platoons",
    )


def od_route_shares(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Share of each distinct route among the platoons of an origin-destination pair."""
    counts = vehicle_routes(traj, links).groupBy("orig", "dest", "route").agg(
        F.count(F.lit(1)).alias("platoons")
    )
    pair = Window.partitionBy("orig", "dest")
    return counts.select(
        "orig", "dest", "route", "platoons",
        (F.col("platoons") / F.sum("platoons").over(pair)).alias("share"),
    )


def stop_episodes(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Every run of consecutive stopped rows (v exactly 0) of a platoon on one road link."""
    series = platoon_series(traj, links).where(F.col("_stopped"))
    return series.groupBy("name", "_stop", "link").agg(
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("records"),
    ).select("name", "link", "start_t", "end_t", "records")


def link_vehicle_distance(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Vehicles and vehicle distance per hour of entry and road link, from traversals."""
    series = platoon_series(traj, links)
    series = series.select("*", F.max("dn").over(Window.partitionBy("name")).alias("_size"))
    trav = traversals_from(series, per_platoon=("_size",)).where(F.col("_size").isNotNull())
    per = trav.groupBy(hour_of("enter_t").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias("traversals"),
        F.sum("_size").cast("long").alias("vehicles"),
    )
    return per.join(links.select("link", "length"), "link").select(
        "hour", "link", "traversals", "vehicles",
        (F.col("vehicles") * F.col("length")).alias("vehicle_distance"),
    )


# Reference SQL over views ``trajectories`` and ``road_links``, used by the tests.
LINK_TRAVERSALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trajectories),
o AS (
  SELECT d.*, l.link IS NOT NULL AS on_road,
         ROW_NUMBER() OVER w AS rn, LEAD(t) OVER w AS next_t, LAG(d.link) OVER w AS prev_link
  FROM d LEFT JOIN road_links l ON l.link = d.link
  WINDOW w AS (PARTITION BY name ORDER BY t NULLS FIRST, d.link NULLS FIRST, x NULLS FIRST,
                                s NULLS FIRST, v NULLS FIRST, dn NULLS FIRST, orig NULLS FIRST, dest NULLS FIRST)),
s AS (
  SELECT *, SUM(CASE WHEN on_road AND prev_link IS DISTINCT FROM link THEN 1 ELSE 0 END)
              OVER (PARTITION BY name ORDER BY rn) AS run
  FROM o)
SELECT name, ANY_VALUE(link) AS link, MIN(t) AS enter_t, MAX(t) AS last_t, ARG_MAX_NULL(next_t, rn) AS exit_t,
       COUNT(*) AS records, COUNT(*) FILTER (WHERE v = 0) AS stopped,
       ARG_MAX_NULL(next_t, rn) - MIN(t) AS travel_time
FROM s WHERE on_road GROUP BY name, run
"""

LINK_TRAVEL_TIMES_SQL = f"""
SELECT CAST(FLOOR(enter_t / 3600.0) AS INT) AS hour, tr.link, COUNT(*) AS traversals,
       AVG(travel_time) AS mean_time, MIN(travel_time) AS min_time, MAX(travel_time) AS max_time,
       ANY_VALUE(l.length / l.free_flow_speed) AS free_flow_time,
       AVG(travel_time) / ANY_VALUE(l.length / l.free_flow_speed) AS delay_ratio
FROM ({LINK_TRAVERSALS_SQL}) tr JOIN road_links l ON l.link = tr.link
WHERE travel_time IS NOT NULL GROUP BY 1, 2
"""

VEHICLE_ROUTES_SQL = f"""
SELECT tr.name, ANY_VALUE(p.orig) AS orig, ANY_VALUE(p.dest) AS dest,
       LIST(tr.link ORDER BY tr.enter_t, tr.link) AS route, CAST(COUNT(*) AS INT) AS n_links
FROM ({LINK_TRAVERSALS_SQL}) tr
JOIN (SELECT name, MIN(orig) AS orig, MIN(dest) AS dest FROM trajectories GROUP BY name) p ON p.name = tr.name
GROUP BY tr.name
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY platoons DESC, array_to_string(route, '>')) AS INT) AS rank,
       route, CAST(len(route) AS INT) AS n_links, platoons
FROM (SELECT route, COUNT(*) AS platoons FROM ({VEHICLE_ROUTES_SQL}) v GROUP BY route) g
ORDER BY platoons DESC, array_to_string(route, '>') LIMIT 10
"""

OD_ROUTE_SHARES_SQL = f"""
SELECT orig, dest, route, platoons, platoons / SUM(platoons) OVER (PARTITION BY orig, dest) AS share
FROM (SELECT orig, dest, route, COUNT(*) AS platoons FROM ({VEHICLE_ROUTES_SQL}) v GROUP BY 1, 2, 3) g
"""

STOP_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT * FROM trajectories),
o AS (
  SELECT d.*, (l.link IS NOT NULL AND COALESCE(v = 0, false)) AS stopped,
         ROW_NUMBER() OVER w AS rn, LAG(d.link) OVER w AS prev_link,
         LAG(l.link IS NOT NULL AND COALESCE(v = 0, false)) OVER w AS prev_stopped
  FROM d LEFT JOIN road_links l ON l.link = d.link
  WINDOW w AS (PARTITION BY name ORDER BY t NULLS FIRST, d.link NULLS FIRST, x NULLS FIRST,
                                s NULLS FIRST, v NULLS FIRST, dn NULLS FIRST, orig NULLS FIRST, dest NULLS FIRST)),
s AS (
  SELECT *, SUM(CASE WHEN stopped AND NOT (prev_link IS NOT DISTINCT FROM link AND COALESCE(prev_stopped, false))
                     THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY rn) AS ep
  FROM o)
SELECT name, ANY_VALUE(link) AS link, MIN(t) AS start_t, MAX(t) AS end_t, COUNT(*) AS records
FROM s WHERE stopped GROUP BY name, ep
"""

LINK_VEHICLE_DISTANCE_SQL = f"""
SELECT CAST(FLOOR(enter_t / 3600.0) AS INT) AS hour, tr.link, COUNT(*) AS traversals,
       CAST(SUM(p.size) AS BIGINT) AS vehicles, SUM(p.size * l.length) AS vehicle_distance
FROM ({LINK_TRAVERSALS_SQL}) tr
JOIN (SELECT name, MAX(dn) AS size FROM trajectories GROUP BY name) p ON p.name = tr.name
JOIN road_links l ON l.link = tr.link
WHERE p.size IS NOT NULL GROUP BY 1, 2
"""
