"""Trip-level summaries: one record per platoon and what follows from it.

A platoon is a distinct name. Its rows are aggregated once per name with a
partial aggregate before the shuffle; origin-destination and status
summaries then work on one row per platoon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import hour_of, slot_of
from trafficflow.operators.network import tag_road
from trafficflow.schema import STATUS_ABORTED, STATUS_END, STATUS_WAITING


def platoon_trips(traj: DataFrame, links: DataFrame) -> DataFrame:
    """One trip record per platoon.

    orig and dest are the least non-null values of its rows, dn the largest
    non-null size, depart the first time on a road link, finish the first
    ``trip_end`` time. status is ended, aborted or open. The log is reduced to one row
    per platoon and link first: aggregates of text need sorted rows, and so only those
    few are sorted.
    """
    visits = traj.groupBy("name", "orig", "dest", "link").agg(
        F.max("dn").alias("dn"), F.count(F.lit(1)).alias("records"), F.min("t").alias("t"))
    agg = tag_road(visits, links).groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min("dest").alias("dest"),
        F.max("dn").alias("dn"),
        F.sum("records").alias("records"),
        F.min(F.when(F.col("on_road"), F.col("t"))).alias("depart"),
        F.min(F.when(F.col("link") == STATUS_END, F.col("t"))).alias("finish"),
        F.max(F.col("link") == STATUS_ABORTED).alias("_aborted"),
        F.countDistinct(F.when(F.col("on_road"), F.col("link"))).alias("links_visited"),
    )
    status = (
        F.when(F.col("finish").isNotNull(), F.lit("ended"))
        .when(F.col("_aborted"), F.lit("aborted"))
        .otherwise(F.lit("open"))
    )
    return agg.select(
        "name", "orig", "dest", "dn", "records", "depart", "finish",
        status.alias("status"),
        (F.col("finish") - F.col("depart")).alias("travel_time"),
        "links_visited",
    )


def _completed(trips: DataFrame) -> DataFrame:
    return trips.where((F.col("status") == "ended") & F.col("travel_time").isNotNull())


def od_matrix(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Platoons and vehicles departing per origin, destination and hour of departure."""
    trips = platoon_trips(traj, links).where(F.col("depart").isNotNull())
    return trips.groupBy("orig", "dest", hour_of("depart").alias("hour")).agg(
        F.count(F.lit(1)).alias("platoons"),
        F.coalesce(F.sum("dn"), F.lit(0)).cast("long").alias("vehicles"),
    )


def od_travel_times(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Travel-time statistics of completed trips per origin-destination pair."""
    return _completed(platoon_trips(traj, links)).groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("dn"), F.lit(0)).cast("long").alias("vehicles"),
        F.avg("travel_time").alias("mean_time"),
        F.min("travel_time").alias("min_time"),
        F.max("travel_time").alias("max_time"),
    )


def od_travel_time_quantiles_approx(traj: DataFrame, links: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile travel time per origin-destination pair."""
    return (
        _completed(platoon_trips(traj, links))
        .groupBy("orig", "dest")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("travel_time", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("orig", "dest", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def trip_status_counts(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Platoons and vehicles per trip status: ended, aborted or open."""
    return platoon_trips(traj, links).groupBy("status").agg(
        F.count(F.lit(1)).alias("platoons"),
        F.coalesce(F.sum("dn"), F.lit(0)).cast("long").alias("vehicles"),
    )


def longest_trips(traj: DataFrame, links: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` completed trips with the longest travel time, ties by name."""
    order = [F.col("travel_time").desc(), F.col("name").asc()]
    top = _completed(platoon_trips(traj, links)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name", "orig", "dest", "dn", "travel_time",
    )


def origin_wait_times(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Wait at the origin before entering the network, per origin and hour of first wait."""
    tagged = tag_road(traj, links)
    per = tagged.groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min(F.when(F.col("link") == STATUS_WAITING, F.col("t"))).alias("first_wait"),
        F.min(F.when(F.col("on_road"), F.col("t"))).alias("depart"),
    ).where(F.col("first_wait").isNotNull() & F.col("depart").isNotNull())
    wait = F.col("depart") - F.col("first_wait")
    return per.groupBy("orig", hour_of("first_wait").alias("hour")).agg(
        F.count(F.lit(1)).alias("platoons"),
        F.avg(wait).alias("mean_wait"),
        F.max(wait).alias("max_wait"),
    )


def trip_summary(traj: DataFrame) -> DataFrame:
    """Whole-run summary: platoons, vehicles, total and mean travel time, mean speed.

    A platoon's size is its largest dn and its duration the span of its
    times. The mean speed is over rows with v zero or more and not NaN.
    """
    ok_v = (F.col("v") >= 0) & ~F.isnan("v")
    per = traj.groupBy("name").agg(
        F.max("dn").alias("dn"),
        (F.max("t") - F.min("t")).alias("dur"),
        F.sum(F.when(ok_v, F.col("v"))).alias("sv"),
        F.count(F.when(ok_v, F.col("v"))).alias("nv"),
    )
    out = per.agg(
        F.count(F.lit(1)).alias("platoons"),
        F.sum("dn").cast("long").alias("vehicles"),
        F.sum(F.col("dn") * F.col("dur")).alias("total_time"),
        F.sum("sv").alias("_sv"),
        F.sum("nv").alias("_nv"),
    )
    return out.select(
        "platoons", "vehicles", "total_time",
        (F.col("total_time") / F.col("vehicles")).alias("avg_time"),
        (F.col("_sv") / F.col("_nv")).alias("avg_speed"),
    )


def demand_vs_departures(demands: DataFrame, traj: DataFrame, slot: float = 60.0) -> DataFrame:
    """Scheduled demand against observed departures per origin, destination and slot.

    Demand rows are deduplicated; each demands rate times slot length
    vehicles in the slot of its start. A platoon departs in the slot of its
    first time. The two sides meet in a full outer join on the key.
    """
    dem = (
        demands.dropDuplicates()
        .where(F.col("demand").isNotNull())
        .groupBy("start", "dest", slot_of(F.col("times.start"), slot).alias("slot_start"))
        .agg(F.sum(F.col("demand") * (F.col("times.end") - F.col("times.start"))).alias("demanded"))
    )
    plat = (
        traj.groupBy("name")
        .agg(F.min("orig").alias("start"), F.min("dest").alias("dest"),
             F.max("dn").alias("dn"), F.min("t").alias("t0"))
        .groupBy("start", "dest", slot_of("t0", slot).alias("slot_start"))
        .agg(F.count(F.lit(1)).alias("platoons"), F.sum("dn").cast("long").alias("vehicles"))
    )
    keys = ["start", "dest", "slot_start"]
    cond = [dem[k].eqNullSafe(plat[k]) for k in keys]
    joined = dem.join(plat, cond, "full_outer")
    return joined.select(
        *[F.coalesce(dem[k], plat[k]).alias(k) for k in keys],
        dem["demanded"],
        F.coalesce(plat["platoons"], F.lit(0)).cast("long").alias("platoons"),
        F.coalesce(plat["vehicles"], F.lit(0)).cast("long").alias("vehicles"),
    )


# Reference SQL over views ``trajectories``, ``road_links`` and ``demands``,
# used by the tests.
PLATOON_TRIPS_SQL = """
SELECT name, MIN(orig) AS orig, MIN(dest) AS dest, MAX(dn) AS dn, COUNT(*) AS records,
       MIN(t) FILTER (WHERE l.link IS NOT NULL) AS depart,
       MIN(t) FILTER (WHERE r.link = 'trip_end') AS finish,
       CASE WHEN COUNT(*) FILTER (WHERE r.link = 'trip_end') > 0 THEN 'ended'
            WHEN COUNT(*) FILTER (WHERE r.link = 'trip_aborted') > 0 THEN 'aborted'
            ELSE 'open' END AS status,
       MIN(t) FILTER (WHERE r.link = 'trip_end') - MIN(t) FILTER (WHERE l.link IS NOT NULL) AS travel_time,
       COUNT(DISTINCT l.link) AS links_visited
FROM trajectories r LEFT JOIN road_links l ON l.link = r.link
GROUP BY name
"""

OD_MATRIX_SQL = f"""
SELECT orig, dest, CAST(FLOOR(depart / 3600.0) AS INT) AS hour, COUNT(*) AS platoons,
       CAST(COALESCE(SUM(dn), 0) AS BIGINT) AS vehicles
FROM ({PLATOON_TRIPS_SQL}) p WHERE depart IS NOT NULL GROUP BY 1, 2, 3
"""

OD_TRAVEL_TIMES_SQL = f"""
SELECT orig, dest, COUNT(*) AS trips, CAST(COALESCE(SUM(dn), 0) AS BIGINT) AS vehicles, AVG(travel_time) AS mean_time,
       MIN(travel_time) AS min_time, MAX(travel_time) AS max_time
FROM ({PLATOON_TRIPS_SQL}) p WHERE status = 'ended' AND travel_time IS NOT NULL GROUP BY 1, 2
"""

TRIP_STATUS_COUNTS_SQL = f"""
SELECT status, COUNT(*) AS platoons, CAST(COALESCE(SUM(dn), 0) AS BIGINT) AS vehicles
FROM ({PLATOON_TRIPS_SQL}) p GROUP BY status
"""

LONGEST_TRIPS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY travel_time DESC, name) AS INT) AS rank, name, orig, dest, dn, travel_time
FROM ({PLATOON_TRIPS_SQL}) p WHERE status = 'ended' AND travel_time IS NOT NULL
ORDER BY travel_time DESC, name LIMIT 10
"""

ORIGIN_WAIT_TIMES_SQL = """
WITH p AS (
  SELECT name, MIN(orig) AS orig,
         MIN(t) FILTER (WHERE r.link = 'waiting_at_origin') AS first_wait,
         MIN(t) FILTER (WHERE l.link IS NOT NULL) AS depart
  FROM trajectories r LEFT JOIN road_links l ON l.link = r.link GROUP BY name)
SELECT orig, CAST(FLOOR(first_wait / 3600.0) AS INT) AS hour, COUNT(*) AS platoons,
       AVG(depart - first_wait) AS mean_wait, MAX(depart - first_wait) AS max_wait
FROM p WHERE first_wait IS NOT NULL AND depart IS NOT NULL GROUP BY 1, 2
"""

TRIP_SUMMARY_SQL = """
SELECT COUNT(*) AS platoons, CAST(COALESCE(SUM(dn), 0) AS BIGINT) AS vehicles, SUM(dn * dur) AS total_time,
       SUM(dn * dur) / SUM(dn) AS avg_time, SUM(sv) / SUM(nv) AS avg_speed
FROM (SELECT MAX(dn) AS dn, MAX(t) - MIN(t) AS dur,
             SUM(v) FILTER (WHERE v >= 0 AND NOT isnan(v)) AS sv,
             COUNT(v) FILTER (WHERE v >= 0 AND NOT isnan(v)) AS nv
      FROM trajectories GROUP BY name) p
"""

DEMAND_VS_DEPARTURES_SQL = """
WITH d AS (
  SELECT start, dest, CAST(FLOOR(times.start / 60.0) * 60.0 AS DOUBLE) AS slot_start,
         SUM(demand * (times."end" - times.start)) AS demanded
  FROM (SELECT DISTINCT * FROM demands) u WHERE demand IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT orig AS start, dest, CAST(FLOOR(t0 / 60.0) * 60.0 AS DOUBLE) AS slot_start,
         COUNT(*) AS platoons, CAST(COALESCE(SUM(dn), 0) AS BIGINT) AS vehicles
  FROM (SELECT name, MIN(orig) AS orig, MIN(dest) AS dest, MAX(dn) AS dn, MIN(t) AS t0
        FROM trajectories GROUP BY name) q GROUP BY 1, 2, 3)
SELECT COALESCE(d.start, p.start) AS start, COALESCE(d.dest, p.dest) AS dest,
       COALESCE(d.slot_start, p.slot_start) AS slot_start, d.demanded,
       CAST(COALESCE(p.platoons, 0) AS BIGINT) AS platoons, CAST(COALESCE(p.vehicles, 0) AS BIGINT) AS vehicles
FROM d FULL OUTER JOIN p
  ON d.start IS NOT DISTINCT FROM p.start AND d.dest IS NOT DISTINCT FROM p.dest
 AND d.slot_start IS NOT DISTINCT FROM p.slot_start
"""
