"""Link statistics: record counts and speeds per road link and time.

The flagship statistic groups moving records by the exact pair (t, link):
``vcount`` counts platoon records (not vehicles) and ``vspeed`` is their
unweighted mean speed. Every aggregate here is a partial aggregate on the
map side followed by one shuffle on the group key, so a hot link such as a
congested arterial is combined before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import decode_values, hour_of, slot_of
from trafficflow.operators.moving import moving


def _stats(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vcount"),
        F.avg("v").alias("vspeed"),
    )


def link_stats(records: DataFrame) -> DataFrame:
    """Count and mean speed per exact (t, link) of the given records.

    No filter is applied here, so the same function serves the moving rows
    of a trajectory table and the decoded records of a message stream.
    Null t and null link are group values of their own.
    """
    return _stats(records, [F.col("t").alias("time"), F.col("link")])


def moving_link_stats(traj: DataFrame) -> DataFrame:
    """The flagship: link statistics over the moving rows of a trajectory table."""
    return link_stats(moving(traj).select("t", "link", "v"))


def message_link_stats(messages: DataFrame) -> DataFrame:
    """Link statistics over every decoded message, with no speed filter."""
    rec = messages.select(decode_values("value", ("t", "link", "v")).alias("r")).select("r.*")
    return link_stats(rec)


def link_stats_with_network(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Link statistics of road links with mean speed as a share of free-flow speed.

    The statistics are aggregated first and joined after, so the join sees
    one row per group. The road network is a dimension table; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    """
    stats = moving_link_stats(traj)
    net = links.select("link", "free_flow_speed")
    return stats.join(net, "link").select(
        "time", "link", "vcount", "vspeed", "free_flow_speed",
        (F.col("vspeed") / F.col("free_flow_speed")).alias("speed_ratio"),
    )


def link_vehicle_stats(traj: DataFrame) -> DataFrame:
    """Per (t, link): records, vehicles (sum of dn) and the dn-weighted mean speed."""
    has_dn = F.col("dn").isNotNull()
    return (
        moving(traj)
        .groupBy(F.col("t").alias("time"), "link")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("dn").cast("long").alias("vehicles"),
            F.sum(F.when(has_dn, F.col("dn") * F.col("v"))).alias("_dv"),
        )
        .select(
            "time", "link", "records", "vehicles",
            (F.col("_dv") / F.col("vehicles")).alias("wspeed"),
        )
    )


def link_stats_by_window(traj: DataFrame, width: float = 300.0) -> DataFrame:
    """Statistics over fixed windows of simulation time: rows, mean speed, distinct platoons."""
    return (
        moving(traj)
        .groupBy(slot_of("t", width).alias("window_start"), "link")
        .agg(
            F.count(F.lit(1)).alias("vcount"),
            F.avg("v").alias("vspeed"),
            F.countDistinct("name").alias("platoons"),
        )
    )


def link_speed_sliding(traj: DataFrame, length: float = 300.0, every: float = 60.0) -> DataFrame:
    """Speeds over sliding windows: ``length`` long, one starting every ``every`` seconds.

    Rows are first combined per (slide, link), then each partial group is
    copied into the ``length / every`` windows that hold it, so the fan-out
    applies to groups rather than to rows.
    """
    copies = int(round(length / every))
    if abs(copies * every - length) > 1e-9:
        raise ValueError("window length must be a multiple of the slide")
    partial = (
        moving(traj)
        .groupBy(slot_of("t", every).alias("_slide"), "link")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("v").alias("_sv"))
    )
    spread = partial.withColumn(
        "window_start",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)),
                              lambda k: F.col("_slide") - k.cast("double") * F.lit(float(every)))),
    )
    return (
        spread.groupBy("window_start", "link")
        .agg(F.sum("_n").alias("vcount"), F.sum("_sv").alias("_sv"))
        .select(
            "window_start",
            (F.col("window_start") + F.lit(float(length))).alias("window_end"),
            "link", "vcount",
            (F.col("_sv") / F.col("vcount")).alias("vspeed"),
        )
    )


def link_stats_rollup(traj: DataFrame) -> DataFrame:
    """Hourly statistics per link, with subtotals per hour and a grand total.

    ``grouping_level`` is 0 for (hour, link), 1 for an hour, 2 for the total.
    """
    rows = moving(traj).select(hour_of("t").alias("hour"), "link", "v")
    return (
        rows.rollup("hour", "link")
        .agg(
            (F.grouping("hour") + F.grouping("link")).cast("int").alias("grouping_level"),
            F.count(F.lit(1)).alias("vcount"),
            F.avg("v").alias("vspeed"),
        )
        .select("grouping_level", "hour", "link", "vcount", "vspeed")
    )


def link_speed_percentiles(traj: DataFrame, fractions=(0.5, 0.85),
                           names=("p50", "p85")) -> DataFrame:
    """Exact nearest-rank percentiles of moving speed per link.

    The percentile at p is the smallest speed with at least p * n rows at or
    below it. Rows are counted per (link, speed) and per narrow band of speeds. The
    counts of the bands tell which band holds a percentile, and only there are speeds
    ranked, so no task ranks all speeds of a busy link.
    """
    band = F.floor(F.col("v") * F.lit(100.0)).alias("_band")
    counts = moving(traj).groupBy("link", "v").agg(F.count(F.lit(1)).alias("_c"))
    up_to = Window.partitionBy("link").orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    bands = counts.groupBy("link", band).agg(F.sum("_c").alias("_c")).select(
        "link", "_band", (F.sum("_c").over(up_to) - F.col("_c")).alias("_below"), F.col("_c").alias("_in"),
        F.sum("_c").over(Window.partitionBy("link")).alias("n"),
    )
    # Compared in integers (per mille) so p * n has no rounding error.
    targets = {name: F.col("n") * F.lit(int(round(p * 1000))) for p, name in zip(fractions, names)}
    holds = [(F.col("_below") * 1000 < t) & ((F.col("_below") + F.col("_in")) * 1000 >= t) for t in targets.values()]
    wanted = bands.where(reduce(Column.__or__, holds))
    inside = Window.partitionBy("link", "_band").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("c.link").eqNullSafe(F.col("w.link")) & (F.col("c._band") == F.col("w._band"))
    speeds = counts.select("link", "v", "_c", band).alias("c").join(wanted.alias("w"), same)
    ranked = speeds.select("c.link", "c._band", "v", "c._c", "n", "_below").select(
        "link", "v", "n", "_below", (F.col("_below") + F.sum("_c").over(inside)).alias("_cum"))
    aggs = [
        F.min(F.when((F.col("_below") * 1000 < t) & (F.col("_cum") * 1000 >= t), F.col("v"))).alias(name)
        for name, t in targets.items()
    ]
    return ranked.groupBy("link").agg(F.first("n").alias("n"), *aggs).select("link", "n", *names)


def link_speed_quantiles_approx(traj: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 85th percentile per link in bounded memory.

    ``percentile_approx`` keeps a quantile summary per group with relative
    rank error 1 / accuracy, merged from map-side partial summaries.
    """
    return (
        moving(traj)
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.5, 0.85], accuracy).alias("_q"),
        )
        .select("link", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p85"))
    )


def distinct_platoons_per_link(traj: DataFrame) -> DataFrame:
    """Exact distinct platoon names per (hour, link) among moving rows.

    Spark rewrites the distinct count into an aggregate on (hour, link,
    name) followed by a count, so the shuffle key includes the name and a
    hot link is spread over many tasks.
    """
    return (
        moving(traj)
        .groupBy(hour_of("t").alias("hour"), "link")
        .agg(F.countDistinct("name").alias("platoons"))
    )


def distinct_platoons_per_link_approx(traj: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct platoons per (hour, link)."""
    return (
        moving(traj)
        .groupBy(hour_of("t").alias("hour"), "link")
        .agg(F.approx_count_distinct("name", rsd).alias("platoons"))
    )


def top_congested_links(traj: DataFrame, links: DataFrame, n: int = 5,
                        min_records: int = 20) -> DataFrame:
    """Per hour, the ``n`` road links with the lowest mean speed relative to free flow.

    Only (hour, link) groups with at least ``min_records`` rows compete. The
    ranking window is partitioned by hour and sees one row per road link.
    """
    stats = (
        moving(traj)
        .groupBy(hour_of("t").alias("hour"), "link")
        .agg(F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed"))
        .where(F.col("vcount") >= min_records)
        .join(links.select("link", "free_flow_speed"), "link")
        .withColumn("speed_ratio", F.col("vspeed") / F.col("free_flow_speed"))
    )
    w = Window.partitionBy("hour").orderBy(F.col("speed_ratio").asc(), F.col("link").asc())
    return (
        stats.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("hour", "rank", "link", "vcount", "vspeed", "speed_ratio")
    )


def speed_histogram(traj: DataFrame, width: float = 2.0) -> DataFrame:
    """Moving-speed counts per link in bins of ``width`` speed units."""
    return (
        moving(traj)
        .groupBy("link", slot_of("v", width).alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def link_density_flow(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Density, flow and space-mean speed per road link and time, stopped vehicles included.

    Rows have v zero or more (not NaN) and a platoon size. Density is
    vehicles per unit length per lane, flow the vehicle-speed sum on the
    same base, and mean speed their ratio.
    """
    rows = traj.where((F.col("v") >= 0) & ~F.isnan("v") & F.col("dn").isNotNull())
    grouped = rows.groupBy(F.col("t").alias("time"), "link").agg(
        F.sum("dn").cast("long").alias("vehicles"),
        F.sum(F.col("dn") * F.col("v")).alias("_dv"),
    )
    net = links.select("link", (F.col("length") * F.col("number_of_lanes")).alias("_base"))
    out = grouped.join(net, "link")
    density = F.col("vehicles") / F.col("_base")
    flow = F.col("_dv") / F.col("_base")
    return out.select(
        "time", "link", "vehicles",
        density.alias("density"),
        flow.alias("flow"),
        F.when(density != 0, flow / density).alias("mean_speed"),
    )


def link_speed_anomalies(traj: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Groups whose mean speed lies more than ``threshold`` standard deviations from the link's mean.

    Each (t, link) group weighs one in its link's mean and population
    standard deviation. The per-link profile has one row per link and is
    joined back to the groups.
    """
    groups = moving_link_stats(traj).select("time", "link", "vspeed")
    profile = groups.groupBy("link").agg(
        F.avg("vspeed").alias("mean"), F.stddev_pop("vspeed").alias("std")
    )
    z = (F.col("vspeed") - F.col("mean")) / F.col("std")
    return (
        groups.join(profile, "link")
        .where((F.col("std") > 0) & (F.abs(F.col("vspeed") - F.col("mean")) > F.lit(threshold) * F.col("std")))
        .select("time", "link", "vspeed", "mean", "std", z.alias("z"))
    )


def fundamental_diagram_fit(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Least-squares line mean_speed = a + b * density per road link.

    Uses Spark's numerically stable population moments: b = cov / var(density),
    a = mean(speed) - b * mean(density), r2 = 1 - SSres / SStot. The jam
    density is where the line reaches zero speed, -a / b, for a falling line.
    """
    obs = link_density_flow(traj, links).where(
        (F.col("density") > 0) & F.col("mean_speed").isNotNull()
    )
    m = obs.groupBy("link").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("density").alias("_mx"),
        F.avg("mean_speed").alias("_my"),
        F.var_pop("density").alias("_vx"),
        F.var_pop("mean_speed").alias("_vy"),
        F.covar_pop("density", "mean_speed").alias("_cxy"),
    )
    fit_ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    b = F.when(fit_ok, F.col("_cxy") / F.col("_vx"))
    a = F.when(fit_ok, F.col("_my") - b * F.col("_mx"))
    # SSres / SStot = 1 - cov^2 / (var_x var_y) for a fitted line.
    r2 = F.when(fit_ok & (F.col("_vy") > 0),
                F.lit(1.0) - (F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx")) / F.col("_vy"))
    fitted = m.select("link", "n", a.alias("a"), b.alias("b"), r2.alias("r2"))
    return fitted.select(
        "link", "n", "a", "b", "r2",
        F.when(F.col("b") < 0, -F.col("a") / F.col("b")).alias("jam_density"),
    )


def link_speed_forecast(traj: DataFrame, links: DataFrame, width: float = 300.0,
                        history: int = 3) -> DataFrame:
    """Forecast each road link's mean speed in the next window from its recent windows.

    For every link and window of ``width`` seconds with data, the forecast
    for the following window is the record-weighted mean speed of the last
    ``history`` windows, those without data left out, capped at the link's free-flow speed.
    ``actual_vspeed`` is the observed mean speed of the target window when it
    has data, so the error of past forecasts can be read off directly. The
    window per link is ordered by time and holds one row per time window.
    """
    win = (
        moving(traj)
        .groupBy(slot_of("t", width).alias("basis_start"), "link")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("v").alias("_sv"))
        .join(links.select("link", "free_flow_speed"), "link")
    )
    recent = Window.partitionBy("link").orderBy("basis_start").rangeBetween(-int((history - 1) * width), 0)
    nxt = Window.partitionBy("link").orderBy("basis_start")
    fc = win.select(
        "link", "basis_start", "free_flow_speed",
        F.sum("_n").over(recent).alias("basis_records"),
        (F.sum("_sv").over(recent) / F.sum("_n").over(recent)).alias("_fc"),
        F.lead("basis_start").over(nxt).alias("_next_start"),
        F.lead(F.col("_sv") / F.col("_n")).over(nxt).alias("_next_speed"),
    )
    target = F.col("basis_start") + F.lit(float(width))
    return fc.select(
        "link",
        target.alias("window_start"),
        F.least(F.col("_fc"), F.col("free_flow_speed")).alias("forecast_vspeed"),
        "basis_records",
        F.when(F.col("_next_start") == target, F.col("_next_speed")).alias("actual_vspeed"),
    ).withColumn("abs_error", F.abs(F.col("forecast_vspeed") - F.col("actual_vspeed")))


def intersection_delay(traj: DataFrame, links: DataFrame, nodes: DataFrame,
                       step: float = 5.0) -> DataFrame:
    """Queued stopped time on the approaches of each node, per hour.

    Stopped rows (v exactly 0) on a road link are charged to the link's end
    node; delay is dn times the time step, in vehicle-seconds.
    """
    stopped = traj.where(F.col("v") == 0).select(hour_of("t").alias("hour"), "link", "dn")
    per_link = stopped.groupBy("link", "hour").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("dn").alias("_dn")
    )
    at_node = per_link.join(links.select("link", F.col("end_node").alias("node")), "link")
    per_node = at_node.groupBy("node", "hour").agg(
        F.sum("_n").alias("stopped_records"),
        (F.sum("_dn") * F.lit(float(step))).alias("delay"),
    )
    signals = nodes.select("node", (F.size("signal") > 0).alias("signalled"))
    return per_node.join(signals, "node", "left").select(
        "node", "hour", F.coalesce("signalled", F.lit(False)).alias("signalled"),
        "stopped_records", "delay",
    )



# Reference SQL over views ``trajectories``, ``road_links`` and ``road_nodes``,
# used by the tests.
_MOVING = "(SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v))"

LINK_STATS_SQL = f"""
SELECT t AS time, link, COUNT(*) AS vcount, AVG(v) AS vspeed FROM {_MOVING} m GROUP BY t, link
"""

LINK_STATS_WITH_NETWORK_SQL = f"""
SELECT s.time, s.link, s.vcount, s.vspeed, l.free_flow_speed, s.vspeed / l.free_flow_speed AS speed_ratio
FROM (SELECT t AS time, link, COUNT(*) AS vcount, AVG(v) AS vspeed FROM {_MOVING} m GROUP BY t, link) s
JOIN road_links l ON l.link = s.link
"""

LINK_VEHICLE_STATS_SQL = f"""
SELECT t AS time, link, COUNT(*) AS records, CAST(SUM(dn) AS BIGINT) AS vehicles,
       SUM(dn * v) / SUM(dn) AS wspeed
FROM {_MOVING} m GROUP BY t, link
"""

LINK_STATS_BY_WINDOW_SQL = f"""
SELECT CAST(FLOOR(t / 300.0) * 300.0 AS DOUBLE) AS window_start, link, COUNT(*) AS vcount,
       AVG(v) AS vspeed, COUNT(DISTINCT name) AS platoons
FROM {_MOVING} m GROUP BY 1, 2
"""

LINK_SPEED_SLIDING_SQL = f"""
SELECT window_start, window_start + 300.0 AS window_end, link, COUNT(*) AS vcount, AVG(v) AS vspeed
FROM (SELECT link, v, CAST(FLOOR(t / 60.0) * 60.0 - 60.0 * k AS DOUBLE) AS window_start
      FROM {_MOVING} m, range(0, 5) r(k)) w
GROUP BY window_start, link
"""

LINK_STATS_ROLLUP_SQL = f"""
SELECT CAST(GROUPING(hour) + GROUPING(link) AS INT) AS grouping_level, hour, link,
       COUNT(*) AS vcount, AVG(v) AS vspeed
FROM (SELECT CAST(FLOOR(t / 3600.0) AS INT) AS hour, link, v FROM {_MOVING} m) h
GROUP BY ROLLUP (hour, link)
"""

LINK_SPEED_PERCENTILES_SQL = f"""
WITH c AS (SELECT link, v, COUNT(*) AS n_v FROM {_MOVING} m GROUP BY link, v),
r AS (SELECT link, v, SUM(n_v) OVER (PARTITION BY link ORDER BY v) AS cum,
             SUM(n_v) OVER (PARTITION BY link) AS n FROM c)
SELECT link, CAST(MAX(n) AS BIGINT) AS n,
       MIN(v) FILTER (WHERE cum * 1000 >= n * 500) AS p50,
       MIN(v) FILTER (WHERE cum * 1000 >= n * 850) AS p85
FROM r GROUP BY link
"""

DISTINCT_PLATOONS_PER_LINK_SQL = f"""
SELECT CAST(FLOOR(t / 3600.0) AS INT) AS hour, link, COUNT(DISTINCT name) AS platoons
FROM {_MOVING} m GROUP BY 1, 2
"""

TOP_CONGESTED_LINKS_SQL = f"""
WITH g AS (
  SELECT CAST(FLOOR(m.t / 3600.0) AS INT) AS hour, m.link, COUNT(*) AS vcount, AVG(m.v) AS vspeed,
         AVG(m.v) / ANY_VALUE(l.free_flow_speed) AS speed_ratio
  FROM {_MOVING} m JOIN road_links l ON l.link = m.link
  GROUP BY 1, 2 HAVING COUNT(*) >= 20),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY hour ORDER BY speed_ratio, link) AS INT) AS rank FROM g)
SELECT hour, rank, link, vcount, vspeed, speed_ratio FROM r WHERE rank <= 5
"""

SPEED_HISTOGRAM_SQL = f"""
SELECT link, CAST(FLOOR(v / 2.0) * 2.0 AS DOUBLE) AS bin_low, COUNT(*) AS n FROM {_MOVING} m GROUP BY 1, 2
"""

LINK_DENSITY_FLOW_SQL = """
WITH g AS (
  SELECT r.t AS time, r.link, CAST(SUM(r.dn) AS BIGINT) AS vehicles, SUM(r.dn * r.v) AS dv,
         ANY_VALUE(l.length * l.number_of_lanes) AS base
  FROM trajectories r JOIN road_links l ON l.link = r.link
  WHERE r.v >= 0 AND NOT isnan(r.v) AND r.dn IS NOT NULL
  GROUP BY r.t, r.link)
SELECT time, link, vehicles, vehicles / base AS density, dv / base AS flow,
       CASE WHEN vehicles / base <> 0 THEN (dv / base) / (vehicles / base) END AS mean_speed
FROM g
"""

LINK_SPEED_ANOMALIES_SQL = f"""
WITH g AS (SELECT t AS time, link, AVG(v) AS vspeed FROM {_MOVING} m GROUP BY t, link),
p AS (SELECT link, AVG(vspeed) AS mean, STDDEV_POP(vspeed) AS std FROM g GROUP BY link)
SELECT g.time, g.link, g.vspeed, p.mean, p.std, (g.vspeed - p.mean) / p.std AS z
FROM g JOIN p USING (link)
WHERE p.std > 0 AND ABS(g.vspeed - p.mean) > 3 * p.std
"""

FUNDAMENTAL_DIAGRAM_FIT_SQL = f"""
WITH obs AS ({LINK_DENSITY_FLOW_SQL}),
m AS (
  SELECT link, COUNT(*) AS n, AVG(density) AS mx, AVG(mean_speed) AS my,
         VAR_POP(density) AS vx, VAR_POP(mean_speed) AS vy, COVAR_POP(density, mean_speed) AS cxy
  FROM obs WHERE density > 0 AND mean_speed IS NOT NULL GROUP BY link),
f AS (
  SELECT link, n,
         CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS a,
         CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS b,
         CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN 1 - (vy - cxy * cxy / vx) / vy END AS r2
  FROM m)
SELECT link, n, a, b, r2, CASE WHEN b < 0 THEN -a / b END AS jam_density FROM f
"""

INTERSECTION_DELAY_SQL = """
SELECT l.end_node AS node, CAST(FLOOR(r.t / 3600.0) AS INT) AS hour,
       ANY_VALUE(COALESCE(len(n.signal) > 0, false)) AS signalled,
       COUNT(*) AS stopped_records, SUM(r.dn) * 5.0 AS delay
FROM trajectories r JOIN road_links l ON l.link = r.link
LEFT JOIN road_nodes n ON n.node = l.end_node
WHERE r.v = 0
GROUP BY 1, 2
"""
