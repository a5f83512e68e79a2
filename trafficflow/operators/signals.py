"""Traffic signals: delay per signal cycle and green times that fit the traffic.

A node's ``signal`` list holds the green time of each signal group in turn; their
sum is the node's cycle. Nodes whose cycle isn't above zero have no signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficflow.functions import hour_of
from trafficflow.operators.traversals import platoon_series, traversals_from


def _cycles(nodes: DataFrame) -> DataFrame:
    """``node``, ``signal`` and ``cycle_length`` of the nodes with a signal."""
    total = F.aggregate("signal", F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    return nodes.select("node", "signal", total.alias("cycle_length")).where(F.col("cycle_length") > 0)


def signal_cycle_delay(traj: DataFrame, links: DataFrame, nodes: DataFrame, step: float = 5.0) -> DataFrame:
    """Stopped records and delay in vehicle-seconds per signalled node, signal group and cycle.

    Rows with speed zero are charged to the node at the end of their link, ``step``
    seconds each. Repeated rows count. Cycle 0 starts at time 0. The log is reduced to
    one row per link and time before it meets the network.
    """
    stopped = traj.where((F.col("v") == 0) & (F.abs("t") < float("inf"))).groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("dn").alias("_dn"))
    approaches = links.select("link", "signal_group", F.col("end_node").alias("node")).join(_cycles(nodes), "node")
    cycle = F.floor(F.col("t") / F.col("cycle_length"))
    return stopped.join(approaches, "link").groupBy("node", "signal_group", cycle.alias("cycle"), "cycle_length").agg(
        F.sum("_n").alias("stopped_records"),
        (F.coalesce(F.sum("_dn"), F.lit(0)) * F.lit(float(step))).alias("delay"),
    ).select("node", "signal_group", "cycle", (F.col("cycle") * F.col("cycle_length")).alias("cycle_start"),
             "cycle_length", "stopped_records", "delay")


def signal_timing_plan(traj: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Green times per signalled node, hour and signal group that divide the cycle by load.

    An approach's load is the number of vehicles that enter it in the hour, per lane; a
    group's load is that of its busiest approach. Hours without load have no rows.
    """
    sizes = traj.groupBy("name").agg(F.coalesce(F.max("dn"), F.lit(0)).alias("size"))
    entered = traversals_from(platoon_series(traj, links)).select("name", "link", hour_of("enter_t").alias("hour"))
    vehicles = entered.join(sizes, "name").groupBy("link", "hour").agg(F.sum("size").alias("_vehicles"))
    per_group = vehicles.join(links, "link").groupBy(F.col("end_node").alias("node"), "hour", "signal_group").agg(
        F.max(F.col("_vehicles") / F.col("number_of_lanes")).alias("load"))
    groups = _cycles(nodes).select("node", "cycle_length", F.posexplode("signal").alias("signal_group", "current_green"))
    loads = per_group.join(groups.select("node", "signal_group"), ["node", "signal_group"])
    total = loads.groupBy("node", "hour").agg(F.sum("load").alias("_total")).where(F.col("_total") > 0)
    plan = total.join(groups, "node").join(loads, ["node", "hour", "signal_group"], "left")
    load = F.coalesce("load", F.lit(0.0))
    return plan.select("node", "hour", "signal_group", load.alias("load"), "current_green",
                       (F.col("cycle_length") * load / F.col("_total")).alias("proposed_green"))


# Reference SQL over views ``trajectories``, ``road_links`` and ``road_nodes``, used by the tests.
SIGNAL_CYCLE_DELAY_SQL = """
WITH n AS (SELECT node, list_sum(signal) AS cycle_length FROM road_nodes WHERE list_sum(signal) > 0)
SELECT node, signal_group, CAST(FLOOR(t / cycle_length) AS BIGINT) AS cycle,
       FLOOR(t / cycle_length) * cycle_length AS cycle_start, cycle_length,
       COUNT(*) AS stopped_records, COALESCE(SUM(dn), 0) * 5.0 AS delay
FROM trajectories JOIN road_links USING (link) JOIN n ON node = end_node
WHERE v = 0 AND isfinite(t)
GROUP BY node, signal_group, FLOOR(t / cycle_length), cycle_length
"""
