"""Patterns in how platoons travel: convoys, frequent stretches of route and lasting changes of speed."""

from __future__ import annotations

import sys
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import slot_of
from trafficflow.operators.traversals import link_traversals, vehicle_routes
from trafficflow.session import run_dir, stored

# The series of a link are divided in Python workers, which need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def platoon_convoys(traj: DataFrame, links: DataFrame, within: float = 10.0, least: int = 4) -> DataFrame:
    """Pairs of platoons that enter at least ``least`` links in a row within ``within`` seconds of each other.

    Only platoons that travel the same ``least`` links in a row are compared: stretches
    of that length meet through their links and a time slot as wide as the allowed
    distance. Common stretches that begin one link after the other for both platoons lie
    on one diagonal of their routes and form one convoy.
    """
    order = Window.partitionBy("name").orderBy("enter_t", "link")
    ahead = order.rowsBetween(0, least - 1)
    stretches = link_traversals(traj, links).where(F.abs("enter_t") < float("inf")).select(
        "name", F.row_number().over(order).alias("n"), F.collect_list("link").over(ahead).alias("links"),
        F.collect_list("enter_t").over(ahead).alias("t")).where(F.size("links") == least)
    stretches = stored(stretches.withColumn("slot", F.floor(F.col("t")[0] / within)), run_dir(traj.sparkSession, "convoys"))
    one = stretches.select("links", F.col("name").alias("name_1"), F.col("t").alias("t_1"), F.col("n").alias("n_1"),
                           F.explode(F.array(F.col("slot") - 1, "slot", F.col("slot") + 1)).alias("slot"))
    two = stretches.select("links", F.col("name").alias("name_2"), F.col("t").alias("t_2"), F.col("n").alias("n_2"), "slot")
    together = reduce(and_, [F.abs(F.col("t_1")[i] - F.col("t_2")[i]) <= within for i in range(least)])
    met = one.join(two, ["links", "slot"]).where((F.col("name_1") < F.col("name_2")) & together).select(
        "name_1", "name_2", (F.col("n_1") - F.col("n_2")).alias("diagonal"), "n_1",
        F.col("links")[0].alias("first_link"), F.col("links")[least - 1].alias("last_link"),
        F.least(F.col("t_1")[0], F.col("t_2")[0]).alias("first_t"),
        F.greatest(F.col("t_1")[least - 1], F.col("t_2")[least - 1]).alias("last_t"))
    run = F.col("n_1") - F.row_number().over(Window.partitionBy("name_1", "name_2", "diagonal").orderBy("n_1"))
    return met.withColumn("run", run).groupBy("name_1", "name_2", "diagonal", "run").agg(
        F.min_by("first_link", "n_1").alias("first_link"), F.max_by("last_link", "n_1").alias("last_link"),
        F.min_by("first_t", "n_1").alias("start_t"), F.max_by("last_t", "n_1").alias("end_t"),
        (F.count(F.lit(1)) + (least - 1)).cast("int").alias("links"),
    ).drop("diagonal", "run")


def _stretches(routes: DataFrame, size: int) -> DataFrame:
    """Every ``part`` of ``size`` links in a row of each route, once however often the route has it."""
    begins = F.sequence(F.lit(1), F.size("route") - (size - 1))
    parts = F.transform(begins, lambda at: F.slice("route", at, F.lit(size)))
    # Only a route that comes back to a link can have a part twice.
    no_link_twice = F.size(F.array_distinct("route")) == F.size("route")
    return routes.where(F.size("route") >= size).select(
        F.explode(F.when(no_link_twice, parts).otherwise(F.array_distinct(parts))).alias("part"))


def frequent_route_parts(traj: DataFrame, links: DataFrame, share: float = 0.01) -> DataFrame:
    """Sequences of links that at least two platoons and ``share`` of all travel in one piece.

    Parts grow by one link a round: a stretch of a route can only be frequent if it is so
    without its first and without its last link. Each round cuts the stretches from the
    routes anew, so that only counts are shuffled. Parts within a longer one of the same
    platoons are left out. Routes without a platoon's name count in the total only.
    """
    folder = run_dir(traj.sparkSession, "route-parts")
    routes = stored(vehicle_routes(traj, links).select("name", "route"), folder)
    total = routes.count()
    needed = max(2.0, share * total)
    named = routes.where(F.col("name").isNotNull())
    found, size = [], 1
    while True:
        size += 1
        stretches = _stretches(named, size)
        for begin in (1, 2) if found else ():
            shorter = found[-1].select(F.col("part").alias("shorter"))
            stretches = stretches.join(shorter, F.slice("part", begin, size - 1) == F.col("shorter"), "left_semi")
        counts = stretches.groupBy("part").agg(F.count(F.lit(1)).alias("platoons"))
        counts = stored(counts.where(F.col("platoons") >= needed), folder)
        if counts.isEmpty():
            break
        found.append(counts)
    if not found:
        found = [counts]
    parts = found[0]
    for more in found[1:]:
        parts = parts.unionByName(more)
    shorter = parts.where(F.size("part") > 2).select("platoons", F.explode(F.array(
        F.slice("part", F.lit(1), F.size("part") - 1), F.slice("part", F.lit(2), F.size("part") - 1))).alias("part")).distinct()
    return parts.join(shorter, ["part", "platoons"], "left_anti").select(
        "part", F.size("part").alias("n_links"), "platoons", (F.col("platoons") / F.lit(float(max(total, 1)))).alias("share"))


def divide(values: np.ndarray, penalty: float, least: int = 3) -> list[int]:
    """Where the cheapest division of a series into segments of at least ``least`` values begins new ones.

    A division costs the squared differences from each segment's mean, plus ``penalty``
    for every boundary. Of equally cheap ones that with the fewest boundaries counts, then
    the earliest. A beginning that can't lead to a cheaper end any more is dropped, so
    long series with changes take time in proportion to their length.
    """
    n = len(values)
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best: list[tuple[float, tuple[int, ...]]] = [(-penalty, ())] + [(np.inf, ())] * n
    begins, dropped = [], {}
    slack = 1e-9 * (1.0 + squares[-1])
    for end in range(least, n + 1):
        begins.append(end - least)
        begins = [b for b in begins if dropped.get(b, n + 1) > end and best[b][0] < np.inf]
        at = np.array(begins)
        inside = squares[end] - squares[at] - (total[end] - total[at]) ** 2 / (end - at)
        costs = np.array([best[b][0] for b in begins]) + np.maximum(inside, 0.0)
        cheapest = costs.min()
        ties = [begins[i] for i in np.flatnonzero(costs <= cheapest + slack)]
        bounds = min((best[b][1] + ((b,) if b else ()) for b in ties), key=lambda x: (len(x), x))
        best[end] = (cheapest + penalty, bounds)
        for i in np.flatnonzero(costs > best[end][0] + slack):
            dropped.setdefault(begins[i], end + least)
    return list(best[n][1]) if n >= least else []


def link_speed_shifts(traj: DataFrame, links: DataFrame, width: float = 300.0, weight: float = 0.2, least: int = 3) -> DataFrame:
    """Times at which a link's mean speed changes suddenly and lastingly, with the means before and after.

    A link's series has one value per window of ``width`` seconds with moving records, so a
    task holds no more of a link than its windows. A boundary has to lower the squared
    differences by ``weight`` times the squared free-flow speed.
    """
    rows = traj.where((F.abs("t") < float("inf")) & (F.col("v") > 0) & (F.col("v") < float("inf")))
    series = rows.groupBy("link", slot_of("t", width).alias("window")).agg(F.avg("v").alias("speed")).join(
        links.select("link", "free_flow_speed"), "link")

    def shifts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("window")
        speeds = group["speed"].to_numpy()
        cuts = divide(speeds, weight * float(group["free_flow_speed"].iloc[0]) ** 2, least)
        means = [float(part.mean()) for part in np.split(speeds, cuts)]
        return pd.DataFrame({"link": group["link"].iloc[0], "change_t": group["window"].to_numpy()[cuts],
                             "speed_before": means[:-1], "speed_after": means[1:]}, index=range(len(cuts)))

    return series.groupBy("link").applyInPandas(shifts, "link string, change_t double, speed_before double, speed_after double")
