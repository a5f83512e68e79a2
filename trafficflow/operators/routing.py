"""Jobs that look for routes again and again: alternatives, closures and assignment of demand.

Each origin, destination or slot of demand is searched on its own, so Spark deals them to
tasks, and every task gets the road network. The network has to fit there: reading it
stops with an error beyond a number of road links, a million by default.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficflow.operators.paths import link_costs
from trafficflow.session import run_dir, stored

# Routes are searched in Python workers, which need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Growth of a travel time, in seconds, that is more than rounding.
_LEAST_GROWTH = 1e-6


def _collected(edges: DataFrame, most_links: int) -> list:
    """The rows of ``edges`` (``link, src, dst`` and more), by link; an error if they are too many to send to tasks."""
    rows = edges.limit(most_links + 1).collect()
    if len(rows) > most_links:
        raise ValueError(f"the road network has more than {most_links} links")
    return sorted(rows, key=lambda r: r["link"])


def _ways(rows, start="src", end="dst") -> dict[str, list[tuple[str, str]]]:
    """The next nodes of every node, each with the link that leads there."""
    ways = defaultdict(list)
    for r in rows:
        ways[r[start]].append((r[end], r["link"]))
    return dict(ways)


def _least(ways, cost, start, closed=None) -> tuple[dict, dict]:
    """Least costs from ``start`` by node, nearest first, and the node and link before each."""
    best, came, queue = {}, {}, [(0.0, start, None, None)]
    while queue:
        spent, node, before, link = heappop(queue)
        if node in best:
            continue
        best[node], came[node] = spent, (before, link)
        for to, link in ways.get(node, ()):
            if to not in best and link != closed:
                heappush(queue, (spent + cost[link], to, node, link))
    return best, came


def _detour(ways, cost, left, at, end, avoided, banned):
    """The cheapest route from ``at`` to ``end`` past ``avoided`` nodes and ``banned`` links, or None.

    ``left`` has the least cost from every node to ``end``, which leads the search there.
    """
    done, queue = set(avoided), [(left[at], 0.0, at, ())]
    while queue:
        _, spent, node, route = heappop(queue)
        if node == end:
            return spent, route
        if node in done:
            continue
        done.add(node)
        for to, link in ways.get(node, ()):
            if to in left and to not in done and link not in banned:
                further = spent + cost[link]
                heappush(queue, (further + left[to], further, to, (*route, link)))
    return None


def _cheapest_routes(ways, cost, ends, left, start, end, ranks):
    """Up to ``ranks`` cheapest routes without loops, with their costs.

    Every route that is taken gives new candidates: those that leave it at one of its
    nodes by a link that no taken route with the same beginning uses (Yen's method).
    """
    taken, waiting, known = [], [_detour(ways, cost, left, start, end, (), ())], set()
    while waiting:
        spent, route = heappop(waiting)
        taken.append((spent, route))
        if len(taken) == ranks:
            break
        nodes, before = [start, *(ends[x] for x in route)], 0.0
        for i, link in enumerate(route):
            banned = {r[i] for _, r in taken if r[:i] == route[:i]}
            found = _detour(ways, cost, left, nodes[i], end, nodes[:i], banned)
            if found and (new := route[:i] + found[1]) not in known:
                known.add(new)
                heappush(waiting, (before + found[0], new))
            before += cost[link]
    return taken


def alternative_routes(traj: DataFrame, links: DataFrame, ranks: int = 3, most_links: int = 1_000_000) -> DataFrame:
    """The ``ranks`` fastest routes without loops between all connected pairs of nodes.

    Links cost their observed travel time, or free-flow time where nobody drove. One
    search per destination gives the times left from everywhere, and these lead the
    searches for the routes of all its origins.
    """
    rows = _collected(link_costs(traj, links).where("cost IS NOT NULL"), most_links)
    ways, back = _ways(rows), _ways(rows, "dst", "src")
    cost, ends = {r["link"]: r["cost"] for r in rows}, {r["link"]: r["dst"] for r in rows}

    def search(batches):
        for batch in batches:
            for end in batch["dest"]:
                left, _ = _least(back, cost, end)
                yield pd.DataFrame([
                    (start, end, rank, list(route), sum(cost[x] for x in route))
                    for start in left if start != end
                    for rank, (_, route) in enumerate(_cheapest_routes(ways, cost, ends, left, start, end, ranks), 1)
                ], columns=["orig", "dest", "rank", "route", "travel_time"])

    tasks = 4 * links.sparkSession.sparkContext.defaultParallelism
    return links.select(F.col("end_node").alias("dest")).where("dest IS NOT NULL").distinct().repartition(
        tasks, "dest").mapInPandas(search, "orig string, dest string, rank int, route array<string>, travel_time double")


def link_closure_impact(traj: DataFrame, links: DataFrame, most_links: int = 1_000_000) -> DataFrame:
    """What the trips of the log lose if one road link is closed, for every link.

    Trips are first summed by origin and destination. Closing a link only matters to
    trips whose least-cost route uses it, so from each origin just the links of these
    routes are closed, one after the other. Links that no such route uses have zeros.
    """
    rows = _collected(link_costs(traj, links).where("cost IS NOT NULL"), most_links)
    ways, cost = _ways(rows), {r["link"]: r["cost"] for r in rows}
    trips = traj.groupBy("name").agg(
        F.min("orig").alias("orig"), F.min("dest").alias("dest"), F.coalesce(F.max("dn"), F.lit(0)).alias("size"))
    pairs = trips.where("orig <> dest").groupBy("orig", "dest").agg(F.sum("size").alias("size"))

    def close(group: pd.DataFrame) -> pd.DataFrame:
        start, size = group["orig"].iloc[0], dict(zip(group["dest"], group["size"]))
        best, came = _least(ways, cost, start)
        users = defaultdict(list)
        for end in size.keys() & best.keys():
            node = end
            while node != start:
                node, link = came[node]
                users[link].append(end)
        out = []
        for link, touched in users.items():
            without, _ = _least(ways, cost, start, closed=link)
            growth = {end: without[end] - best[end] for end in touched if end in without}
            late = {end: more for end, more in growth.items() if more > _LEAST_GROWTH}
            out.append((link, sum(size[end] for end in touched if end not in without), sum(size[end] for end in late),
                        float(sum(size[end] * more for end, more in late.items()))))
        return pd.DataFrame(out, columns=["link", "cut", "delayed", "extra"])

    # The pairs are few but slow to search, so they are dealt to as many tasks as can run.
    dealt = pairs.repartition(links.sparkSession.sparkContext.defaultParallelism, "orig")
    lost = dealt.groupBy("orig").applyInPandas(close, "link string, cut long, delayed long, extra double").groupBy(
        "link").agg(F.sum("cut").alias("cut"), F.sum("delayed").alias("delayed"), F.sum("extra").alias("extra"))
    return links.select("link").join(lost, "link", "left").select(
        "link", F.coalesce("cut", F.lit(0)).alias("vehicles_cut"), F.coalesce("delayed", F.lit(0)).alias("vehicles_delayed"),
        F.coalesce("extra", F.lit(0.0)).alias("extra_time"))


def hourly_demand(demands: DataFrame) -> DataFrame:
    """Vehicles per second between two nodes in an hour: ``hour, start, dest, rate``. Repeated rows count once."""
    first, last = F.col("times.start"), F.col("times.end")
    usable = (F.col("demand") > 0) & (last > first) & (F.col("start") != F.col("dest"))
    for value in (F.col("demand"), first, last):
        usable &= F.abs(value) < F.lit(float("inf"))  # NaN is greater than infinity
    return demands.distinct().where(usable).groupBy(F.floor(first / 3600).cast("int").alias("hour"), "start", "dest").agg(
        F.sum(F.col("demand") * (last - first) / 3600).alias("rate"))


def _balance(loads: np.ndarray, shares: np.ndarray, delays, gap: float, most_moves: int = 400) -> np.ndarray:
    """The shares of ``loads``, one a row, at which none of them is much faster than their mix.

    Drivers move from the slowest load in use to the fastest one until both take equally long.
    """
    shares = shares.copy()
    for _ in range(most_moves):
        seconds = loads @ delays(shares @ loads)
        if shares @ seconds <= (1 + gap) * seconds.min():
            break
        fast, slow = seconds.argmin(), np.where(shares > 0, seconds, -1.0).argmax()
        change, low, high = loads[fast] - loads[slow], 0.0, shares[slow]
        if change @ delays(shares @ loads + high * change) <= 0:
            low = high
        else:
            for _ in range(20):
                middle = (low + high) / 2
                if change @ delays(shares @ loads + middle * change) < 0:
                    low = middle
                else:
                    high = middle
        shares[fast] += low
        shares[slow] -= low
    return shares


def traffic_assignment(demands: DataFrame, links: DataFrame, lane_capacity: float = 0.5, gap: float = 0.009,
                       most_rounds: int = 2000, most_links: int = 1_000_000) -> DataFrame:
    """Flow and travel time of every road link and hour once no driver gains by another route.

    Every round sends all demand along the routes that are fastest at the present
    travel times, one search per hour and origin. The flows of an hour are the best mix of
    what its rounds gave. An hour is done when all drivers together lose at most the share
    ``gap`` against the fastest routes. Only flows per hour and link come to the Spark driver. Demand without a path is left out, and so is an hour without any other.
    """
    spark = links.sparkSession
    rows = _collected(links.select("link", F.col("start_node").alias("src"), F.col("end_node").alias("dst"),
                                   (F.col("length") / F.col("free_flow_speed")).alias("free"), "number_of_lanes"), most_links)
    ways, names = _ways(rows), [r["link"] for r in rows]
    place = {link: i for i, link in enumerate(names)}
    free = np.array([r["free"] for r in rows])
    capacity = np.array([r["number_of_lanes"] * lane_capacity for r in rows])
    to = F.collect_list(F.struct("dest", "rate")).alias("to")
    origins = stored(hourly_demand(demands).groupBy("hour", "start").agg(to).repartition(
        spark.sparkContext.defaultParallelism, "hour", "start"), run_dir(spark, "assignment"))

    def delays(flow):
        return free * (1 + 0.15 * (flow / capacity) ** 4)

    def fastest(times: dict[int, np.ndarray] | None) -> dict[int, np.ndarray]:
        """The flows by hour if everybody takes the fastest route at ``times``, free-flow times at first."""
        def send(batches):
            for batch in batches:
                flows = defaultdict(lambda: np.zeros(len(names)))
                for hour, start, wanted in zip(batch["hour"], batch["start"], batch["to"]):
                    best, came = _least(ways, dict(zip(names, times[hour] if times else free)), start)
                    through = defaultdict(float, {x["dest"]: x["rate"] for x in wanted})
                    for node in reversed(best):  # the farthest first, so all that passes a node is known
                        before, link = came[node]
                        if link and through[node]:
                            flows[hour][place[link]] += through[node]
                            through[before] += through[node]
                yield pd.DataFrame([(h, int(i), f[i]) for h, f in flows.items() for i in f.nonzero()[0]],
                                   columns=["hour", "place", "flow"])

        left = origins.where(F.col("hour").isin(list(times))) if times else origins
        out = defaultdict(lambda: np.zeros(len(names)))
        for hour, i, flow in left.mapInPandas(send, "hour int, place int, flow double").groupBy("hour", "place").agg(
                F.sum("flow")).collect():
            out[hour][i] = flow
        return dict(out)

    mixes = {hour: (flow[None], np.ones(1)) for hour, flow in fastest(None).items()}
    going = set(mixes)
    for _ in range(most_rounds):
        flows = {hour: shares @ loads for hour, (loads, shares) in mixes.items()}
        times = {hour: delays(flows[hour]) for hour in going}
        aims = fastest(times) if going else {}
        lost = {hour: flows[hour] @ times[hour] / (aims[hour] @ times[hour]) - 1 for hour in going}
        going = {hour for hour in going if lost[hour] > gap}
        if not going:
            break
        for hour in going:
            loads, shares = mixes[hour]
            loads, shares = np.vstack([loads[shares > 0], aims[hour]]), np.append(shares[shares > 0], 0.0)
            mixes[hour] = loads, _balance(loads, shares, delays, min(0.05, lost[hour] / 10))
    else:
        raise RuntimeError(f"no equilibrium after {most_rounds} rounds")
    result = [(hour, link, float(flow), float(time)) for hour, f in sorted(flows.items())
              for link, flow, time in zip(names, f, delays(f))]
    return spark.createDataFrame(result, "hour int, link string, flow double, travel_time double")
