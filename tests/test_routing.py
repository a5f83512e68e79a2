"""Alternative routes, closed links and assigned demand against plain searches on small networks."""

from __future__ import annotations

import collections
import math
import random

import pytest

from trafficflow import queries as Q
from trafficflow.operators import routing
from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA

DEMANDS = "demand_id bigint, start string, dest string, times struct<start: double, end: double>, demand double"


def _network(seed, nodes=7, links=18):
    """Invented links ``name, start, end, seconds``: loops, parallel links, and a part that only leads away."""
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(links)]
    return [(f"r{i}", f"n{a}", f"n{b}", rnd.uniform(5, 60)) for i, (a, b) in enumerate([*pairs, pairs[0], (0, 90), (3, 3)])]


def _links(spark, network, lanes=1):
    return spark.createDataFrame([(r, a, b, 10.0 * t, 10.0, 0.2, lanes, 0) for r, a, b, t in network], ROAD_LINK_SCHEMA)


def _all_routes(network, closed=None):
    """Every route without loops, by pair of nodes, with its seconds."""
    out = collections.defaultdict(list)

    def go(start, node, passed, route, spent):
        for link, a, b, t in network:
            if a == node and b not in passed and link != closed:
                out[start, b].append((spent + t, [*route, link]))
                go(start, b, passed | {b}, [*route, link], spent + t)

    for start in {a for _, a, _, _ in network}:
        go(start, start, {start}, [], 0.0)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_alternative_routes_are_the_cheapest_of_all_routes(spark, seed):
    network = _network(seed)
    got = collections.defaultdict(list)
    none = spark.createDataFrame([], TRAJECTORY_SCHEMA)
    for r in routing.alternative_routes(none, _links(spark, network), ranks=4).orderBy("rank").collect():
        got[r["orig"], r["dest"]].append((r["rank"], r["route"], round(r["travel_time"], 6)))
    assert got == {pair: [(n, route, round(t, 6)) for n, (t, route) in enumerate(sorted(routes)[:4], 1)]
                   for pair, routes in _all_routes(network).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_closing_a_link_delays_or_cuts_off_trips(spark, seed):
    network, rnd = _network(seed), random.Random(seed)
    trips = [(f"p{i}", rnd.choice([1, 5, 10, None]), f"n{rnd.randrange(7)}", f"n{rnd.choice([*range(7), 90])}") for i in range(60)]
    rows = [(*trip, t, "trip_end", -1.0, -1.0, -1.0) for trip in trips for t in (5.0, 5.0, 10.0)]
    got = {r["link"]: tuple(r)[1:] for r in routing.link_closure_impact(
        spark.createDataFrame(rows, TRAJECTORY_SCHEMA), _links(spark, network)).collect()}
    assert got.keys() == {r[0] for r in network}
    usual = _all_routes(network)
    for link, (cut, delayed, extra) in got.items():
        without, expected = _all_routes(network, link), [0, 0, 0.0]
        for _, size, a, b in trips:
            if a == b or not usual[a, b]:
                continue
            if not without[a, b]:
                expected[0] += size or 0
            elif (more := min(without[a, b])[0] - min(usual[a, b])[0]) > 1e-6:
                expected[1] += size or 0
                expected[2] += (size or 0) * more
        assert [cut, delayed] == expected[:2] and math.isclose(extra, expected[2], abs_tol=1e-6)


def _check_assignment(flows, demand, links, gap=0.01):
    """Flow is kept at every node, and nobody could save more than ``gap`` by another route."""
    by_hour = collections.defaultdict(dict)
    for r in flows:
        by_hour[r["hour"]][r["link"]] = (r["flow"], r["travel_time"])
    assert by_hour.keys() == {hour for hour, *_ in demand}
    for hour, of in by_hour.items():
        assert of.keys() == {link for link, *_ in links}
        wanted = [(a, b, rate) for h, a, b, rate in demand if h == hour]
        balance = collections.Counter()
        for link, a, b, free, capacity in links:
            flow, time = of[link]
            assert flow >= 0 and math.isclose(time, free * (1 + 0.15 * (flow / capacity) ** 4))
            balance[a] += flow
            balance[b] -= flow
        for a, b, rate in wanted:
            balance[a] -= rate
            balance[b] += rate
        assert max(map(abs, balance.values())) < 1e-6 * sum(rate for *_, rate in wanted)
        best = {}
        for start in {a for a, *_ in wanted}:
            best[start] = {start: 0.0}
            for _ in range(len(links)):
                before = dict(best[start])
                for link, a, b, *_ in links:
                    if a in best[start]:
                        best[start][b] = min(best[start].get(b, math.inf), best[start][a] + of[link][1])
                if before == best[start]:
                    break
        least = sum(rate * best[a][b] for a, b, rate in wanted)
        assert sum(flow * time for flow, time in of.values()) <= (1 + gap) * least


@pytest.mark.parametrize("rate", [0.1, 3.0])
def test_demand_spreads_over_parallel_roads(spark, rate):
    network = [("short", "a", "b", 30.0), ("long", "a", "b", 45.0), ("on", "b", "c", 10.0), ("away", "c", "d", 10.0)]
    slot = (3600.0, 7200.0)
    rows = [(1, "a", "c", slot, rate), (1, "a", "c", slot, rate), (2, "d", "a", slot, 1.0), (3, "a", "a", slot, 1.0),
            (4, "a", "c", (7200.0, 7200.0), 1.0), (5, "a", "c", slot, float("nan")), (6, "a", "c", slot, None), (7, "d", "a", (0.0, 9.0), 1.0)]
    flows = routing.traffic_assignment(spark.createDataFrame(rows, DEMANDS), _links(spark, network, lanes=2)).collect()
    _check_assignment(flows, [(1, "a", "c", rate)], [(*n, 1.0) for n in network])
    assert ({r["link"]: r["flow"] for r in flows}["long"] > 0) == (rate > 1)


@pytest.mark.parametrize("times", [1, 100])
def test_assigned_demand_of_a_scenario(spark, sf001, times):
    demands, links = Q._demands(spark, sf001), Q._links(spark, sf001)
    rows = {(r["start"], r["dest"], tuple(r["times"]), r["demand"], r["demand_id"]) for r in demands.collect() if r["demand"]}
    wanted = [(int(slot[0] // 3600), a, b, times * rate * (slot[1] - slot[0]) / 3600) for a, b, slot, rate, _ in rows if a != b]
    roads = [(r["link"], r["start_node"], r["end_node"], r["length"] / r["free_flow_speed"], 0.5 * r["number_of_lanes"])
             for r in links.collect()]
    flows = routing.traffic_assignment(demands.withColumn("demand", demands["demand"] * times), links)
    _check_assignment(flows.collect(), wanted, roads)


def test_nothing_to_route(spark):
    none, links = spark.createDataFrame([], TRAJECTORY_SCHEMA), _links(spark, [])
    assert routing.alternative_routes(none, links).count() == routing.link_closure_impact(none, links).count() == 0
    roads = _links(spark, _network(1))
    assert routing.link_closure_impact(none, roads).where("vehicles_cut + vehicles_delayed + extra_time = 0").count() == roads.count()
    assert routing.traffic_assignment(spark.createDataFrame([], DEMANDS), roads).count() == 0
    with pytest.raises(ValueError, match="more than 5 links"):
        routing.alternative_routes(none, roads, most_links=5)
