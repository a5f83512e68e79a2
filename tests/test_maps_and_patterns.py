"""Map jobs, convoys, frequent parts of routes and speed shifts against plain loops."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest

from compare import assert_same, bag, close_rows
from trafficflow import queries as Q
from trafficflow.operators import maps, patterns

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


@FOLDERS
def test_map_tiles(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(Q.link_speed_map_tiles(spark, folder), folder, maps.LINK_SPEED_MAP_TILES_SQL)


@FOLDERS
def test_positions(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    links = {r["link"]: r for r in Q._links(spark, folder).collect()}
    nodes = {r["node"]: (r["x"], r["y"]) for r in Q._nodes(spark, folder).collect()}
    trips = collections.defaultdict(dict)
    for r in Q.trajectory_scan(spark, folder).collect():
        if r["link"] in links and math.isfinite(r["t"]) and r["x"] is not None and 0 <= r["x"] <= links[r["link"]]["length"]:
            found = (r["link"], -r["x"])
            trips[r["name"]][r["t"]] = min(trips[r["name"]].get(r["t"], found), found)

    def point(link, x):
        a, b = nodes[links[link]["start_node"]], nodes[links[link]["end_node"]]
        return tuple(p + (q - p) * x / links[link]["length"] for p, q in zip(a, b))

    expected = []
    for name, records in trips.items():
        times = sorted(records)
        for t, after in zip(times, [*times[1:], None]):
            link, x = records[t][0], -records[t][1]
            if t % 2 == 0:
                expected.append((t, name, *point(link, x)))
            if after is None or after - t > 5:
                continue
            link_2, x_2 = records[after][0], -records[after][1]
            rest = links[link]["length"] - x
            if link != link_2 and links[link]["end_node"] != links[link_2]["start_node"]:
                continue
            way = x_2 - x if link == link_2 else rest + x_2
            for frame in range(int(t) // 2 * 2 - 2, int(after) + 2, 2):
                if t < frame < after:
                    done = way * (frame - t) / (after - t)
                    over = link != link_2 and done > rest
                    expected.append((float(frame), name, *(point(link_2, done - rest) if over else point(link, x + done))))
    got = {(r[0], r[1]): tuple(r)[2:] for r in Q.platoon_map_positions(spark, folder).collect()}
    assert len(got) == len(expected)
    assert all(got[t, name] == pytest.approx((x, y), abs=1e-6) for t, name, x, y in expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_convoys(spark, data_root, folder_name):
    folder, routes = f"{data_root}/{folder_name}", collections.defaultdict(list)
    for r in Q.link_traversals(spark, folder).collect():
        routes[r["name"]].append((r["enter_t"], r["link"]))
    expected = []
    for a, b in itertools.combinations(sorted(routes), 2):
        one, two = sorted(routes[a]), sorted(routes[b])
        met = {(i, j) for i, (t, link) in enumerate(one) for j, (u, other) in enumerate(two) if link == other and abs(t - u) <= 10}
        for i, j in met:
            if (i - 1, j - 1) not in met:
                n = next(n for n in itertools.count() if (i + n, j + n) not in met)
                if n >= 4:
                    ends = one[i + n - 1], two[j + n - 1]
                    expected.append((a, b, one[i][1], ends[0][1], min(one[i][0], two[j][0]), max(e[0] for e in ends), n))
    assert bag(tuple(r) for r in Q.platoon_convoys(spark, folder).collect()) == bag(expected)


@FOLDERS
def test_frequent_route_parts(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    routes = [tuple(r["route"]) for r in Q.vehicle_routes(spark, folder).collect()]
    counts = collections.Counter()
    for route in routes:
        counts.update({route[i:j] for i in range(len(route)) for j in range(i + 2, len(route) + 1)})
    often = {p: n for p, n in counts.items() if n >= 2 and n >= 0.01 * len(routes)}
    inside = {(q, n) for p, n in often.items() for q in (p[1:], p[:-1])}
    expected = [(p, len(p), n, n / len(routes)) for p, n in often.items() if (p, n) not in inside]
    got = [(tuple(r[0]), *r[1:]) for r in Q.frequent_route_parts(spark, folder).collect()]
    assert got and (bag(got) == bag(expected) or close_rows(got, expected))


def test_route_parts_count_each_named_platoon_once(spark):
    from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA

    links = spark.createDataFrame([(x, *x, 100.0, 10.0, 0.2, 1, 0) for x in ("AB", "BA")], ROAD_LINK_SCHEMA)
    routes = {"p": ["AB", "BA", "AB", "BA"], "q": ["AB", "BA"], "r": ["AB"], None: ["AB", "BA"]}
    rows = [(name, 5, "A", "B", 5.0 * k, link, 1.0, 1.0, 9.0) for name, route in routes.items() for k, link in enumerate(route)]
    traj = spark.createDataFrame(rows * 2, TRAJECTORY_SCHEMA)
    assert [tuple(r) for r in patterns.frequent_route_parts(traj, links).collect()] == [(["AB", "BA"], 2, 2, 0.5)]
    assert patterns.frequent_route_parts(traj.limit(0), links).collect() == []


def test_route_parts_shuffle_no_routes(spark, sf0001):
    plan = Q.vehicle_routes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "link:string" in plan and not any(f in plan for f in ("dn:", "x:double", "s:double", "v:double"))
    routes = spark.createDataFrame([(["AB", "BA", "AB", "BA"],), (["AB"],)], "route array<string>")
    parts = patterns._stretches(routes, 2)
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.part for r in parts.collect()) == [["AB", "BA"], ["BA", "AB"]]


def test_divisions_are_the_cheapest():
    rng = random.Random(8)

    def cost(values, cuts, penalty):
        return penalty * len(cuts) + sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts))

    for case in range(150):
        n, level = rng.randint(1, 13), rng.choice([0, 1, 5])
        values = np.array([rng.choice([0, level]) + rng.choice([0, 0.5]) for _ in range(n)], dtype=float)
        penalty = rng.choice([0.3, 1.0, 4.0])
        choices = [c for k in range(n) for c in itertools.combinations(range(1, n), k)
                   if not k or all(b - a >= 3 for a, b in itertools.pairwise((0, *c, n)))]
        least = min(cost(values, c, penalty) for c in choices)
        expected = min((c for c in choices if cost(values, c, penalty) < least + 1e-9), key=lambda c: (len(c), c))
        assert tuple(patterns.divide(values, penalty)) == expected, (case, values, penalty)
    assert patterns.divide(np.full(500, 0.1), 0.01) == []


def test_planted_speed_shifts_are_found(spark):
    from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA

    rng = random.Random(1)
    links = spark.createDataFrame([(x, "A", "B", 100.0, 10.0, 0.2, 1, 0) for x in ("jam", "free")], ROAD_LINK_SCHEMA)
    rows = [("p", 5, "A", "B", 300.0 * w + k, link, 1.0, 1.0, (2.0 if link == "jam" and 10 <= w < 20 else 9.0) + rng.uniform(-1, 1))
            for w in range(30) for k in range(20) for link in ("jam", "free")]
    found = patterns.link_speed_shifts(spark.createDataFrame(rows, TRAJECTORY_SCHEMA), links).collect()
    assert sorted((r["link"], r["change_t"]) for r in found) == [("jam", 3000.0), ("jam", 6000.0)]
    assert all(abs(r["speed_before"] - r["speed_after"]) > 6 for r in found)
