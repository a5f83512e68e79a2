"""Traffic jams and connected components against plain loops."""

from __future__ import annotations

import collections
import math
import random

import pytest

from compare import bag
from trafficflow import queries as Q
from trafficflow.operators.components import connected_components
from trafficflow.operators.jams import traffic_jams
from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA


def _regions(nodes, touching):
    """Sets of ``nodes`` connected by ``touching``, which gives the neighbours of a node."""
    left, out = set(nodes), []
    while left:
        region, todo = set(), [left.pop()]
        while todo:
            region.add(node := todo.pop())
            todo.extend(new := left & set(touching(node)))
            left -= new
        out.append(region)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_graphs_and_a_long_path(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(200)] + [(5, 5), edges[0], edges[0][::-1]]
    near = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(found) == sorted((n, min(r)) for r in _regions(near, near.get) for n in r)


def _brute_force_jams(rows, links):
    ends = {link[0]: (link[1], link[2]) for link in links}
    counts = collections.defaultdict(lambda: [0, 0])
    for r in {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}:
        t, link, v = r[4], r[5], r[8]
        if link in ends and isinstance(t, float) and isinstance(v, float) and v >= 0:
            counts[link, t // 60 * 60][0] += 1
            counts[link, t // 60 * 60][1] += v == 0
    jammed = {k: stopped for k, (n, stopped) in counts.items() if stopped and 4 * stopped >= n}

    def touching(node):
        link, minute = node
        start, end = ends[link]
        for other, (s, e) in ends.items():
            if (s == end or e == start) and not (s == end and e == start):
                yield other, minute
        yield from ((link, minute - 60), (link, minute + 60))

    out = []
    for region in _regions(jammed, touching):
        first = min((m, link) for link, m in region)
        out.append((*first, max(m for _, m in region) + 60, len({link for link, _ in region}), len(region),
                    sum(jammed[n] for n in region)))
    return out


def _stopped(link, minutes, v=0.0):
    return [(f"{link}{m}", 5, "A", "D", 60.0 * m, link, 1.0, 1.0, v) for m in minutes]


def test_jams_merge_and_split(spark):
    roads = [("AB", "A", "B"), ("BA", "B", "A"), ("BC", "B", "C"), ("CD", "C", "D")]
    links = spark.createDataFrame([(*r, 100.0, 10.0, 0.2, 1, 0) for r in roads], ROAD_LINK_SCHEMA)
    rows = (_stopped("AB", [0, 1, 2, 3]) + _stopped("CD", [0, 1, 2, 5])  # two jams, which merge over BC
            + _stopped("BC", [2]) + _stopped("BA", [3, 4])  # the other direction of AB stays apart
            + _stopped("BC", [7], 3.0) + _stopped("elsewhere", [2]) + [("x", 5, "A", "D", float("nan"), "AB", 1.0, 1.0, 0.0)])
    got = traffic_jams(spark.createDataFrame(rows + rows[:5], TRAJECTORY_SCHEMA), links)
    assert bag(tuple(r) for r in got.collect()) == bag(
        [(0.0, "AB", 240.0, 3, 8, 8), (300.0, "CD", 360.0, 1, 1, 1), (180.0, "BA", 300.0, 1, 2, 2)])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_jams_of_a_run(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = [tuple(r) for r in Q.trajectory_scan(spark, folder).collect()]
    links = [tuple(r) for r in Q._links(spark, folder).collect()]
    assert bag(tuple(r) for r in Q.traffic_jams(spark, folder).collect()) == bag(_brute_force_jams(rows, links))
