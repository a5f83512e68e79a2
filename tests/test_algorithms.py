"""Distributed algorithms against brute-force versions on small inputs built here."""

from __future__ import annotations

import collections
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trafficflow.operators import link_stats as ls
from trafficflow.operators import messages as msg
from trafficflow.operators import trips
from trafficflow.operators.paths import all_pairs_least_cost
from trafficflow.operators.ranking import dense_steps


def _floyd(nodes, edges):
    best = {}
    for s, d, c in edges:
        if s != d and ((s, d) not in best or (c, 1) < best[(s, d)]):
            best[(s, d)] = (c, 1)
    for k in nodes:
        for i in nodes:
            if (i, k) not in best:
                continue
            for j in nodes:
                if i == j or (k, j) not in best:
                    continue
                c = best[(i, k)][0] + best[(k, j)][0]
                h = best[(i, k)][1] + best[(k, j)][1]
                if (i, j) not in best or (round(c, 6), h) < (round(best[(i, j)][0], 6), best[(i, j)][1]):
                    best[(i, j)] = (c, h)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_all_pairs_least_cost(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i}" for i in range(12)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes), float(rnd.choice([1, 2, 3, 5]))) for _ in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string, cost double")
    got = {(r.orig, r.dest): (r.cost, r.hops) for r in all_pairs_least_cost(df).collect()}
    expected = _floyd(nodes, edges)
    assert set(got) == set(expected)
    for key, (c, h) in expected.items():
        assert math.isclose(got[key][0], c) and got[key][1] == h, key


def test_dense_steps(spark):
    values = [float(v) for v in random.Random(7).sample(range(10_000), 500)]
    df = spark.createDataFrame([(v,) for v in values], "t double").repartition(5)
    got = {r.t: r.step for r in dense_steps(df, "t").collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


def _late_brute(path):
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    import json

    rows = collections.defaultdict(list)
    for p, o, v in zip(table["partition"], table["offset"], table["value"]):
        try:
            obj = json.loads(v.decode("utf-8", errors="replace")) if v else None
        except ValueError:
            obj = None
        t = obj.get("t") if isinstance(obj, dict) else None
        if isinstance(t, (int, float)) and not isinstance(t, bool) and not math.isnan(t):
            rows[p].append((o, float(t)))
    out = {}
    for p, items in rows.items():
        seen, late, lag = None, 0, None
        for _, t in sorted(items):
            if seen is not None and t < seen:
                late += 1
                lag = max(lag or 0.0, seen - t)
            seen = t if seen is None else max(seen, t)
        out[p] = (len(items), late, lag)
    return out


@pytest.mark.parametrize("block", [1 << 20, 97])
def test_late_message_report(spark, sf001, block):
    path = f"{sf001}/messages.parquet"
    got = {r.partition: (r.considered, r.late, r.max_lag)
           for r in msg.late_message_report(spark.read.parquet(path), block).collect()}
    assert got == _late_brute(path)


def _nearest_rank(values, p):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values, 1):
        if i * 1000 >= n * round(p * 1000):
            return v


def test_approx_quantiles_within_rank_error(spark, sf001):
    traj = spark.read.parquet(f"{sf001}/trajectories.parquet")
    moving = traj.where((F.col("v") > 0) & ~F.isnan("v")).select("link", "v").collect()
    per = collections.defaultdict(list)
    for r in moving:
        per[r.link].append(r.v)
    for r in ls.link_speed_quantiles_approx(traj).collect():
        vals = per[r.link]
        assert r.n == len(vals)
        assert _nearest_rank(vals, 0.49) <= r.p50 <= _nearest_rank(vals, 0.51)
        assert _nearest_rank(vals, 0.84) <= r.p85 <= _nearest_rank(vals, 0.86)


def test_approx_distinct_within_five_percent(spark, sf001):
    traj = spark.read.parquet(f"{sf001}/trajectories.parquet")
    exact = {(r.hour, r.link): r.platoons for r in ls.distinct_platoons_per_link(traj).collect()}
    approx = {(r.hour, r.link): r.platoons for r in ls.distinct_platoons_per_link_approx(traj).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(1, round(0.05 * n)), key


def test_od_quantiles_within_rank_error(spark, sf001):
    traj = spark.read.parquet(f"{sf001}/trajectories.parquet")
    links = spark.read.parquet(f"{sf001}/road_links.parquet")
    ended = trips.platoon_trips(traj, links).where(
        (F.col("status") == "ended") & F.col("travel_time").isNotNull()).collect()
    per = collections.defaultdict(list)
    for r in ended:
        per[(r.orig, r.dest)].append(r.travel_time)
    for r in trips.od_travel_time_quantiles_approx(traj, links).collect():
        vals = per[(r.orig, r.dest)]
        assert r.trips == len(vals)
        assert _nearest_rank(vals, 0.49) <= r.p50 <= _nearest_rank(vals, 0.51)
        assert _nearest_rank(vals, 0.89) <= r.p90 <= _nearest_rank(vals, 0.91)


def test_forecast_uses_recent_windows_only(spark):
    from trafficflow.operators.link_stats import link_speed_forecast
    from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA

    rows = [("p", 5, "A", "B", t, "L1", 1.0, 2.0, v) for t, v in [(0.0, 2.0), (300.0, 4.0), (6000.0, 9.0)]]
    links = spark.createDataFrame([("L1", "A", "B", 100.0, 8.0, 0.2, 1, 0)], ROAD_LINK_SCHEMA)
    got = link_speed_forecast(spark.createDataFrame(rows, TRAJECTORY_SCHEMA), links)
    assert sorted((r.window_start, r.forecast_vspeed, r.actual_vspeed) for r in got.collect()) == [
        (300.0, 2.0, 4.0), (600.0, 3.0, None), (6300.0, 8.0, None)]


def test_percentiles_rank_speeds_within_a_band(spark):
    from trafficflow.operators.link_stats import link_speed_percentiles
    from trafficflow.schema import TRAJECTORY_SCHEMA

    # Made-up speeds that mostly differ beyond the second decimal.
    speeds = [5.0 + k / 100000 for k in range(900)] + [7.25] * 99 + [1e9]
    rows = [("p", 5, "A", "B", 0.0, "L1", 1.0, 2.0, v) for v in speeds] + [("p", 5, "A", "B", 0.0, None, 1.0, 2.0, 3.0)]
    got = link_speed_percentiles(spark.createDataFrame(rows, TRAJECTORY_SCHEMA), (0.5, 0.85, 0.9, 1.0), tuple("abcd"))
    assert {tuple(r) for r in got.collect()} == {
        ("L1", 1000, speeds[499], speeds[849], speeds[899], 1e9), (None, 1, 3.0, 3.0, 3.0, 3.0)}
