"""Signal cycles and plans, the trip time model and expected arrivals."""

from __future__ import annotations

import collections
import math

import pytest

from compare import assert_same, bag, close_rows
from trafficflow import queries as Q
from trafficflow import streaming_jobs as S
from trafficflow.operators import signals, trip_times
from trafficflow.operators.paths import link_costs
from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_signal_cycle_delay(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(Q.signal_cycle_delay(spark, folder), folder, signals.SIGNAL_CYCLE_DELAY_SQL)


def test_cycles_and_green_times_of_a_small_network(spark):
    links = spark.createDataFrame(
        [("AB", "A", "B", 100.0, 10.0, 0.2, 2, 0), ("CB", "C", "B", 100.0, 10.0, 0.2, 1, 1), ("BC", "B", "C", 100.0, 10.0, 0.2, 1, 0)],
        ROAD_LINK_SCHEMA)
    nodes = spark.createDataFrame([("A", [0.0]), ("B", [20.0, 40.0]), ("C", [])], "node string, signal array<double>")
    rows = [("p", 6, "A", "C", 59.0, "AB", 1.0, 1.0, 0.0), ("p", 6, "A", "C", 60.0, "AB", 1.0, 1.0, 0.0),
            ("p", 6, "A", "C", 65.0, "BC", 1.0, 1.0, 0.0), ("q", None, "C", "B", 61.0, "CB", 1.0, 1.0, 0.0),
            ("r", 1, "C", "B", 61.0, "CB", 1.0, 1.0, 2.0)]
    traj = spark.createDataFrame(rows, TRAJECTORY_SCHEMA)
    delay = signals.signal_cycle_delay(traj, links, nodes)
    assert bag(tuple(r) for r in delay.collect()) == bag(
        [("B", 0, 0, 0.0, 60.0, 1, 30.0), ("B", 0, 1, 60.0, 60.0, 1, 30.0), ("B", 1, 1, 60.0, 60.0, 1, 0.0)])
    plan = signals.signal_timing_plan(traj, links, nodes)
    assert bag(tuple(r) for r in plan.collect()) == bag([("B", 0, 0, 3.0, 20.0, 45.0), ("B", 0, 1, 1.0, 40.0, 15.0)])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_green_times_fill_the_cycle(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    cycle = {r["node"]: sum(r["signal"]) for r in Q._nodes(spark, folder).collect()}
    given = collections.Counter()
    for r in Q.signal_timing_plan(spark, folder).collect():
        given[r["node"], r["hour"]] += r["proposed_green"]
    assert given and all(math.isclose(green, cycle[node]) for (node, _), green in given.items())


def test_trip_times_beat_the_constant_and_use_no_later_rows(spark, sf001, tmp_path):
    traj, links = Q._traj(spark, sf001), Q._links(spark, sf001)
    rows = Q.trip_time_model(spark, sf001).collect()
    done = [r for r in rows if r["travel_time"] is not None]
    early = [r["travel_time"] for r in Q.platoon_trips(spark, sf001).where("finish < 5400 AND travel_time IS NOT NULL").collect()]
    mean = sum(early) / len(early)
    error = sum(abs(r["predicted"] - r["travel_time"]) for r in done) / len(done)
    assert error <= 0.5 * sum(abs(mean - r["travel_time"]) for r in done) / len(done)

    changed = traj.selectExpr("name", "dn", "orig", "dest", "t", "link", "x", "s", "if(t >= 5400, 0, v) AS v").where(
        "t < 5400 OR t % 10 = 0")
    trips = trip_times.later_trips(traj, links)
    assert trip_times.train(changed, links, f"{tmp_path}/model")
    again = {r["name"]: r["predicted"] for r in trip_times.predict(trips, f"{tmp_path}/model").collect()}
    assert again == pytest.approx({r["name"]: r["predicted"] for r in rows})
    report = trip_times.prediction_error(trip_times.predict(trips, f"{tmp_path}/model"), spark, f"{tmp_path}/model").first()
    assert report["trips"] == len(done) and report["mean_error"] == pytest.approx(error) and report["constant_error"] > 2 * error


def test_a_model_without_finished_trips(spark, sf001, tmp_path):
    traj, links = Q._traj(spark, sf001), Q._links(spark, sf001)
    assert not trip_times.train(traj.where("link <> 'trip_end'"), links, f"{tmp_path}/model")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_arrival_times_equal_plain_loops(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    links = {r["link"]: r for r in Q._links(spark, folder).collect()}
    cost = {r["link"]: r["cost"] for r in link_costs(Q._traj(spark, folder), Q._links(spark, folder)).collect()}
    least = {(r["orig"], r["dest"]): r["travel_time"] for r in Q.shortest_travel_times(spark, folder).collect()}
    first = {}
    records = Q.decode_messages(spark, folder).join(spark.read.parquet(f"{folder}/messages.parquet").select(
        "partition", "offset", "timestamp"), ["partition", "offset"])
    for r in records.collect():
        if r["name"] is not None and r["link"] in links and r["t"] is not None and math.isfinite(r["t"]):
            rank = (r["t"], r["timestamp"], r["partition"], r["offset"])
            if (r["name"], r["link"]) not in first or rank < first[r["name"], r["link"]][0]:
                first[r["name"], r["link"]] = rank, r["dest"], r["x"]
    expected = []
    for (name, link), ((t, *_), dest, x) in first.items():
        road = links[link]
        ahead = 0.0 if road["end_node"] == dest else least.get((road["end_node"], dest))
        rest = None
        if x is not None and not math.isnan(x) and ahead is not None:
            rest = (1 - x / road["length"]) * cost[link] + ahead
        expected.append((name, link, t, dest, rest, None if rest is None else t + rest))
    got = [tuple(r) for r in S.stream_arrival_times(spark, folder).collect()]
    assert bag(got) == bag(expected) or close_rows(got, expected)
