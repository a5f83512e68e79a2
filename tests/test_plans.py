"""Physical plans: filters reach the scan, one shuffle per aggregate, no Python in hot paths."""

from __future__ import annotations

import re

import pytest

from trafficflow import queries as Q
from trafficflow import session
from trafficflow.operators import paths


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_stats_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(Q.link_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(v), GreaterThan(v,0.0)" in plan
    assert "ReadSchema: struct<t:double,link:string,v:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan


def test_no_python_in_batch_jobs(spark, sf001):
    for job in (Q.link_stats, Q.decode_messages, Q.encode_messages, Q.link_traversals,
                Q.platoon_trips, Q.validate_trajectories, Q.late_message_report):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_usual_messages_are_parsed_as_they_are(spark, sf001):
    # Only the stricter way for unusual messages rewrites them, by patterns.
    assert not re.search(r"(?<!regexp_)replace\(", _plan(Q.decode_messages(spark, sf001)))


def test_traversals_shuffle_once_by_name(spark, sf001):
    plan = _plan(Q.link_traversals(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(name" in exchanges[0]


def test_snapshot_filter_is_pushed(spark, sf001):
    plan = _plan(Q.snapshot_at(spark, sf001))
    assert "EqualTo(t,3600.0)" in plan


# Jobs over each platoon's series, with the number of sorts by platoon that they need.
SERIES_JOBS = {
    "link_traversals": 1,
    "vehicle_routes": 1,
    "turning_movements": 2,
    "od_route_shares": 1,
    "link_travel_times": 1,
    "link_vehicle_distance": 1,
    "signal_timing_plan": 2,
    "top_routes": 1,
}


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_series_jobs_sort_few_rows_at_a_time(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    nodes = [line.lstrip("*() +-:0123456789") for line in plan.split("== Initial Plan ==")[0].splitlines()]
    assert sum(node.startswith("Sort [name") for node in nodes) == SERIES_JOBS[name]
    assert "SortAggregate" not in plan


def test_series_partitions_are_not_merged(spark, sf001):
    assert Q.link_traversals(spark, sf001).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


# Jobs whose tasks must hold no more of a longer log.
LONG_LOG_JOBS = {
    "vehicle_routes": Q.vehicle_routes,
    "turning_movements": Q.turning_movements,
    "od_route_shares": Q.od_route_shares,
    "link_costs": lambda spark, folder: paths.link_costs(Q._traj(spark, folder), Q._links(spark, folder)),
    "link_travel_times": Q.link_travel_times,
    "link_vehicle_distance": Q.link_vehicle_distance,
    "signal_timing_plan": Q.signal_timing_plan,
    "top_routes": Q.top_routes,
}


@pytest.mark.parametrize("name", LONG_LOG_JOBS)
def test_longer_logs_get_more_partitions(spark, sf001, name, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    needed = -(-Q.trajectory_scan(spark, sf001).count() // 1000)
    assert needed > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(LONG_LOG_JOBS[name](spark, sf001))
    assert re.search(rf"Exchange hashpartitioning\(name#\d+, {needed}\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("name", ["platoon_speed_profile", "trajectory_gaps"])
def test_jobs_in_time_order_hold_no_table_of_rows(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "Aggregate" not in plan


def test_trips_reduce_the_log_before_they_sort(spark, sf001):
    before_shuffle = _plan(Q.platoon_trips(spark, sf001)).rsplit("Exchange hashpartitioning", 1)[1]
    assert "HashAggregate" in before_shuffle and "SortAggregate" not in before_shuffle


def test_convoys_compare_whole_stretches(spark, sf001):
    assert "Join [links#" in _plan(Q.platoon_convoys(spark, sf001))
