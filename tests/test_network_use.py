"""Turns, speed profiles, reachability and run comparison on a made-up three-node network."""

from __future__ import annotations

import pytest

from compare import bag
from trafficflow.operators import network_use as use
from trafficflow.operators import paths
from trafficflow.schema import ROAD_LINK_SCHEMA, TRAJECTORY_SCHEMA


def _rec(name, t, link, x=0.0, v=10.0, dn=5):
    return (name, dn, "A", "C", t, link, x, 1.0, v)


@pytest.fixture(scope="module")
def links(spark):
    rows = [("AB", "A", "B"), ("BA", "B", "A"), ("BC", "B", "C")]
    return spark.createDataFrame([(*r, 100.0, 10.0, 0.2, 1, 0) for r in rows], ROAD_LINK_SCHEMA)


@pytest.fixture(scope="module")
def traj(spark):
    rows = [
        _rec("p", 0.0, "AB", 10.0, 4.0), _rec("p", 0.0, "AB", 10.0, 4.0), _rec("p", 5.0, "AB", 60.0, 9.0),
        _rec("p", 10.0, "BC", 5.0, None), _rec("p", 15.0, "BC", 50.0, 2.0), _rec("p", 20.0, "trip_end"),
        _rec("q", 0.0, "AB", dn=None), _rec("q", 5.0, "BA", dn=None), _rec("q", 10.0, "AB", dn=None),
        # A row elsewhere between two links, and links that do not meet: no movements.
        _rec("r", 0.0, "AB"), _rec("r", 5.0, "unknown"), _rec("r", 10.0, "BC"),
        _rec("s", 0.0, "BC"), _rec("s", 5.0, "AB"),
    ]
    return spark.createDataFrame(rows, TRAJECTORY_SCHEMA)


def _rows(df):
    return bag(tuple(r) for r in df.collect())


def test_turning_movements(traj, links):
    assert _rows(use.turning_movements(traj, links)) == bag([
        (0, "B", "AB", "BC", 1, 5, 0.5), (0, "B", "AB", "BA", 1, 0, 0.5), (0, "A", "BA", "AB", 1, 0, 1.0)])


def test_speed_profile(traj, links):
    got = use.platoon_speed_profile(traj.where("name = 'p'"), links)
    assert _rows(got) == bag([
        ("p", 0.0, "AB", 10.0, 4.0, None), ("p", 5.0, "AB", 60.0, 9.0, 1.0),
        ("p", 10.0, "BC", 105.0, None, None), ("p", 15.0, "BC", 150.0, 2.0, None)])


def test_reachability(traj, links):
    nobody = traj.limit(0)
    own = [("A", "A", 0.0), ("B", "B", 0.0), ("C", "C", 0.0)]
    near = own + [("A", "B", 10.0), ("B", "A", 10.0), ("B", "C", 10.0)]
    assert _rows(paths.network_reachability(nobody, links, 9.0)) == bag(own)
    assert _rows(paths.network_reachability(nobody, links, 10.0)) == bag(near)
    assert _rows(paths.network_reachability(nobody, links, 20.0)) == bag(near + [("A", "C", 20.0)])


def test_compare_runs(spark, links):
    live = [_rec("p", 0.0, "AB", v=4.0)] * 2 + [_rec(None, 1.0, "AB", v=8.0), _rec("p", 0.0, "AB", v=0.0)]
    recorded = [_rec("p", 0.0, "AB", v=3.0), _rec("q", 9.0, "AB", v=3.0), _rec("q", 300.0, "BC", v=5.0),
                _rec("q", float("inf"), "BC"), _rec("q", 0.0, "unknown")]
    got = use.compare_runs(*[spark.createDataFrame(r, TRAJECTORY_SCHEMA) for r in (live, recorded)], links)
    assert _rows(got) == bag([(0.0, "AB", 1, 6.0, 2, 3.0, 2.0), (300.0, "BC", 0, None, 1, 5.0, None)])
