"""The warehouse of a live run against plain loops over the decoded messages."""

from __future__ import annotations

import collections
import math

import pytest

from compare import bag, close_rows
from trafficflow import queries as Q
from trafficflow.operators.messages import decode_records
from trafficflow.plans import warehouse
from trafficflow.schema import STATUS_TEXTS
from trafficflow.session import run_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_tables_of_a_live_run(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    messages, links, path = Q._messages(spark, folder), Q._links(spark, folder), run_dir(spark, "warehouse")
    roads = {r["link"] for r in links.collect()}
    values = {(r["partition"], r["offset"]): r["value"] for r in messages.collect()}
    clean, bad, visits = set(), [], collections.defaultdict(list)
    for place, offset, *record in decode_records(messages).collect():
        name, t, link = record[0], record[4], record[5]
        reason = ("no_name" if name is None else "no_time" if t is None or not math.isfinite(t)
                  else "unknown_link" if link not in roads and link not in STATUS_TEXTS else None)
        if reason:
            bad.append((place, offset, values[place, offset], reason))
        else:
            clean.add(tuple("NaN" if x != x else x for x in record))
    for name, *_, t, link, _, _, v in clean:
        if link in roads:
            visits[name, link].append((t, v))
    expected = []
    for key, rows in visits.items():
        times, speeds = [t for t, _ in rows], [v for _, v in rows if v not in (None, "NaN") and v > 0]
        expected.append((*key, min(times), max(times), len(rows), len(speeds), sum(speeds) / len(speeds) if speeds else None))

    counts = warehouse.load_live_run(messages, links, path)
    assert counts == {"clean": len(clean), "copies": len(values) - len(bad) - len(clean), "unusable": len(bad)}
    assert bag(warehouse.read_quarantine(spark, path).collect()) == bag(bad)
    assert close_rows([tuple(r) for r in warehouse.read_visits(spark, path).collect()], expected)
    assert warehouse.load_live_run(messages, links, path) == counts
    assert close_rows([tuple(r) for r in warehouse.read_visits(spark, path).collect()], expected)


def test_no_messages(spark, odd):
    path = run_dir(spark, "warehouse")
    counts = warehouse.load_live_run(Q._messages(spark, odd).where("false"), Q._links(spark, odd), path)
    assert counts == {"clean": 0, "copies": 0, "unusable": 0}
    assert warehouse.read_visits(spark, path).count() == warehouse.read_quarantine(spark, path).count() == 0
