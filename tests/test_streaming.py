"""Streaming behaviour: late rows, restarts, retried batches, state and exactly-once outputs.

Every test stages made-up message files in its own new folder, one file per
micro-batch, and runs the queries with an ``availableNow`` trigger, reading
at most one file per micro-batch.
"""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from compare import bag
from trafficflow import sources
from trafficflow.session import run_dir
from trafficflow.streaming import consumer as C
from trafficflow.streaming import stateful as S
from trafficflow.streaming.changelog import BatchTable, latest_batch_rows, latest_by_key

ONCE = {"availableNow": True}


def _messages(spark, records, start_offset=0):
    rows = []
    for i, rec in enumerate(records):
        value = None if rec is None else bytearray((rec if isinstance(rec, str) else json.dumps(rec)).encode())
        rows.append((None, value, "traffic", 0, start_offset + i, None, 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int") \
        .withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


def _add_file(spark, topic, records, start_offset):
    _messages(spark, records, start_offset).coalesce(1).write.mode("append").parquet(topic)
    time.sleep(0.05)


def _rec(t, link, v, name="p1"):
    return {"name": name, "dn": 5, "orig": "N1", "dest": "W1", "t": t, "link": link, "x": 1.0, "s": 2.0, "v": v}


# The four micro-batches of the scenario: (t, link, v) triples, two of them late.
BATCHES = [
    [(5, "E1I4", 50), (5, "E1I4", 40), (5, "N1I1", 30)],
    [(10, "E1I4", 20), (10, "N1I1", 10)],
    [(5, "E1I4", 15)],
    [(5, "E1I4", 35)],
]


def _stats_run(spark, topic, out, table):
    stream = sources.message_stream(spark, topic, max_per_trigger=1)
    stats = C.link_stats(C.decode_stream(stream).select("t", "link", "v"))
    C.await_queries(spark, [C.start_changelog(stats, table, f"{out}/ck", ONCE)], timeout=300)


def test_changelog_with_late_rows_and_restarts(spark):
    out = run_dir(spark, "test-scenario")
    topic, table = f"{out}/topic", BatchTable(f"{out}/log")
    offset = 0
    _add_file(spark, topic, [_rec(*b) for b in BATCHES[0]], offset)
    offset += 3
    _add_file(spark, topic, [_rec(*b) for b in BATCHES[1]], offset)
    offset += 2
    _stats_run(spark, topic, out, table)
    for batch in BATCHES[2:]:
        _add_file(spark, topic, [_rec(*b) for b in batch], offset)
        offset += len(batch)
        _stats_run(spark, topic, out, table)
    log = table.read(spark, C.STATS_DDL)
    rows = {(r.batch_id, r.time, r.link): (r.vcount, r.vspeed) for r in log.collect()}
    assert rows == {
        (0, 5.0, "E1I4"): (2, 45.0), (0, 5.0, "N1I1"): (1, 30.0),
        (1, 10.0, "E1I4"): (1, 20.0), (1, 10.0, "N1I1"): (1, 10.0),
        (2, 5.0, "E1I4"): (3, 35.0), (3, 5.0, "E1I4"): (4, 35.0),
    }
    latest = latest_by_key(log, C.STATS_KEYS, C.STATS_VALUES)
    assert latest.count() == 4
    assert latest.agg(F.sum("vcount")).first()[0] == 7
    assert log.agg(F.sum("vcount")).first()[0] == 12


def test_retried_batch_replaces_its_rows(spark):
    out = run_dir(spark, "test-retry")
    table = BatchTable(f"{out}/log")
    batch = spark.createDataFrame([(5.0, "E1I4", 2, 45.0)], C.STATS_DDL)
    table.write(batch, 0)
    table.write(batch, 0)
    assert table.read(spark, C.STATS_DDL).count() == 1


def test_archive_is_exactly_once_across_restarts(spark):
    out = run_dir(spark, "test-archive")
    topic = f"{out}/topic"
    total = 0
    for k, batch in enumerate(BATCHES):
        records = [_rec(*b) for b in batch] + ["not json"]
        _add_file(spark, topic, records, total)
        total += len(records)
        stream = sources.message_stream(spark, topic, max_per_trigger=1)
        q = C.start_raw_archive(C.decode_stream(stream), f"{out}/archive", f"{out}/ck", trigger=ONCE)
        C.await_queries(spark, [q], timeout=300)
    archive = C.read_archive(spark, f"{out}/archive")
    assert archive.count() == total
    assert archive.where(F.col("name").isNull()).count() == len(BATCHES)


def test_watermark_closes_groups_and_drops_late_rows(spark):
    out = run_dir(spark, "test-watermark")
    topic = f"{out}/topic"
    offset = 0
    for batch in BATCHES:
        _add_file(spark, topic, [_rec(*b) for b in batch], offset)
        offset += len(batch)
    stream = sources.message_stream(spark, topic, max_per_trigger=1)
    stats = S.watermarked_link_stats(stream, "2 seconds")
    q = (stats.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start(f"{out}/final"))
    C.await_queries(spark, [q], timeout=300)
    rows = {(r.time, r.link): (r.vcount, r.vspeed) for r in spark.read.parquet(f"{out}/final").collect()}
    assert rows[(5.0, "N1I1")] == (1, 30.0)
    # Late rows are judged by the watermark before the last batch: the third batch's row
    # still counts, the fourth's does not.
    assert rows[(5.0, "E1I4")] == (3, 35.0)
    assert (10.0, "E1I4") not in rows


def test_dedup_counts_each_value_once(spark):
    out = run_dir(spark, "test-dedup")
    topic = f"{out}/topic"
    first = [_rec(5, "E1I4", 50), _rec(5, "E1I4", 40), None]
    _add_file(spark, topic, first, 0)
    _add_file(spark, topic, [_rec(5, "E1I4", 50), None], 3)
    stats = S.deduplicated_link_stats(sources.message_stream(spark, topic, max_per_trigger=1))
    table = BatchTable(f"{out}/log")
    C.await_queries(spark, [C.start_changelog(stats, table, f"{out}/ck", ONCE)], timeout=300)
    latest = latest_by_key(table.read(spark, C.STATS_DDL), C.STATS_KEYS, C.STATS_VALUES)
    assert bag(tuple(r) for r in latest.collect()) == bag([(5.0, "E1I4", 2, 45.0), (None, None, 1, None)])


def test_quarantine_split_is_complete(spark):
    out = run_dir(spark, "test-quarantine")
    topic = f"{out}/topic"
    _add_file(spark, topic, [_rec(5, "E1I4", 50), "not json", "", None, {"name": "x"}], 0)
    stream = sources.message_stream(spark, topic, max_per_trigger=1)
    split = S.QuarantineSplit(f"{out}/archive", f"{out}/quarantine")
    q = stream.writeStream.foreachBatch(split).option("checkpointLocation", f"{out}/ck").trigger(**ONCE).start()
    C.await_queries(spark, [q], timeout=300)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == ["empty", "missing_fields", "not_object", "null_value"]
    assert spark.read.parquet(f"{out}/archive").count() == 1


def test_sessions_merge_with_late_records(spark):
    out = run_dir(spark, "test-sessions")
    topic = f"{out}/topic"
    _add_file(spark, topic, [_rec(0, "a", 1), _rec(10, "a", 1), _rec(200, "a", 1), _rec(210, "a", 1)], 0)
    _add_file(spark, topic, [_rec(70, "a", 1), _rec(130, "a", 1), _rec(130, "a", 1), _rec(150, "a", 1)], 4)
    sessions = S.trip_sessions(sources.message_stream(spark, topic, max_per_trigger=1), 60.0)
    table = BatchTable(f"{out}/log", ("name",))
    C.await_queries(spark, [C.start_changelog(sessions, table, f"{out}/ck", ONCE)], timeout=300)
    log = table.read(spark, "name string, session_start double, session_end double, records bigint")
    final = latest_batch_rows(log, "name").drop("batch_id")
    assert [tuple(r) for r in final.collect()] == [("p1", 0.0, 210.0, 8)]


def test_merge_sessions_gap_is_inclusive():
    assert S.merge_sessions([0.0, 60.0, 121.0], [0.0, 60.0, 121.0], [1, 1, 1], 60.0) == (
        [0.0, 121.0], [60.0, 121.0], [2, 1])


def test_positions_ignore_late_messages(spark):
    out = run_dir(spark, "test-positions")
    topic = f"{out}/topic"
    _add_file(spark, topic, [_rec(20, "b", 3.0)], 0)
    _add_file(spark, topic, [_rec(10, "a", 1.0), _rec(20, "c", 4.0)], 1)
    positions = S.platoon_positions(sources.message_stream(spark, topic, max_per_trigger=1))
    table = BatchTable(f"{out}/log", ("name",))
    C.await_queries(spark, [C.start_changelog(positions, table, f"{out}/ck", ONCE)], timeout=300)
    log = table.read(spark, "name string, t double, link string, x double, s double, v double")
    latest = latest_by_key(log, ("name",), ("t", "link", "x", "s", "v")).collect()
    assert [(r.name, r.t, r.link) for r in latest] == [("p1", 20.0, "c")]


def _log_of(spark, name, files, job, keys, schema):
    """The changelog of a job that reads made-up records, one file per micro-batch."""
    out = run_dir(spark, name)
    offset = 0
    for records in files:
        _add_file(spark, f"{out}/topic", records, offset)
        offset += len(records)
    table = BatchTable(f"{out}/log", keys)
    rows = job(sources.message_stream(spark, f"{out}/topic", max_per_trigger=1))
    C.await_queries(spark, [C.start_changelog(rows, table, f"{out}/ck", ONCE)], timeout=300)
    return table.read(spark, schema)


def test_windows_are_revised_by_late_records(spark):
    files = [[_rec(5, "a", 50), _rec(59.5, "a", 10), _rec(60, "a", 30), _rec(None, "a", 99)], [_rec(30, "a", None)]]
    log = _log_of(spark, "test-windows", files, S.windowed_link_speed, ("window_start", "link"),
                  "window_start double, link string, vcount bigint, vspeed double")
    assert bag((r.batch_id, r.window_start, r.vcount, r.vspeed) for r in log.collect()) == bag([
        (0, 0.0, 2, 30.0), (0, 60.0, 1, 30.0), (1, 0.0, 3, 30.0)])


def test_alerts_are_raised_and_withdrawn(spark):
    links = spark.createDataFrame([("slow", 20.0), ("edge", 10.0)], "link string, free_flow_speed double")
    files = [
        # Four moving records are too few; a share of exactly 0.3 is no alert; unknown links don't count.
        [_rec(5, "slow", 5)] * 4 + [_rec(5, "slow", 0)] + [_rec(5, "edge", 3)] * 5 + [_rec(5, "trip_end", 1)] * 5,
        [_rec(50, "slow", 5)],
        [_rec(20, "slow", 50)],
    ]
    log = _log_of(spark, "test-alerts", files, lambda m: S.link_alert_windows(m, links), ("window_start", "link"),
                  "window_start double, link string, vcount bigint, vspeed double, speed_ratio double, alert boolean")
    assert bag((r.batch_id, r.link, r.vcount, r.speed_ratio, r.alert) for r in log.collect()) == bag([
        (0, "slow", 4, 0.25, False), (0, "edge", 5, 0.3, False), (1, "slow", 5, 0.25, True),
        (2, "slow", 6, 0.625, False)])


def test_distinct_platoons_are_counted_across_batches(spark):
    files = [[_rec(5, "a", 1, "p1"), _rec(6, "a", 1, "p1"), _rec(7, "a", 1, "p2"), _rec(7, "a", 1, None)],
             [_rec(3599, "a", 1, "p3"), _rec(3600, "a", 1, "p1")]]
    log = _log_of(spark, "test-distinct", files, S.distinct_platoons_approx, ("hour", "link"),
                  "hour int, link string, platoons bigint")
    assert bag((r.batch_id, r.hour, r.platoons) for r in log.collect()) == bag([(0, 0, 2), (1, 0, 3), (1, 1, 1)])


def test_console_prints_untruncated(spark, capfd):
    out = run_dir(spark, "test-console")
    topic = f"{out}/topic"
    long_link = "L" * 40
    _add_file(spark, topic, [_rec(5, long_link, 10.0)], 0)
    stats = C.link_stats(C.decode_stream(sources.message_stream(spark, topic)).select("t", "link", "v"))
    q = C.start_console(spark, stats, ONCE, record_to=f"{out}/printed")
    C.await_queries(spark, [q], timeout=300)
    assert long_link in capfd.readouterr().out
    assert C.read_stats_latest(spark, f"{out}/printed").count() == 1
    assert os.path.isdir(f"{out}/printed")


def test_paced_replay_resumes_without_loss_or_doubles(spark):
    from trafficflow.schema import RECORD_FIELDS, TRAJECTORY_SCHEMA
    from trafficflow.streaming import replay as R

    # Made-up trajectory rows: a repeated row, NaN, null and zero speeds,
    # and a time whose only row is stopped, which must get no step.
    rows = [
        ("p1", 5, "N1", "W1", 10.0, "L1", 1.0, 2.0, 3.0),
        ("p1", 5, "N1", "W1", 10.0, "L1", 1.0, 2.0, 3.0),
        ("p2", 5, "N1", "W1", 10.0, "L2", 4.0, 2.0, float("nan")),
        ("p2", 5, "N1", "W1", 15.0, "L2", 5.0, 2.0, None),
        ("p1", 5, "N1", "W1", 20.0, "L1", 6.0, 2.0, 0.0),
        ("p1", 5, "N1", "W1", 25.0, "L1", 7.0, 2.0, 4.5),
        ("p2", 5, "N1", "W1", 25.0, "L3", 8.0, 2.0, 1.5),
        ("p2", 5, "N1", "W1", 30.0, "L3", 9.0, 2.0, 2.5),
        ("p3", 5, "N2", "W2", 35.0, "L4", 1.0, 2.0, 8.0),
    ]
    traj = spark.createDataFrame(rows, TRAJECTORY_SCHEMA)
    out = run_dir(spark, "replay-test")
    kw = dict(staging_path=f"{out}/staging", topic_path=f"{out}/topic", pause=0.0)
    assert R.paced_replay(spark, traj, last_step=1, **kw) == 2
    assert R.paced_replay(spark, traj, restage=False, **kw) == 2
    assert R.paced_replay(spark, traj, restage=False, **kw) == 0
    got = [tuple(r) for r in R.read_published(spark, f"{out}/topic").collect()]
    moving = [r for r in rows if r[8] is not None and r[8] == r[8] and r[8] > 0]
    steps = {t: k for k, t in enumerate(sorted({r[4] for r in moving}))}
    expected = [r + (steps[r[4]],) for r in moving]
    assert bag(got) == bag(expected)
    assert R.read_published(spark, f"{out}/topic").columns == [*RECORD_FIELDS, "step"]


def test_stream_statistics_decode_only_what_they_count(spark, odd):
    messages = sources.read_messages(spark, sources.table_path(odd, "messages"))
    plan = C.stream_stats(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(v,DoubleType" in plan and "StructField(orig," not in plan
