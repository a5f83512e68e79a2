"""The command line, the order of bulk publishing, and the options given to outside stores."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from trafficflow import __main__ as cli
from trafficflow import sources
from trafficflow.schema import TRAJECTORY_SCHEMA
from trafficflow.session import run_dir
from trafficflow.streaming import consumer as C
from trafficflow.streaming import replay as R
from trafficflow.streaming.changelog import BatchTable


class Recorder:
    """Stands in for a Spark reader or session and keeps the format and options it is given."""

    def __init__(self):
        self.seen = {}
        self.read = self.readStream = self

    def format(self, name):
        self.seen["format"] = name
        return self

    def option(self, key, value):
        self.seen[key] = value
        return self

    def load(self):
        return self.seen


@pytest.fixture
def traj(spark):
    # Made-up rows: 40 times with two moving platoons and a stopped one.
    rows = [(f"p{k}", 5, "N1", "W1", float(t), "L1", 1.0, 2.0, float(k)) for t in range(40) for k in range(3)]
    return spark.createDataFrame(rows, TRAJECTORY_SCHEMA)


@pytest.fixture
def saved(monkeypatch):
    """What writers are told, in place of writing."""
    calls = []
    monkeypatch.setattr(DataFrameWriter, "format", lambda w, name: calls.append({"format": name}) or w)
    monkeypatch.setattr(DataFrameWriter, "options", lambda w, **o: calls[-1].update(o) or w)
    monkeypatch.setattr(DataFrameWriter, "save", lambda w: calls[-1].update(columns=w._df.columns))
    return calls


def test_kafka_readers_get_topic_and_offsets():
    brokers = {"kafka.bootstrap.servers": "host:1", "subscribe": "feed"}
    assert sources.message_stream(Recorder(), fmt="kafka", max_per_trigger=9, options=brokers) == {
        "format": "kafka", "startingOffsets": "latest", "maxOffsetsPerTrigger": "9", **brokers}
    got = sources.read_messages(Recorder(), fmt="kafka", starting_offsets={0: 5}, options=brokers, envelope=True)
    assert got == {"format": "kafka", "startingOffsets": '{"feed": {"0": 5}}', "endingOffsets": "latest", **brokers}


def test_kafka_writer_gets_keys_and_values_only(spark, traj, saved):
    R.publish_bulk(spark, traj, kafka_options={"kafka.bootstrap.servers": "host:1", "topic": "feed"})
    assert saved == [{"format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "feed",
                      "columns": ["key", "value"]}]


def test_store_writer_gets_an_id_per_key_and_batch(spark, saved):
    batch = spark.createDataFrame([(5.0, "L1", 2, 45.0)], C.STATS_DDL)
    BatchTable("", C.STATS_KEYS, "mongodb", {"collection": "stats"}).write(batch, 3)
    assert saved == [{"format": "mongodb", "collection": "stats", "columns": [*batch.columns, "batch_id", "_id"]}]


def test_bulk_files_appear_in_step_order(spark, traj):
    out = run_dir(spark, "bulk")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        R.publish_bulk(spark, traj, topic_path=f"{out}/topic", staging_path=f"{out}/staging")
    finally:
        spark.conf.set(adaptive, "true")
    files = sorted(glob.glob(f"{out}/topic/*.parquet"), key=lambda f: os.stat(f).st_mtime_ns)
    steps = [s for f in files for s in pq.read_table(f, columns=["step"]).column("step").to_pylist()]
    assert len(files) > 1 and steps == [k for k in range(40) for _ in range(2)]


def test_replay_and_consume_commands(spark, traj, monkeypatch):
    out = run_dir(spark, "commands")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    traj.write.parquet(f"{out}/log")
    replay = ["replay", "--trajectories", f"{out}/log", "--staging", f"{out}/staging",
              "--topic-folder", f"{out}/topic", "--pause", "0"]
    cli.main([*replay, "--last-step", "4"])
    assert R.read_published(spark, f"{out}/topic").count() == 10
    cli.main([*replay, "--resume"])
    cli.main(["consume", "--topic-folder", f"{out}/topic", "--archive", f"{out}/archive", "--statistics",
              f"{out}/stats", "--checkpoints", f"{out}/checkpoints", "--available-now"])
    assert C.read_archive(spark, f"{out}/archive").count() == 80
    assert C.read_stats_latest(spark, f"{out}/stats").count() == 40
