"""The producer: publish moving trajectory records as JSON messages, step by step.

Steps are the distinct times of moving rows in ascending order, numbered
from 0 without a single-task sort. Messages are encoded and stored by step
first, so each release reads only its own partition folder.

Two ways to publish:

- ``publish_bulk`` writes every message in one distributed job. For a folder, the
  files are then moved into it in ascending order of their steps. A Kafka topic gets
  them as tasks finish; where it needs strict step order, use ``paced_replay``
  without a pause.
- ``paced_replay`` releases one step per write, in ascending order, pausing
  between releases, as a live replay does. It resumes after a stop at the
  first step not fully released.

A topic is a Kafka topic (``kafka_options`` with ``kafka.bootstrap.servers``
and ``topic``; needs the Kafka connector) or a folder of Parquet files with
the message envelope. In the folder form every file also carries the
step, so the folder itself records which steps are released: a step's
files appear together when its write job commits.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficflow.functions import encode_record
from trafficflow.operators.moving import filter_audit, with_steps
from trafficflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS, TRAJECTORY_SCHEMA
from trafficflow.operators.messages import decode_records

# Topic written when none is given; the name the message table carries.
DEFAULT_TOPIC = "traffic_feed"
_FOLDER_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("step", T.LongType(), True)])


def encode_steps(rows: DataFrame) -> DataFrame:
    """Each row's JSON message value, with its ``step``."""
    return rows.select(
        encode_record(TRAJECTORY_SCHEMA).cast("binary").alias("value"),
        F.col("step").cast("long").alias("step"),
    )


def with_envelope(encoded: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyless messages with the envelope columns around encoded ``value`` and ``step``.

    Offsets and partitions are assigned by the broker; the folder form
    leaves the offset null and uses the writing task as partition.
    """
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.col("step"),
    )


def to_messages(rows: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyless messages with the envelope columns, one per row, plus ``step``."""
    return with_envelope(encode_steps(rows), topic)


def _write(messages: DataFrame, topic_path: str | None, kafka_options: dict | None) -> None:
    if kafka_options:
        (
            messages.select("key", "value")
            .write.format("kafka").options(**kafka_options).save()
        )
    else:
        messages.write.mode("append").parquet(topic_path)


def publish_bulk(spark: SparkSession, traj: DataFrame, topic_path: str | None = None,
                 staging_path: str | None = None, kafka_options: dict | None = None,
                 topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every moving row as one message in a single job; returns the filter audit.

    Rows are range-partitioned on (step, name, x) and sorted by step inside
    each task, so each task's output is in step order and task i's steps
    precede task i + 1's. Range bounds come from a sample, so a step or
    platoon holding a large share of the rows is split over several tasks.
    A folder topic needs a new ``staging_path`` on the same file system: files are
    written there and appear in the topic one by one, in step order.
    """
    if not kafka_options and not staging_path:
        raise ValueError("a folder topic needs a staging folder")
    audit = filter_audit(traj).first()
    print(f"moving filter: {audit['rows_before']} -> {audit['rows_after']} rows")
    rows = with_steps(traj).repartitionByRange("step", "name", "x").sortWithinPartitions("step")
    _write(to_messages(rows, topic), staging_path, kafka_options)
    if not kafka_options:
        _release_files(spark, staging_path, topic_path)
    return spark.createDataFrame([audit])


def _release_files(spark: SparkSession, staging_path: str, topic_path: str) -> None:
    """Move the files of a finished write into a folder topic in the order of their tasks.

    File streams read in order of modification time, so each file gets a later one.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    source, target = path(staging_path), path(topic_path)
    files = source.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(target)
    parts = [s.getPath() for s in files.listStatus(source) if s.getPath().getName().startswith("part-")]
    now = int(time.time() * 1000) - len(parts)
    for k, part in enumerate(sorted(parts, key=lambda p: int(p.getName().split("-")[1]))):
        files.setTimes(part, now + k, -1)
        if not files.rename(part, path(target, part.getName())):
            raise OSError(f"{part.getName()} could not be released into {topic_path}")


def stage_steps(traj: DataFrame, staging_path: str, topic: str = DEFAULT_TOPIC) -> int:
    """Store the moving rows' messages partitioned by step; returns the number of steps.

    Messages are encoded here, in one distributed job, so that a release
    only moves its step's folder. The path must be new. Range partitioning on
    (step, name, x) keeps most steps within one task, so one file, while a
    step holding a large share of the rows is split over several tasks.
    """
    encoded = encode_steps(with_steps(traj).repartitionByRange("step", "name", "x"))
    with_envelope(encoded, topic).write.partitionBy("step").parquet(staging_path)
    last = traj.sparkSession.read.parquet(staging_path).agg(F.max("step")).first()[0]
    return 0 if last is None else int(last) + 1


def released_steps(spark: SparkSession, topic_path: str | None, ledger_path: str | None) -> int:
    """Number of leading steps already released (the next step to release)."""
    try:
        if ledger_path:
            top = spark.read.schema("step bigint").parquet(ledger_path).agg(F.max("step")).first()[0]
        else:
            top = spark.read.schema("step bigint").parquet(topic_path).agg(F.max("step")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return 0
        raise
    return 0 if top is None else int(top) + 1


def release_step(spark: SparkSession, staging_path: str, topic_path: str, step: int) -> None:
    """Move one staged step into a folder topic, so that it appears there all at once.

    File streams read in order of modification time, which is therefore set to
    the time of the release. On an object store the move is a copy, and readers
    may see part of a step.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    source, target = path(f"{staging_path}/step={step}"), path(f"{topic_path}/step={step}")
    files = source.getFileSystem(context._jsc.hadoopConfiguration())
    now = int(time.time() * 1000)
    for status in files.listStatus(source):
        files.setTimes(status.getPath(), now, -1)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"step {step} could not be released into {topic_path}")


def paced_replay(spark: SparkSession, traj: DataFrame, staging_path: str,
                 topic_path: str | None = None, kafka_options: dict | None = None,
                 ledger_path: str | None = None, pause: float = 1.0,
                 first_step: int | None = None, last_step: int | None = None,
                 topic: str = DEFAULT_TOPIC, restage: bool = True) -> int:
    """Release the moving rows step by step, in ascending order, ``pause`` seconds apart.

    A restart (``restage=False`` keeps the stored steps) continues at the
    first step not fully released. A failed write fails the job. Returns the
    number of steps released by this call.
    """
    if kafka_options and not ledger_path:
        raise ValueError("a Kafka replay needs a ledger folder to resume from")
    audit = filter_audit(traj).first()
    print(f"moving filter: {audit['rows_before']} -> {audit['rows_after']} rows")
    if restage:
        steps = stage_steps(traj, staging_path, topic)
    else:
        steps = released_steps(spark, staging_path, None)
    start = max(released_steps(spark, topic_path, ledger_path), first_step or 0)
    stop = steps if last_step is None else min(steps, last_step + 1)
    staged = spark.read.parquet(staging_path) if kafka_options and start < stop else None
    done = 0
    for step in range(start, stop):
        if kafka_options:
            _write(staged.where(F.col("step") == step), None, kafka_options)
        else:
            release_step(spark, staging_path, topic_path, step)
        if ledger_path:
            spark.createDataFrame([(step,)], "step bigint").write.mode("append").parquet(ledger_path)
        done += 1
        if pause > 0 and step + 1 < stop:
            time.sleep(pause)
    return done


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages of a folder topic decoded into the nine fields, with their step."""
    msgs = spark.read.schema(_FOLDER_SCHEMA).parquet(topic_path)
    return decode_records(msgs, keep=("step",)).select(*RECORD_FIELDS, "step")
