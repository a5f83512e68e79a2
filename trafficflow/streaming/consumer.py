"""The consumer: one decoded message stream feeding three streaming queries.

1. The raw archive: every decoded record appended to a table, exactly once
   through the file sink's commit log and the query's checkpoint.
2. The statistics changelog: running count and mean speed per exact
   (t, link), in update mode, each micro-batch's changed groups written
   with their batch id by an idempotent batch writer.
3. The console: the same statistics printed in full each micro-batch.

The archive and the changelog keep checkpoints in the shared checkpoint
folder, so a restarted consumer resumes its offsets and aggregation state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trafficflow.functions import decode_values
from trafficflow.operators.link_stats import link_stats
from trafficflow.schema import RECORD_FIELDS, TRAJECTORY_SCHEMA
from trafficflow.session import run_dir
from trafficflow.streaming.changelog import BatchTable, latest_by_key

STATS_KEYS = ("time", "link")
STATS_VALUES = ("vcount", "vspeed")
STATS_DDL = "time double, link string, vcount bigint, vspeed double"


def decode_stream(messages: DataFrame, keep=()) -> DataFrame:
    """The nine record fields decoded from each message, next to envelope columns ``keep``."""
    return messages.select(*keep, decode_values("value").alias("_r")).select(*keep, "_r.*")


def stream_stats(messages: DataFrame) -> DataFrame:
    """Running count and mean speed per exact (t, link) of the stream.

    Only the three fields that count are decoded, as Spark cannot prune the others.
    """
    return link_stats(messages.select(decode_values("value", ("t", "link", "v")).alias("_r")).select("_r.*"))


def _trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``."""
    return writer.trigger(**trigger) if trigger else writer


def start_raw_archive(records: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                      trigger: dict | None = None, options: dict | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Append every decoded record to the archive at ``path`` (or a store given by ``fmt``)."""
    writer = (
        records.select(*RECORD_FIELDS).writeStream.outputMode("append").format(fmt)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, trigger)
    return writer.start(path) if fmt in ("parquet", "json", "orc") else writer.start()


def start_changelog(stats: DataFrame, table: BatchTable, checkpoint: str,
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Write each micro-batch's changed groups of an update-mode aggregate to ``table``."""
    writer = (
        stats.writeStream.outputMode("update").foreachBatch(table)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


class ConsolePrinter:
    """Batch writer that prints every row of a batch in full and can keep what it printed.

    Rows come to the driver one partition at a time, so a large batch is
    printed whole without being held there.
    """

    def __init__(self, table: BatchTable | None = None):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}\n|{'|'.join(batch.columns)}|")
        for row in batch.toLocalIterator():
            print(f"|{'|'.join(str(value) for value in row)}|")
        if self.table is not None:
            self.table.write(batch, batch_id)
        batch.unpersist()


def start_console(spark: SparkSession, stats: DataFrame, trigger: dict | None = None,
                  record_to: str | None = None, name: str | None = None) -> StreamingQuery:
    """Print the changed groups of every micro-batch with cell values in full.

    The query keeps no checkpoint to resume from: each start uses a new,
    empty folder under the shared checkpoint folder, so a restart begins
    with empty state. ``record_to`` also stores each printed batch there
    for later inspection.
    """
    printer = ConsolePrinter(BatchTable(record_to, STATS_KEYS) if record_to else None)
    writer = stats.writeStream.outputMode("update").foreachBatch(printer).option(
        "checkpointLocation", run_dir(spark, "console-checkpoint"))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def read_stats_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current (time, link) statistics from a changelog: the row of the highest batch id."""
    changelog = BatchTable(path, STATS_KEYS).read(spark, STATS_DDL)
    return latest_by_key(changelog, STATS_KEYS, STATS_VALUES)


def await_queries(spark: SparkSession, queries: list[StreamingQuery], timeout: float | None = None,
                  any_end: bool = False) -> None:
    """Wait for the queries to end and raise the first failure as soon as it happens.

    With ``any_end`` the wait returns as soon as one query ends, as a
    long-running consumer does. Queries still running then are stopped.
    """
    end = None if timeout is None else time.monotonic() + timeout
    try:
        while active := [q for q in queries if q.isActive]:
            if any(q.exception() is not None for q in queries) or any_end and len(active) < len(queries):
                break
            if end is not None and time.monotonic() > end:
                raise TimeoutError(f"streaming query {active[0].name or active[0].id} did not finish in {timeout} s")
            time.sleep(0.1)
    finally:
        failures = [q.exception() for q in queries if q.exception() is not None]
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
    if failures:
        raise RuntimeError(f"streaming query failed: {failures[0]}")


def start_consumer(spark: SparkSession, messages: DataFrame, archive_path: str, changelog_path: str,
                   checkpoint_root: str, trigger: dict | None = None, console: bool = True,
                   console_record_to: str | None = None, archive_fmt: str = "parquet",
                   changelog_fmt: str = "parquet", archive_options: dict | None = None,
                   changelog_options: dict | None = None) -> list[StreamingQuery]:
    """Start the archive, changelog and console queries over one stream definition."""
    records = decode_stream(messages)
    stats = link_stats(records.select("t", "link", "v"))
    queries = [
        start_raw_archive(records, archive_path, f"{checkpoint_root}/raw", fmt=archive_fmt,
                          trigger=trigger, options=archive_options),
        start_changelog(stats, BatchTable(changelog_path, STATS_KEYS, changelog_fmt, changelog_options),
                        f"{checkpoint_root}/stats", trigger=trigger),
    ]
    if console:
        queries.append(start_console(spark, stats, trigger=trigger, record_to=console_record_to))
    return queries


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive read back with the record schema."""
    return spark.read.schema(TRAJECTORY_SCHEMA).parquet(path)
