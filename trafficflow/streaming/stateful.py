"""Stateful streaming operators beyond the consumer's running link statistics.

Each function turns a stream of messages (Kafka envelope columns) into a
streaming DataFrame and, where the output is written per micro-batch, a
batch writer. All of them keep their state in the state store of the
query's checkpoint, so they resume after a restart.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from trafficflow.functions import classify_message, hour_of, is_moving, is_number, slot_of
from trafficflow.operators.link_stats import link_stats
from trafficflow.streaming.changelog import BatchTable
from trafficflow.streaming.consumer import decode_stream

# The session updater runs in Python workers. Pickling this module's
# functions by value ships their code with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def watermarked_link_stats(messages: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Final link statistics per exact (t, link) with bounded state.

    Event time is the simulation time t read as seconds. A group is emitted
    once, in append mode, when the watermark (the greatest t seen minus
    ``delay``) passes it; its state is then dropped. Records later than the
    watermark are dropped, and records with null or NaN t have no event time
    and are left out.
    """
    rec = decode_stream(messages).where(is_number("t")).select(
        "t", "link", "v", F.timestamp_seconds("t").alias("event_time")
    )
    return (
        rec.withWatermark("event_time", delay)
        .groupBy("event_time", "t", "link")
        .agg(F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed"))
        .select(F.col("t").alias("time"), "link", "vcount", "vspeed")
    )


def deduplicated_link_stats(messages: DataFrame) -> DataFrame:
    """Running link statistics counting each distinct message value once.

    The deduplication state holds the SHA-256 of every value seen, across
    micro-batches and restarts; a null value counts as one value.
    """
    distinct = messages.select("value", F.sha2("value", 256).alias("_sha")).dropDuplicates(["_sha"])
    return link_stats(decode_stream(distinct).select("t", "link", "v"))


class QuarantineSplit:
    """Batch writer sending usable records to the archive and other messages to quarantine.

    Both outputs of one micro-batch are written from one classified,
    persisted batch into folders named by the batch id, so every message
    lands in exactly one output and a retried batch replaces its own rows.
    """

    def __init__(self, archive_path: str, quarantine_path: str):
        self.archive = BatchTable(archive_path)
        self.quarantine = BatchTable(quarantine_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = batch.select(
            "partition", "offset", "value", classify_message("value").alias("reason")
        ).persist()
        try:
            ok = classified.where(F.col("reason") == "ok")
            self.archive.write(decode_stream(ok, keep=()), batch_id)
            self.quarantine.write(classified.where(F.col("reason") != "ok"), batch_id)
        finally:
            classified.unpersist()


def windowed_link_speed(messages: DataFrame, width: float = 60.0) -> DataFrame:
    """Running statistics per (window_start, link) over fixed windows of simulation time.

    No watermark: a late record revises its window.
    """
    rec = decode_stream(messages).where(is_number("t"))
    return rec.groupBy(slot_of("t", width).alias("window_start"), "link").agg(
        F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed")
    )


def link_alert_windows(messages: DataFrame, links: DataFrame, width: float = 60.0,
                       min_records: int = 5, ratio: float = 0.3) -> DataFrame:
    """Running moving-speed statistics of road links per window, flagged as alerts.

    The stream is joined with the static road network, which Spark
    broadcasts when it is small. A window is an alert while it has at
    least ``min_records`` records and a mean speed below ``ratio`` times the
    free-flow speed; each emitted version carries the flag.
    """
    rec = decode_stream(messages).where(is_number("t") & is_moving("v"))
    on_road = rec.join(links.select("link", "free_flow_speed"), "link")
    stats = on_road.groupBy(slot_of("t", width).alias("window_start"), "link").agg(
        F.count(F.lit(1)).alias("vcount"),
        F.avg("v").alias("vspeed"),
        F.first("free_flow_speed").alias("_ffs"),
    )
    speed_ratio = F.col("vspeed") / F.col("_ffs")
    return stats.select(
        "window_start", "link", "vcount", "vspeed", speed_ratio.alias("speed_ratio"),
        ((F.col("vcount") >= min_records) & (speed_ratio < F.lit(ratio))).alias("alert"),
    )


def platoon_positions(messages: DataFrame) -> DataFrame:
    """Each platoon's latest record: greatest t, then greatest (timestamp, partition, offset).

    The running maximum of one struct per name is the whole state; a late
    message with a smaller t never replaces it.
    """
    rec = decode_stream(messages, keep=("timestamp", "partition", "offset")).where(
        F.col("name").isNotNull() & is_number("t")
    )
    latest = rec.groupBy("name").agg(
        F.max(F.struct("t", "timestamp", "partition", "offset", "link", "x", "s", "v")).alias("_p")
    )
    return latest.select("name", *[F.col(f"_p.{c}").alias(c) for c in ("t", "link", "x", "s", "v")])


def arrival_times(messages: DataFrame, costs: DataFrame, links: DataFrame, paths: DataFrame) -> DataFrame:
    """Expected arrival of each platoon, renewed at every road link that it enters.

    The entry is the record of the platoon and link with the least t, then the least
    (timestamp, partition, offset), so late and repeated messages end in the same
    result; that record is the whole state. The rest of the trip takes the link's cost
    (``costs``: link, cost) for the way still to go on it, then the least travel time
    from its end (``paths``: orig, dest, cost). Unknown positions and destinations that
    can't be reached give null.
    """
    rec = decode_stream(messages, keep=("timestamp", "partition", "offset")).where(
        F.col("name").isNotNull() & (F.abs("t") < float("inf")))
    entry = F.min(F.struct("t", "timestamp", "partition", "offset", "dest", "x"))
    entered = rec.join(links.select("link"), "link").groupBy("name", "link").agg(entry.alias("_e"))
    entered = entered.select("name", "link", "_e.t", "_e.dest", "_e.x")
    roads = links.join(costs.select("link", F.col("cost").alias("_own")), "link").select("link", "length", "_own", "end_node")
    rest = paths.select(F.col("orig").alias("end_node"), "dest", F.col("cost").alias("_rest"))
    ahead = F.when(F.col("end_node") == F.col("dest"), F.lit(0.0)).otherwise(F.col("_rest"))
    remaining = F.when(~F.isnan("x"), (1 - F.col("x") / F.col("length")) * F.col("_own") + ahead)
    return entered.join(roads, "link").join(rest, ["end_node", "dest"], "left").select(
        "name", "link", "t", "dest", remaining.alias("remaining_time"), (F.col("t") + remaining).alias("arrival"))


SESSION_OUTPUT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("session_start", T.DoubleType()),
    T.StructField("session_end", T.DoubleType()),
    T.StructField("records", T.LongType()),
])
SESSION_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.DoubleType())),
    T.StructField("ends", T.ArrayType(T.DoubleType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])


def merge_sessions(starts, ends, counts, gap: float):
    """Merge intervals (start, end, records) whose distance is at most ``gap``.

    Input need not be sorted and may overlap; the output is sorted.
    """
    items = sorted(zip(starts, ends, counts))
    out_s, out_e, out_c = [], [], []
    for s, e, c in items:
        if out_s and s - out_e[-1] <= gap:
            out_e[-1] = max(out_e[-1], e)
            out_c[-1] += c
        else:
            out_s.append(s)
            out_e.append(e)
            out_c.append(c)
    return out_s, out_e, out_c


def _session_updater(gap: float):
    def update(key, batches, state):
        name = key[0]
        starts, ends, counts = [], [], []
        if state.exists:
            s, e, c = state.get
            starts, ends, counts = list(s), list(e), list(c)
        for pdf in batches:
            grouped = pdf.groupby("t").size()
            starts.extend(grouped.index.tolist())
            ends.extend(grouped.index.tolist())
            counts.extend(int(n) for n in grouped.tolist())
        starts, ends, counts = merge_sessions(starts, ends, counts, gap)
        state.update((starts, ends, counts))
        yield pd.DataFrame({
            "name": [name] * len(starts),
            "session_start": starts,
            "session_end": ends,
            "records": counts,
        })

    return update


def trip_sessions(messages: DataFrame, gap: float = 60.0) -> DataFrame:
    """Activity sessions per platoon: records whose consecutive times are at most ``gap`` apart.

    State per platoon is its list of sessions. Each micro-batch re-emits all
    sessions of every platoon it touched, so late records that extend or
    merge sessions replace that platoon's earlier output. Only name and t
    reach Python, in Arrow batches per platoon.
    """
    rec = decode_stream(messages).where(F.col("name").isNotNull() & is_number("t"))
    per_t = rec.select("name", "t")
    return per_t.groupBy("name").applyInPandasWithState(
        _session_updater(gap), SESSION_OUTPUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )


def distinct_platoons_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Running HyperLogLog++ estimate of distinct platoons per (hour, link).

    The state per group is one sketch of fixed size, whatever the number of
    names.
    """
    rec = decode_stream(messages).where(
        F.col("name").isNotNull() & F.col("link").isNotNull() & is_number("t")
    )
    return rec.groupBy(hour_of("t").alias("hour"), "link").agg(
        F.approx_count_distinct("name", rsd).alias("platoons")
    )

