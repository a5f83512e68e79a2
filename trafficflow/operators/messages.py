"""Message-level operators: encoding, decoding and topic health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import classify_message, decode_values, encode_records
from trafficflow.operators.moving import moving


def encode_messages(traj: DataFrame) -> DataFrame:
    """Moving rows with ``value``: the row as one UTF-8 JSON message."""
    return encode_records(moving(traj))


def decode_records(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """The nine record fields decoded from ``value``, next to the ``keep`` columns."""
    return messages.select(*keep, decode_values("value").alias("_r")).select(*keep, "_r.*")


def encode_decode_roundtrip(traj: DataFrame) -> DataFrame:
    """Every row encoded and decoded again; equal to the input as a multiset."""
    return decode_records(encode_records(traj), keep=())


def decode_failure_report(messages: DataFrame) -> DataFrame:
    """Message count per decode class."""
    return messages.groupBy(classify_message("value").alias("class")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def message_backlog(messages: DataFrame) -> DataFrame:
    """Per partition: messages, offset and publish-time ranges, null values and payload bytes."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )


def late_message_report(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per partition: considered messages, late ones and the largest lag in simulation time.

    A message is late when its t is below the greatest t of earlier offsets
    in its partition. The running maximum is a prefix scan, done in two
    levels so that no task holds a whole topic partition: offsets are cut
    into blocks of ``block``; the maximum of all earlier blocks comes from a
    window over one row per block, and the running maximum inside a block
    from a window over that block only. Both read the decoded times from a
    checkpoint, so that every message is decoded once.
    """
    rec = messages.select(
        "partition", "offset", decode_values("value", ("t",))["t"].alias("t")
    ).where(F.col("t").isNotNull() & ~F.isnan("t")).checkpoint()
    rec = rec.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    per_block = rec.groupBy("partition", "_blk").agg(F.max("t").alias("_bmax"))
    before = per_block.select(
        "partition", "_blk",
        F.max("_bmax").over(
            Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prior"),
    )
    inside = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rec.join(before, ["partition", "_blk"]).select(
        "partition", "t",
        F.greatest(F.max("t").over(inside), F.col("_prior")).alias("_seen"),
    )
    lag = F.when(F.col("t") < F.col("_seen"), F.col("_seen") - F.col("t"))
    return scanned.groupBy("partition").agg(
        F.count(F.lit(1)).alias("considered"),
        F.count(lag).alias("late"),
        F.max(lag).alias("max_lag"),
    )



# Reference SQL over a view ``messages``, used by the tests.
MESSAGE_SCAN_SQL = """
SELECT "partition", "offset", "timestamp", value FROM messages
"""

MESSAGE_BACKLOG_SQL = """
SELECT "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS bytes
FROM messages GROUP BY "partition"
"""
