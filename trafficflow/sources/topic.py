"""The message topic, read in batch or as a stream.

A topic is either a Kafka topic (``fmt="kafka"``, which needs the Kafka
connector on the class path) or a folder of message files at rest with the
Kafka source's envelope columns. Both forms give the same columns, so the
decoding and statistics code does not know which one it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.schema import MESSAGE_SCHEMA

ENVELOPE = ("partition", "offset", "timestamp", "value")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can follow, in any store that Spark reads.

    A file stream source watches folders. To follow a single file it is
    given a glob that matches exactly that file, which also keeps the
    source from treating the file as a partition root.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_file = store.exists(place) and store.getFileStatus(place).isFile()
    return f"{path[:-1]}[{path[-1]}]" if is_file else path


def _offset_filter(starting_offsets) -> Column | None:
    """Rows at or after the start of their partition."""
    if starting_offsets in (None, "earliest"):
        return None
    if starting_offsets == "latest":
        return F.lit(False)
    if isinstance(starting_offsets, dict):
        cond = None
        for part, start in starting_offsets.items():
            if start == -2:
                term = F.col("partition") == int(part)
            elif start == -1:
                continue
            else:
                term = (F.col("partition") == int(part)) & (F.col("offset") >= int(start))
            cond = term if cond is None else (cond | term)
        return cond if cond is not None else F.lit(False)
    raise ValueError(f"unsupported starting offsets: {starting_offsets!r}")


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  starting_offsets="earliest", options: dict | None = None,
                  envelope: bool = False) -> DataFrame:
    """Bounded read of the topic from the given starting offsets to its current end.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping of
    partition to first offset, where -2 means earliest and -1 latest as in
    Kafka. A bounded read from ``latest`` returns no rows. The result keeps
    partition, offset, timestamp and value, or the whole envelope when
    ``envelope`` is true.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka")
        opts = dict(options or {})
        if isinstance(starting_offsets, dict):
            import json

            topic = opts.get("subscribe") or opts.get("topic")
            opts["startingOffsets"] = json.dumps({topic: {str(k): v for k, v in starting_offsets.items()}})
        else:
            opts["startingOffsets"] = starting_offsets or "earliest"
        opts.setdefault("endingOffsets", "latest")
        for key, value in opts.items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        df = spark.read.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {})).load(path)
        cond = _offset_filter(starting_offsets)
        if cond is not None:
            df = df.where(cond)
    return df if envelope else df.select(*ENVELOPE)


def message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   starting_offsets: str = "latest", max_per_trigger: int | None = None,
                   options: dict | None = None) -> DataFrame:
    """The topic as an unbounded stream with the Kafka envelope columns.

    For Kafka, ``starting_offsets`` applies only to a query's first run;
    later runs continue from their checkpoint. ``max_per_trigger`` caps a
    micro-batch: offsets for Kafka, files for a folder. A folder has no
    latest position, so every file present at the first run is read.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting_offsets)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(stream_path(spark, path))
