"""Stored tables: the hour-partitioned trajectory store and merged link statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficflow.functions import hour_of
from trafficflow.operators.moving import moving
from trafficflow.operators.quality import classify_rows
from trafficflow.plans.keyed_table import KeyedTable
from trafficflow.schema import RECORD_FIELDS, TRAJECTORY_SCHEMA

_STORE_SCHEMA = T.StructType(TRAJECTORY_SCHEMA.fields + [T.StructField("hour", T.IntegerType(), True)])


def write_partitioned_store(traj: DataFrame, path: str) -> None:
    """Write every row to ``path`` as Parquet partitioned by simulation hour.

    Rows are clustered by hour before the write, so an hour has few files, while
    adaptive execution splits an hour with many rows over several tasks. The write replaces the whole table, so running the load
    again over the same input leaves the same table.
    """
    with_hour = traj.select(*RECORD_FIELDS, hour_of("t").alias("hour"))
    (
        with_hour.hint("rebalance", "hour")
        .write.mode("overwrite")
        .partitionBy("hour")
        .parquet(path)
    )


def read_partitioned_store(spark: SparkSession, path: str, hours=None) -> DataFrame:
    """The stored table; with ``hours``, only those partitions are listed and read."""
    df = spark.read.schema(_STORE_SCHEMA).parquet(path)
    if hours is not None:
        df = df.where(F.col("hour").isin([int(h) for h in hours]))
    return df.select(*RECORD_FIELDS, "hour")


def link_stats_table(path: str) -> KeyedTable:
    """A table of link statistics whose merges add counts and weigh mean speeds by them."""
    total = F.sum("vcount")
    speed = F.when(F.count(F.lit(1)) == 1, F.max("vspeed")).otherwise(F.sum(F.col("vspeed") * F.col("vcount")) / total)
    return KeyedTable(path, "time double, link string, vcount bigint, vspeed double", ("time", "link"),
                      {"vcount": total, "vspeed": speed})


def merge_in_slices(spark: SparkSession, traj: DataFrame, path: str, slices: int = 4) -> DataFrame:
    """Merge the log's statistics slice by slice into a table at ``path`` and return it.

    Slices are cut by platoon, as feeds from several sources would be, so they share
    times and links. One pass over the log gives the statistics of all slices.
    """
    slice_id = F.pmod(F.xxhash64("name"), F.lit(slices)).cast("int").alias("slice")
    stats = moving(traj).groupBy(slice_id, F.col("t").alias("time"), "link").agg(
        F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed"))
    stats.write.mode("overwrite").partitionBy("slice").parquet(f"{path}/slices")
    stored = spark.read.schema("time double, link string, vcount bigint, vspeed double, slice int").parquet(
        f"{path}/slices")
    table = link_stats_table(f"{path}/merged")
    for k in range(slices):
        table.merge(stored.where(F.col("slice") == k), k)
    return table.read(spark)


def run_validation(traj: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Write the log to ``path``, split into valid and quarantined rows; return counts per reason.

    The rows are classified and written once. The counts are taken from the stored
    reasons, one small column.
    """
    rows = classify_rows(traj, links).withColumn("valid", F.col("reason").isNull())
    rows.write.mode("overwrite").partitionBy("valid").parquet(path)
    stored = _validated(traj.sparkSession, path)
    return stored.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def _validated(spark: SparkSession, path: str) -> DataFrame:
    reason, valid = T.StructField("reason", T.StringType()), T.StructField("valid", T.BooleanType())
    return spark.read.schema(T.StructType([*TRAJECTORY_SCHEMA.fields, reason, valid])).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a validated log; only their files are read."""
    return _validated(spark, path).where("valid").select(*RECORD_FIELDS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a validated log, each with its ``reason``."""
    return _validated(spark, path).where("NOT valid").select(*RECORD_FIELDS, "reason")
