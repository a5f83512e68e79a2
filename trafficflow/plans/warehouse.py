"""The warehouse of a live run: clean records, quarantined messages and visits to road links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficflow.functions import decode_values
from trafficflow.operators.network import tag_road
from trafficflow.schema import RECORD_FIELDS, STATUS_TEXTS, TRAJECTORY_SCHEMA

_DECODED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()),
    *TRAJECTORY_SCHEMA.fields, T.StructField("on_road", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("usable", T.BooleanType())])
_VISITS = "name string, link string, first_t double, last_t double, records bigint, moving bigint, mean_speed double"


def _reason():
    """Why a decoded message can't be used; null if it can."""
    return (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("t").isNull() | ~(F.abs("t") < float("inf")), "no_time")
        .when(F.col("link").isNull() | ~(F.col("on_road") | F.col("link").isin(*STATUS_TEXTS)), "unknown_link")
    )


def load_live_run(messages: DataFrame, links: DataFrame, path: str) -> dict[str, int]:
    """Load all ``messages`` into the tables under ``path``; return how many were ``clean, copies, unusable``.

    Every message is decoded once and stored in ``decoded``, split by ``usable``. Unusable
    ones form the quarantine, with their bytes and the reason. Usable ones that agree in all
    nine fields give one row of ``clean``, which counts them in ``messages``. ``visits`` has a
    row per platoon and road link. Each table is replaced as a whole, so loading the same
    messages again changes nothing. An error is raised if the tables don't account for every message.
    """
    spark = messages.sparkSession
    rows = tag_road(messages.select("partition", "offset", "value", decode_values("value").alias("r")).select(
        "partition", "offset", "value", "r.*"), links).withColumn("reason", _reason())
    kept = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    rows.select("partition", "offset", kept, *RECORD_FIELDS, "on_road", "reason", F.isnull("reason").alias("usable")).write.mode(
        "overwrite").partitionBy("usable").parquet(f"{path}/decoded")
    _read_decoded(spark, path).where("usable").groupBy(*RECORD_FIELDS, "on_road").agg(F.count(F.lit(1)).alias("messages")).write.mode(
        "overwrite").parquet(f"{path}/clean")
    moving = (F.col("v") > 0) & ~F.isnan("v")
    read_clean(spark, path).where("on_road").groupBy("name", "link").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("records"),
        F.count_if(moving).alias("moving"), F.avg(F.when(moving, F.col("v"))).alias("mean_speed"),
    ).write.mode("overwrite").parquet(f"{path}/visits")
    clean, usable = read_clean(spark, path).agg(F.count(F.lit(1)), F.coalesce(F.sum("messages"), F.lit(0))).first()
    unusable, total = read_quarantine(spark, path).count(), messages.count()
    if usable + unusable != total:
        raise RuntimeError(f"{usable} usable and {unusable} unusable messages of {total}")
    return {"clean": clean, "copies": usable - clean, "unusable": unusable}


def _read_decoded(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DECODED).parquet(f"{path}/decoded")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The distinct usable records, whether each is on a road link, and from how many messages it comes."""
    return spark.read.parquet(f"{path}/clean")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Unusable messages: ``partition, offset, value, reason``."""
    return _read_decoded(spark, path).where("NOT usable").select("partition", "offset", "value", "reason")


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """One row per platoon and road link that it sent records from."""
    return spark.read.schema(_VISITS).parquet(f"{path}/visits")
