"""Prepares the documents of a folder for training, stage by stage.

Quality rules drop junk, one document of every near-duplicate group stays,
documents with benchmark passages go, sources are mixed to their weights, and the
rest is dealt to shards. Each stage works on all that the one before it kept. Extra
columns may have any names; all stages but the last hand them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import set_apart, staged, table
from trafficflow.llm.decontamination import find_contamination
from trafficflow.llm.mixing import mix_sources
from trafficflow.llm.near_duplicates import near_duplicates
from trafficflow.llm.quality_rules import good_documents
from trafficflow.llm.sharding import assign_shards


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = ids.select(F.col("doc_id").alias("gone"))
    return set_apart(docs, "doc_id").join(gone, F.col("doc_id") == F.col("gone"), "left_anti").select("row.*")


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep; one without text goes."""
    return good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group; rows without an id all stay."""
    return _without(docs, near_duplicates(docs, width=5, percent=80).where("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a benchmark window; rows without an id all stay."""
    return _without(docs, find_contamination(docs, table(spark, folder, "benchmark")).where(F.size("hits") > 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it, 0 to 2 times; rows without words or id go."""
    times = F.round(F.try_divide("taken", "size")).cast("int")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max(times).alias("times")).where("times > 0")
    found = set_apart(docs, "doc_id").join(taken, F.col("doc_id") == F.col("id"))
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def deal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard of every row and its place there."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("sharding", deal),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
