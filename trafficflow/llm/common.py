"""Helpers shared by the corpus operators: staged tables, word patterns and prefix sums."""

from __future__ import annotations

import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trafficflow.session import shared_dir

#: The whitespace that separates words: space, tab, newline, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"

#: The folders of staged tables, by table.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_path(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps then reread a compact table instead of recomputing it, and an
    executor that is lost takes nothing with it. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.options(**options).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete staged tables that no later step reads, and let Spark free its shuffle files.

    Spark removes shuffle files once the driver has collected the plans that made
    them as garbage. A driver with memory to spare does so late, and in a job of many
    steps their files would pile up on the executors' disks.
    """
    jvm = tables[0].sparkSession.sparkContext._jvm
    conf = tables[0].sparkSession.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(conf).delete(path, True)
    gc.collect()
    jvm.System.gc()


def words(text: Column) -> Column:
    """The whitespace-separated words of a text; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def with_offsets(rows: DataFrame, group: str, rows_in_group: str, spread: str,
                 order: list[str], value: str, out: str, bucket_rows: int = 2000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by a bucket taken from the hash column ``spread``, then by
    ``order``. ``rows_in_group`` gives each group's row count, from which the
    number of buckets follows, so a group that holds most of the table is still
    summed by many tasks: only one row per bucket meets in the group's own window.
    """
    bucket = F.pmod(F.col(spread), F.ceil(F.col(rows_in_group) / F.lit(float(bucket_rows))))
    rows = rows.withColumn("_bucket", bucket)
    upto = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
        .select(group, "_bucket", F.coalesce(F.sum("_sum").over(upto), F.lit(0)).alias("_start"))
    )
    inside = W.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, "_bucket"])
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_start", "_inside")
    )


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns of ``docs``, and each whole row in ``row``.

    Columns formed beside them can't clash with the caller's; ``select("row.*")`` gives
    those back as they were.
    """
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    most: int) -> DataFrame:
    """About ``most`` labelled rows of ``docs`` at most, outside the held-out fold: ``text``, ``label``.

    The share of labelled ids to keep follows from their number, and a hash of
    the id decides, so the sample is the same in every run. As its size is
    bounded, the ids are sent to where the documents lie.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold)).groupBy(
        F.col("doc_id").alias("_id")).agg(F.max(label).alias("label"))
    share = int(min(1.0, most / max(1, known.count())) * 1_000_000)
    ids = known.where(F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1_000_000)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("text", "label")
