"""Idempotent micro-batch outputs and their current-value views.

A streaming aggregate in update mode emits, per micro-batch, the current
values of the groups the batch changed. ``BatchTable`` stores each batch in
its own folder ``batch_id=N`` and overwrites that folder when the batch is
retried, so a retry replaces its own rows instead of adding copies. Reading
the table back and keeping, per key, the row of the highest batch id gives
the current value of every key (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchTable:
    """A table written one micro-batch at a time, one folder per batch id.

    ``fmt`` is a Spark batch format. For ``"mongodb"`` and other key-value
    stores, rows are written in append mode with ``_id`` built from the
    key and the batch id, so a retried batch replaces its own documents;
    that form needs the store's connector and was not exercised here.
    """

    def __init__(self, path: str, keys=("time", "link"), fmt: str = "parquet",
                 options: dict | None = None):
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.fmt = fmt
        self.options = dict(options or {})

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.fmt == "parquet":
            batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")
            return
        doc_id = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("␀")) for k in self.keys],
                             F.lit(str(int(batch_id))))
        out = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).withColumn("_id", doc_id)
        out.write.format(self.fmt).mode("append").options(**self.options).save()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every stored row with its ``batch_id`` as BIGINT."""
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, batch_id bigint")
        df = reader.parquet(self.path)
        return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_by_key(changelog: DataFrame, keys, values) -> DataFrame:
    """For each key (null a value of its own), the values of the row with the greatest batch_id.

    One aggregate with a partial step per map task; rows written twice for
    one batch and key are identical, so either may win.
    """
    keys, values = list(keys), list(values)
    best = F.max_by(F.struct(*values), F.col("batch_id"))
    return changelog.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_batch_rows(changelog: DataFrame, group_key: str) -> DataFrame:
    """The rows of each ``group_key`` value written by its most recent batch.

    Used where a batch re-emits every current row of a group, for example
    all sessions of a platoon; the window holds one group's rows only.
    """
    w = Window.partitionBy(group_key)
    return changelog.withColumn("_last", F.max("batch_id").over(w)).where(
        F.col("batch_id") == F.col("_last")
    ).drop("_last")
