"""A Parquet table with one current row per key, changed batch by batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "batch_id bigint, part int, version bigint"


class KeyedTable:
    """Rows keyed by ``keys`` (null a value of its own), merged in by batch id.

    Keys are dealt by hash to ``parts``; choose as many as keep a part small enough to
    rewrite. A batch rewrites only the parts its keys fall into, into a new version
    folder, and takes effect when its entry in ``commits`` is written. The retry of a
    batch that died earlier writes the same version again; a committed batch id is
    skipped. Versions that no part uses any more stay on disk.

    ``combine`` maps a value column to the aggregate that merges its stored and its new
    row; without it, the new row's value replaces the stored one.
    """

    def __init__(self, path: str, schema: str, keys, combine: dict[str, Column] | None = None, parts: int = 8):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine or {}
        self.parts = parts

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], _COMMITS)

    def _versions(self, spark: SparkSession) -> dict[int, int]:
        """The current version of every part that has rows."""
        newest = self._commits(spark).where("part IS NOT NULL").groupBy("part").agg(F.max("version"))
        return {part: version for part, version in newest.collect()}

    def _read(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/version={v}/part={p}" for p, v in sorted(versions.items())]
        return spark.read.schema(self.schema).parquet(*folders)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, one per key."""
        return self._read(spark, self._versions(spark))

    def merge(self, rows: DataFrame, batch_id: int) -> bool:
        """Merge ``rows``, at most one per key; False if this batch id was merged before."""
        spark = rows.sparkSession
        if not self._commits(spark).where(F.col("batch_id") == int(batch_id)).isEmpty():
            return False
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")
        columns = self._read(spark, {}).columns
        rows = rows.select(*columns).persist()
        try:
            touched = {r[0] for r in rows.select(part).distinct().collect()}
            versions = self._versions(spark)
            version = max(versions.values(), default=-1) + 1
            stored = self._read(spark, {p: v for p, v in versions.items() if p in touched})
            both = stored.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
            values = [self.combine.get(c, F.max_by(c, "_new")).alias(c) for c in columns if c not in self.keys]
            merged = both.groupBy(*self.keys).agg(*values).select(*columns, part)
            if touched:
                merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(
                    f"{self.path}/rows/version={version}")
        finally:
            rows.unpersist()
        commit = [(int(batch_id), p, version) for p in sorted(touched)] or [(int(batch_id), None, None)]
        spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)
