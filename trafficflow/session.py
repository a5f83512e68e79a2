"""Session construction and the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# How many rows of a log one task sorts; each takes about 200 bytes of its memory.
ROWS_PER_TASK = 1_000_000


def build_session(app: str = "trafficflow", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew handling splits a hot partition of a join. Timestamps
    are read and shown in UTC. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder under the system
    temporary folder is taken and set, so tests and single-machine runs work
    without configuration. On a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="trafficflow-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job, under the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once to a new folder under ``folder`` and read back.

    Loops use it in place of ``checkpoint()``, which carries what is known of all
    earlier columns along, so that planning takes longer every round.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as the session sets for shuffles, or more.

    Rows of a log shrink many times over in a shuffle. Partitions that Spark merges by
    their size there would hold more rows than one task can sort in memory. A long log gets
    a partition for every ``ROWS_PER_TASK`` rows; counting a table at rest only reads its footers.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // ROWS_PER_TASK)), *keys)
