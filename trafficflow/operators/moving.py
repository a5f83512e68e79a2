"""The moving-vehicle filter and the producer's replay preparation.

The producer keeps only moving records, orders the distinct time steps and
replays one snapshot per step. These are the batch forms of those steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficflow.functions import is_moving
from trafficflow.operators.ranking import dense_steps
from trafficflow.schema import RECORD_FIELDS


def moving(traj: DataFrame) -> DataFrame:
    """Rows whose speed is above zero and not NaN; everything else is dropped."""
    return traj.where(is_moving("v"))


def snapshot_at(traj: DataFrame, t: float) -> DataFrame:
    """The moving rows at exactly time ``t``; no rounding or tolerance."""
    return moving(traj).where(F.col("t") == F.lit(float(t)))


def timeline(traj: DataFrame) -> DataFrame:
    """Distinct times of moving rows with their 0-based ascending step number."""
    times = moving(traj).select("t").where(F.col("t").isNotNull()).distinct()
    return dense_steps(times, "t").select("t", "step")


def with_steps(traj: DataFrame) -> DataFrame:
    """Moving rows with the step number of their time attached.

    The steps table has one row per distinct time; the join lets Spark pick
    a broadcast when its measured size is small and a shuffle join when not.
    """
    kept = moving(traj)
    return kept.join(timeline(traj), "t").select(*RECORD_FIELDS, "step")


def filter_audit(traj: DataFrame) -> DataFrame:
    """Row counts before and after the moving filter, in one pass."""
    return traj.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_moving("v")).alias("rows_after"),
    )


# Sort order of the preview: time first, then every other field.
PREVIEW_ORDER = ("t", "name", "link", "x", "s", "v", "dn", "orig", "dest")


def preview(traj: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in time order, numbered from 1.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a
    merge of n rows per partition; only those rows are numbered.
    """
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = traj.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row"), *RECORD_FIELDS
    )


def busiest_time_steps(traj: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` times with the most moving records: records, distinct platoons, mean speed."""
    per_t = moving(traj).groupBy("t").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("name").alias("platoons"),
        F.avg("v").alias("vspeed"),
    )
    order = [F.col("records").desc(), F.col("t").asc()]
    top = per_t.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "t", "records", "platoons", "vspeed",
    )


# Reference SQL over a view ``trajectories``, used by the tests.
MOVING_ROWS_SQL = """
SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v)
"""

SNAPSHOT_AT_3600_SQL = """
SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v) AND t = 3600.0
"""

TIMELINE_SQL = """
SELECT t, CAST(DENSE_RANK() OVER (ORDER BY t) - 1 AS BIGINT) AS step
FROM (SELECT DISTINCT t FROM trajectories WHERE v > 0 AND NOT isnan(v)) d
"""

FILTER_AUDIT_SQL = """
SELECT COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE v > 0 AND NOT isnan(v)) AS rows_after
FROM trajectories
"""

PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t NULLS FIRST, name NULLS FIRST, link NULLS FIRST,
         x NULLS FIRST, s NULLS FIRST, v NULLS FIRST, dn NULLS FIRST, orig NULLS FIRST,
         dest NULLS FIRST) AS INT) AS row,
       name, dn, orig, dest, t, link, x, s, v
FROM trajectories
ORDER BY t NULLS FIRST, name NULLS FIRST, link NULLS FIRST, x NULLS FIRST, s NULLS FIRST,
         v NULLS FIRST, dn NULLS FIRST, orig NULLS FIRST, dest NULLS FIRST
LIMIT 20
"""

BUSIEST_TIME_STEPS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY records DESC, t) AS INT) AS rank, t, records, platoons, vspeed
FROM (SELECT t, COUNT(*) AS records, COUNT(DISTINCT name) AS platoons, AVG(v) AS vspeed
      FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY t) g
ORDER BY records DESC, t LIMIT 10
"""

MOVING_ROWS_WITH_STEP_SQL = """
SELECT m.*, d.step
FROM (SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v)) m
JOIN (SELECT t, CAST(DENSE_RANK() OVER (ORDER BY t) - 1 AS BIGINT) AS step
      FROM (SELECT DISTINCT t FROM trajectories WHERE v > 0 AND NOT isnan(v)) u) d USING (t)
"""
