"""Data-quality checks of the trajectory log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficflow.operators.network import tag_road
from trafficflow.schema import RECORD_FIELDS, STATUS_TEXTS, TRAJECTORY_SCHEMA
from trafficflow.session import spread

# Quarantine reasons, in the order they are tested.
REASONS = ("missing_key", "missing_link", "unknown_link", "bad_speed", "duplicate")


def classify_rows(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Every row with ``reason``, the first quarantine reason that applies, or null.

    Equal rows are counted by one aggregate and written out again: of c copies
    with no other reason, one is valid and c - 1 are marked ``duplicate``. The log
    is read once and no window spans all copies.
    """
    tagged = tag_road(traj, links)
    reason = (
        F.when(F.col("name").isNull() | F.col("t").isNull() | F.isnan("t"), F.lit("missing_key"))
        .when(F.col("link").isNull(), F.lit("missing_link"))
        .when(~F.col("on_road") & ~F.col("link").isin(*STATUS_TEXTS), F.lit("unknown_link"))
        .when(F.col("on_road") & (F.col("v").isNull() | F.isnan("v")), F.lit("bad_speed"))
    )
    copies = tagged.select(*RECORD_FIELDS, reason.alias("_reason")).groupBy(*RECORD_FIELDS, "_reason").agg(
        F.count(F.lit(1)).cast("int").alias("_copies"))
    reasons = F.when(F.col("_reason").isNotNull(), F.array_repeat("_reason", F.col("_copies"))).otherwise(
        F.concat(F.array(F.lit(None).cast("string")), F.array_repeat(F.lit("duplicate"), F.col("_copies") - 1)))
    return copies.select(*RECORD_FIELDS, F.explode(reasons).alias("reason"))


def quarantined(traj: DataFrame, links: DataFrame) -> DataFrame:
    """The rows that fail validation, unchanged, with their reason."""
    return classify_rows(traj, links).where(F.col("reason").isNotNull())


def trajectory_quality_report(traj: DataFrame) -> DataFrame:
    """Rows, nulls, NaN and negative values for every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in TRAJECTORY_SCHEMA.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        is_double = isinstance(field.dataType, T.DoubleType)
        is_text = isinstance(field.dataType, T.StringType)
        aggs.append((F.count_if(F.isnan(c)) if is_double else F.lit(0).cast("long")).alias(f"{field.name}__nans"))
        aggs.append((F.lit(0).cast("long") if is_text else F.count_if(c < 0)).alias(f"{field.name}__neg"))
    wide = traj.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col("rows").alias("rows"),
            F.col(f"{f.name}__nulls").alias("nulls"),
            F.col(f"{f.name}__nans").alias("nans"),
            F.col(f"{f.name}__neg").alias("negatives"),
        )
        for f in TRAJECTORY_SCHEMA.fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def duplicate_records(traj: DataFrame) -> DataFrame:
    """(name, t) pairs with two or more rows, with the number of different rows among them."""
    keyed = traj.where(F.col("name").isNotNull() & F.col("t").isNotNull())
    return (
        keyed.groupBy("name", "t")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct(*RECORD_FIELDS)).alias("distinct_rows"),
        )
        .where(F.col("copies") >= 2)
    )


def trajectory_gaps(traj: DataFrame, step: float = 5.0) -> DataFrame:
    """Consecutive distinct times of a platoon further apart than ``step``.

    Repeated times stand side by side in time order, so only the last of them has a
    later time next to it and nothing has to be made distinct before.
    """
    times = traj.where(F.col("name").isNotNull() & F.col("t").isNotNull() & ~F.isnan("t")).select("name", "t")
    w = Window.partitionBy("name").orderBy("t")
    nxt = spread(times, "name").select("name", F.col("t").alias("gap_start"), F.lead("t").over(w).alias("gap_end"))
    return nxt.where(F.col("gap_end") > F.col("gap_start")).select(
        "name", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap")
    ).where(F.col("gap") > F.lit(float(step)))


# Reference SQL over views ``trajectories`` and ``road_links``, used by the tests.
VALIDATE_TRAJECTORIES_SQL = """
WITH r AS (
  SELECT t0.*,
         CASE WHEN name IS NULL OR t IS NULL OR isnan(t) THEN 'missing_key'
              WHEN t0.link IS NULL THEN 'missing_link'
              WHEN l.link IS NULL AND t0.link NOT IN ('waiting_at_origin', 'trip_end', 'trip_aborted')
                THEN 'unknown_link'
              WHEN l.link IS NOT NULL AND (v IS NULL OR isnan(v)) THEN 'bad_speed' END AS reason
  FROM trajectories t0 LEFT JOIN road_links l ON l.link = t0.link),
d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name, dn, orig, dest, t, link, x, s, v) AS copy
  FROM r WHERE reason IS NULL)
SELECT name, dn, orig, dest, t, link, x, s, v, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT name, dn, orig, dest, t, link, x, s, v, 'duplicate' FROM d WHERE copy > 1
"""

TRAJECTORY_QUALITY_REPORT_SQL = """
SELECT * FROM (VALUES
  ('name', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE name IS NULL) FROM trajectories), 0, 0),
  ('dn', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE dn IS NULL) FROM trajectories), 0,
         (SELECT COUNT(*) FILTER (WHERE dn < 0) FROM trajectories)),
  ('orig', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE orig IS NULL) FROM trajectories), 0, 0),
  ('dest', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE dest IS NULL) FROM trajectories), 0, 0),
  ('t', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE t IS NULL) FROM trajectories),
        (SELECT COUNT(*) FILTER (WHERE isnan(t)) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE t < 0) FROM trajectories)),
  ('link', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE link IS NULL) FROM trajectories), 0, 0),
  ('x', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE x IS NULL) FROM trajectories),
        (SELECT COUNT(*) FILTER (WHERE isnan(x)) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE x < 0) FROM trajectories)),
  ('s', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE s IS NULL) FROM trajectories),
        (SELECT COUNT(*) FILTER (WHERE isnan(s)) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE s < 0) FROM trajectories)),
  ('v', (SELECT COUNT(*) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE v IS NULL) FROM trajectories),
        (SELECT COUNT(*) FILTER (WHERE isnan(v)) FROM trajectories), (SELECT COUNT(*) FILTER (WHERE v < 0) FROM trajectories))
) AS q("column", rows, nulls, nans, negatives)
"""

DUPLICATE_RECORDS_SQL = """
SELECT name, t, COUNT(*) AS copies, COUNT(DISTINCT (name, dn, orig, dest, t, link, x, s, v)) AS distinct_rows
FROM trajectories WHERE name IS NOT NULL AND t IS NOT NULL
GROUP BY name, t HAVING COUNT(*) >= 2
"""

TRAJECTORY_GAPS_SQL = """
SELECT name, t AS gap_start, nt AS gap_end, nt - t AS gap
FROM (SELECT name, t, LEAD(t) OVER (PARTITION BY name ORDER BY t) AS nt
      FROM (SELECT DISTINCT name, t FROM trajectories
            WHERE name IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)) d) g
WHERE nt - t > 5.0
"""
