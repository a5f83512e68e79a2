"""Gap-free ascending ranks of distinct values without a single-task window.

A window ordered over a whole table runs in one task. Here the distinct
values are range-partitioned, each partition counts its values, and the
partition offsets (one row per partition) are summed on a small table. Each
value's rank is its partition's offset plus its position inside the
partition, so the work is spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_steps(values: DataFrame, col: str, out: str = "step") -> DataFrame:
    """``values`` (one column ``col`` of distinct, non-null values) with a 0-based rank ``out``.

    The input is checkpointed after range partitioning so the partition of
    every value is fixed before the offsets are computed from it.
    """
    ranged = (
        values.repartitionByRange(F.col(col))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    inner = Window.partitionBy("_part").orderBy(col)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
        .drop("_part", "_offset")
    )
