"""Spreads documents over shards by a consistent-hash ring with bounded loads.

Every shard owns many arcs of a hash ring. A document belongs to the shard whose
virtual node comes first clockwise from the hash of its text, so equal texts go
together. No shard takes more than its share of the rows: what a full shard
cannot hold continues clockwise to the next virtual node with room. The shares
add up to the number of rows, so the counts of any two shards differ by one at
most, and only the overflow leaves the place that its hash gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table, with_offsets

CELLS = 1 << 16


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """One row per ring cell: the shard that owns it, and whether a virtual node sits there."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).alias("owner"), F.floor(F.col("id") / shards).alias("replica"))
        .withColumn("h", F.xxhash64(F.lit("node"), "owner", "replica"))
        .groupBy(F.pmod("h", F.lit(CELLS)).alias("cell"))
        .agg(F.min_by("owner", "h").alias("owner"))
    )
    clockwise = W.orderBy(F.desc("cell"))
    everywhere = W.orderBy("cell").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return (
        spark.range(0, CELLS, 1, 1).withColumnRenamed("id", "cell").join(nodes, "cell", "left")
        .select(
            "cell", F.col("owner").isNotNull().alias("node"),
            F.coalesce(
                F.last("owner", ignorenulls=True).over(clockwise),
                F.first("owner", ignorenulls=True).over(everywhere),
            ).alias("shard"),
        )
    )


def _plan(counts: DataFrame, shards: int, virtual_nodes: int) -> DataFrame:
    """Per ring cell: rows kept, rows that overflow, and the free places its virtual node offers.

    All of it follows from row counts per cell, a table whose size is fixed by the
    ring. ``start`` numbers overflowing rows and ``free_start`` free places, both
    clockwise from the point where no overflow is under way, so the n-th
    overflowing row takes the n-th free place and always finds it ahead of itself.
    """
    before = W.unboundedPreceding, -1
    of_shard = W.partitionBy("shard")
    cells = _ring(counts.sparkSession, shards, virtual_nodes).join(counts, "cell", "left")
    cells = cells.select("cell", "node", "shard", F.coalesce("n", F.lit(0)).alias("n"))
    total = F.sum("n").over(W.partitionBy())
    # A shard without a virtual node of its own cannot occur: each has many.
    share = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    cells = (
        cells.withColumn("share", share)
        .withColumn("held", F.coalesce(F.sum("n").over(of_shard.orderBy("cell").rowsBetween(*before)), F.lit(0)))
        .withColumn("keep", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("held"))))
        .withColumn("over", F.col("n") - F.col("keep"))
        .withColumn("kept", F.sum("keep").over(of_shard))
        .withColumn("room", F.col("share") - F.col("kept"))
        .withColumn("node", F.col("node").cast("long"))
        .withColumn("nodes", F.sum("node").over(of_shard))
        .withColumn("k", F.sum("node").over(of_shard.orderBy("cell")))
        .withColumn("free", F.when(
            F.col("node") == 1,
            F.floor(F.col("room") * F.col("k") / F.col("nodes"))
            - F.floor(F.col("room") * (F.col("k") - 1) / F.col("nodes")),
        ).otherwise(0))
        .withColumn("waiting", F.sum(F.col("over") - F.col("free")).over(W.orderBy("cell")))
    )
    calm = F.min_by("cell", F.struct("waiting", "cell")).over(W.partitionBy())
    cells = cells.withColumn("turn", F.pmod(F.col("cell") - calm - 1, F.lit(CELLS)))
    turn = W.orderBy("turn").rowsBetween(*before)
    return (
        cells.withColumn("start", F.coalesce(F.sum("over").over(turn), F.lit(0)))
        .withColumn("free_start", F.coalesce(F.sum("free").over(turn), F.lit(0)))
        .withColumn("free_slot", F.col("kept") + F.coalesce(
            F.sum("free").over(of_shard.orderBy("turn").rowsBetween(*before)), F.lit(0)))
        .select("cell", "shard", "n", "held", "keep", "over", "start", "free", "free_start", "free_slot")
    )


def assign_shards(docs: DataFrame, shards: int = 40, virtual_nodes: int = 128) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a place in it.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the text's length in UTF-8 bytes plus 16, ``slot`` counts from 0 without
    gaps in every shard, and ``law`` is ``rows``: shard counts differ by one at
    most. ``grown_shard`` is null, as that law moves rows between old shards when
    one is added. Null texts count as empty and share a ring position; null ids and
    repeated rows are placed like any other row; an empty table gives an empty
    result; other columns are ignored.
    """
    text = F.col("text")
    rows = staged(docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(CELLS)).alias("cell"),
        F.xxhash64("doc_id").alias("spread"),
    ), "shard-rows")
    plan = staged(_plan(rows.groupBy("cell").agg(F.count("*").alias("n")), shards, virtual_nodes), "shard-plan")
    # Both sides below have at most one row per ring cell or look-up bin: their size is fixed.
    rows = rows.join(F.broadcast(plan.select("cell", "shard", "n", "held", "keep", "start")), "cell")
    rows = with_offsets(rows.withColumn("one", F.lit(1)), "cell", "n", "spread",
                        ["spread", "text_crc32", "size"], "one", "nth")
    width = plan.agg(F.greatest(F.lit(1), F.ceil(F.sum("over") / 4096)).alias("width"))
    wide = width.first()["width"] or 1
    free = plan.where("free > 0").select(
        F.explode(F.sequence(
            F.floor(F.col("free_start") / wide), F.floor((F.col("free_start") + F.col("free") - 1) / wide),
        )).alias("bin"),
        "free_start", "free", "free_slot", F.col("shard").alias("next_shard"),
    )
    rows = rows.withColumn("turned", F.when(
        F.col("nth") >= F.col("keep"), F.col("start") + F.col("nth") - F.col("keep")))
    rows = rows.withColumn("bin", F.floor(F.col("turned") / wide)).join(
        F.broadcast(free.withColumnRenamed("bin", "free_bin")),
        (F.col("bin") == F.col("free_bin")) & (F.col("turned") >= F.col("free_start"))
        & (F.col("turned") < F.col("free_start") + F.col("free")),
        "left",
    )
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.coalesce("next_shard", "shard").cast("int").alias("shard"),
        F.when(F.col("turned").isNull(), F.col("held") + F.col("nth"))
        .otherwise(F.col("free_slot") + F.col("turned") - F.col("free_start")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 40."""
    return assign_shards(table(spark, folder, "documents"))
