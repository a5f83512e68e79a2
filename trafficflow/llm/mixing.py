"""Mixes sources to target weights with quotas of blocks for every output shard.

The mix is cut into blocks of about equally many words. Highest quotients (the
Sainte-Lague rule) award the blocks to sources one by one, in proportion to
their targets; every run of awards fills one output shard, so each shard holds
an integer quota of every source and mirrors the whole. The quotas decide how many
words a source gives. They are taken from its documents in a seeded random order,
starting over once all of them are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trafficflow.llm.common import SPACE, staged, table, with_offsets

WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to a table of ``source, source_size``.

    Sources are numbered by code point, null last, and take the weights in turn.
    The targets add up to ``share`` times all sizes. No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight. In
    the order of size per weight the sources at their limit come first, so one
    pass of running sums finds them.
    """
    pattern = F.array(*[F.lit(w) for w in weights])
    whole = W.partitionBy()
    out = (
        sizes.withColumn("number", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.get(pattern, F.pmod(F.col("number") - 1, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("wanted", F.sum("source_size").over(whole) * share)
    )
    ratio = F.col("limit") / F.col("weight")
    before = W.orderBy(ratio, "number").rowsBetween(W.unboundedPreceding, -1)
    rest = W.orderBy(ratio.desc(), F.desc("number")).rowsBetween(W.unboundedPreceding, 0)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    out = out.withColumn("full", ratio <= level)
    left = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return out.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / open_weight)
    ).select("source", "source_size", "number", "weight", "target", "wanted")


def block_quotas(targets: DataFrame, shards: int = 64, blocks_per_shard: int = 1024) -> DataFrame:
    """The number of blocks each source gives each shard: ``number, shard, blocks``.

    Shards are filled one after the other from the blocks awarded by highest quotients,
    so a shard's quota is what a source holds once it is full, less what it held before.
    A source's seats differ from its exact share by a bounded number, from which follow
    the seats it has for sure. Only the few beyond them are ranked, so the work grows with
    sources and shards, not with blocks.
    """
    sharing = targets.where("target > 0")
    slack, share = sharing.count() / 2, F.col("target") / F.col("wanted")
    blocks = F.col("filled") * blocks_per_shard
    each = W.partitionBy("filled")
    ranked = (
        sharing.select("number", "target", "wanted", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("filled"))
        .withColumn("sure", F.greatest(F.lit(0), F.ceil(share * (blocks - slack) - 0.5) - 1))
        .withColumn("most", F.floor(share * (blocks + slack) + 0.5) + 1)
        .withColumn("open", blocks - F.sum("sure").over(each))
        .withColumn("seat", F.explode(F.sequence("sure", "most")))
        .withColumn("rank", F.row_number().over(
            each.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "number", "seat")))
    )
    held = ranked.groupBy("number", "filled").agg(
        (F.max("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("held"))
    before = F.lag("held", 1, 0).over(W.partitionBy("number").orderBy("filled"))
    return held.select("number", (F.col("filled") - 1).alias("shard"), (F.col("held") - before).alias("blocks")).where(
        "blocks > 0")


def shard_parts(quotas: DataFrame, block: float) -> DataFrame:
    """The words a source gives, and which of them lie in which shard: ``number, given, parts``.

    ``parts`` are structs ``from, upto, shard``; ``block`` is the number of words in a block.
    """
    upto = F.sum("blocks").over(W.partitionBy("number").orderBy("shard"))
    words = [F.round(n * block).cast("long") for n in (upto - F.col("blocks"), upto)]
    part = F.struct(words[0].alias("from"), words[1].alias("upto"), F.col("shard").cast("int").alias("shard"))
    return quotas.select("number", part.alias("part")).groupBy("number").agg(
        F.max("part.upto").alias("given"), F.sort_array(F.collect_list("part")).alias("parts"))


def mix_sources(docs: DataFrame, seed: int = 17, shards: int = 64, blocks_per_shard: int | None = None,
                block_words: int = 32) -> DataFrame:
    """How many words of every row of ``docs`` (``doc_id, text, source``) the mix takes.

    Returns ``doc_id, size, source_size, target, taken, shards``; ``shards`` are those
    that the words taken fall into. A source gives the blocks of its quotas, so it comes
    within about half a block of its target; one too small for any block gives one
    short block of its target's size. Blocks have about ``block_words`` words, or what
    ``blocks_per_shard`` leaves for each. A document is taken whole once or twice or not at
    all, except the one at which a source's blocks end. Null texts have no words, a null
    source is a source of its own, repeated rows count separately, an empty table gives an
    empty result and other columns are ignored. The same rows and seed give the same mix.
    """
    rows = staged(docs.select(
        "doc_id", "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACE[1:]}+")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("spread"),
    ), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = staged(source_targets(sizes), "mix-targets")
    wanted = targets.agg(F.sum("target")).first()[0] or 0.0
    blocks_per_shard = blocks_per_shard or max(1, round(wanted / (shards * block_words)))
    parts = shard_parts(block_quotas(targets, shards, blocks_per_shard), wanted / (shards * blocks_per_shard))
    short = F.round("target").cast("long")
    alone = F.array(F.struct(F.lit(0).cast("long").alias("from"), short.alias("upto"), F.pmod(
        F.col("number"), F.lit(shards)).cast("int").alias("shard")))
    plan = staged(
        targets.join(parts, "number", "left").join(
            sizes.select(F.col("source").alias("of"), "n"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), "number", "source_size", "target", "n",
                F.coalesce("given", short).alias("given"), F.coalesce("parts", alone).alias("parts")),
        "mix-plan",
    )
    rows = rows.join(plan.drop("parts"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    rows = with_offsets(rows, "number", "n", "spread", ["spread", "size"], "size", "start")

    def reached(words):
        return F.greatest(F.lit(0), F.least(F.col("size"), words - F.col("start")))

    def fallen(start, words):
        over = F.filter("parts", lambda p: (words > 0) & (p["from"] < start + words) & (p["upto"] > start))
        return F.transform(over, lambda p: p["shard"])

    rows = rows.withColumn("once", reached(F.col("given"))).withColumn(
        "again", reached(F.col("given") - F.col("source_size"))).join(plan.select("number", "parts"), "number")
    into = F.array_union(fallen(F.col("start"), F.col("once")), fallen(F.col("source_size") + F.col("start"), F.col("again")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("once") + F.col("again")).cast("long").alias("taken"),
                       F.sort_array(into).alias("shards"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(table(spark, folder, "documents"))
