"""Groups near-duplicate documents by compressed MinHash registers.

A document is a set of word shingles, hashed to 64 bits. The leading bits of a
hash pick one of 128 buckets, and every bucket keeps its smallest remainder in
16 bits: the number of leading zeros and ten bits that follow (HyperMinHash).
Four registers make a band. Documents that agree in a band are candidates: they
are compared with the band's leader, first by registers, with the chance of
accidental matches taken off, and then on their full sets. Where that leaves the
members of a band in several groups, those outside its largest group are compared
with all that meet that group in a band, in blocks of bounded size. No step puts
out all pairs of a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import discard, staged, table
from trafficflow.llm.components import components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BUCKETS, BAND, MANTISSA = 128, 4, 10
#: For every bucket, the order in which it looks for a filled one if it is empty itself.
_BORROW = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
#: Chance that two registers of different hashes agree, for buckets that hold their smallest remainder.
ACCIDENT = 2.0 ** -MANTISSA * 0.7


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; with fewer than ``width`` words, of all words as one."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 128 compressed registers of a set that is not empty.

    In sorted order, the first hash of a bucket has its smallest remainder. Empty
    buckets borrow the register of the first filled one in their own order, which
    two similar sets do alike.
    """
    buckets, first = np.unique(hashes >> np.uint64(57), return_index=True)
    rest = (hashes[first] << np.uint64(7)) >> np.uint64(11)
    exponent = np.frexp(rest.astype(np.float64))[1].astype(np.int64)  # 53 less the leading zeros
    follow = np.where(exponent > MANTISSA, rest.astype(np.int64) >> np.maximum(exponent - 1 - MANTISSA, 0),
                      rest.astype(np.int64)) & ((1 << MANTISSA) - 1)
    out, filled = np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, bool)
    at = buckets.astype(np.int64)
    out[at], filled[at] = ((53 - exponent) << MANTISSA | follow).astype(np.uint16), True
    if len(at) < BUCKETS:
        empty = np.flatnonzero(~filled)
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and registers of every row; digest and registers are null for an empty set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for text in batch["text"]:
                hashes = shingle_set(text, width)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                kept.append(registers(hashes).tobytes() if len(hashes) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "registers": kept})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, registers binary")


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            keys = np.frombuffer(b"".join(batch["registers"]), np.int64).reshape(len(batch), -1)
            yield pd.DataFrame({
                "band": np.tile(np.arange(keys.shape[1], dtype=np.int32), len(batch)), "key": keys.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
            })


def _plausible(same: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` can be similar enough, given the share of equal registers.

    Accidental matches are taken off. The margin is four and a half standard
    deviations of the estimate, which small sets make wider.
    """
    estimate = (same - ACCIDENT) / (1 - ACCIDENT)
    low, high = np.minimum(n, m), np.maximum(n, m)
    return (100 * low >= percent * high) & (estimate >= percent / 100 - 1.8 / np.sqrt(np.minimum(BUCKETS, low)))


def _likely(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1) for c in ("ra", "rb"))
                yield batch.loc[_plausible((x == y).mean(axis=1), batch["na"], batch["nb"], percent), ["a", "b"]]
    return run


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``set`` of the documents in ``nodes``.

    The ids grow with the table, so they are merged with it rather than broadcast.
    """
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "set": [
                shingle_set(t, width).view(np.int64) for t in batch["text"]]})

    wanted = nodes.select(F.col("node").alias("_node")).distinct().hint("merge")
    return staged(docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_node"), "left_semi")
                  .mapInPandas(sets, "node long, set array<long>").dropDuplicates(["node"]), "sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, after a look at their registers."""
    known = nodes.select("node", "registers", "n_shingles")
    both = pairs.join(known.toDF("a", "ra", "na"), "a").join(known.toDF("b", "rb", "nb"), "b")
    likely = staged(both.mapInPandas(_likely(percent), "a long, b long"), "pairs")
    full = _full_sets(docs, likely.select(F.col("a").alias("node")).union(likely.select("b")), width)
    common = F.size(F.array_intersect("sa", "sb"))
    found = staged(likely.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b").where(
        100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"), "found")
    discard(likely, full)
    return found


def _apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of bands whose members lie in several groups, with the group as ``component``."""
    rows = staged(rows.drop("component").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "bands")
    several = rows.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return rows.join(several.select("band", "key"), ["band", "key"], "left_semi")


def _across(percent: int):
    """Links between outsiders and other members of their block, one for each outsider and group it joins."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, unit in block.groupby(["main", "part", "slice"]):
            node, group, n, outside = (unit[c].to_numpy() for c in ("node", "component", "n_shingles", "outside"))
            sets = unit["set"].to_numpy()
            marks = np.frombuffer(b"".join(unit["registers"]), np.uint16).reshape(len(unit), -1)
            member = np.flatnonzero(~outside)
            for i in np.flatnonzero(outside) if len(member) else ():
                near = member[(group[member] != group[i]) & _plausible(
                    (marks[member] == marks[i]).mean(axis=1), n[member], n[i], percent)]
                if len(near):
                    joined = np.concatenate(sets[near])
                    at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
                    ends = np.cumsum(n[near])
                    common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), ends - n[near])
                    near = near[100 * common >= percent * (n[near] + n[i] - common)]
                    near = near[np.unique(group[near], return_index=True)[1]]
                    found.append(np.column_stack([np.full(len(near), node[i]), node[near]]))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])
    return run


def _links_across_groups(rows: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int,
                         size: int = 1000) -> DataFrame:
    """Links between the groups that meet in bands.

    The largest group of a band and all that share a band with it form a
    neighbourhood. Members of the group need no comparison with each other. The
    others are outsiders: each meets every member of the neighbourhood, with
    outsiders dealt to slices and members to parts of about ``size`` rows, so no
    block grows with the neighbourhood. Documents are compared once however many
    bands they share.
    """
    counts = rows.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("band", "key").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    near = staged(rows.join(main, ["band", "key"]).select("main", "node", "component").distinct(), "near")
    sizes = near.groupBy("main").agg(
        F.count("*").alias("all"), F.count(F.when(F.col("component") != F.col("main"), 1)).alias("others"))
    full = _full_sets(docs, near, width)
    near = near.join(sizes, "main").join(nodes.select("node", "registers", "n_shingles"), "node").join(full, "node")
    parts, slices = (F.greatest(F.lit(1), F.ceil(F.col(c) / F.lit(float(size)))) for c in ("all", "others"))
    part, slice_ = F.pmod(F.xxhash64("node"), parts), F.pmod(F.xxhash64("node", F.lit(1)), slices)
    fields = ["main", "node", "component", "n_shingles", "registers", "set"]
    first = F.lit(0).cast("long")
    members = near.select(*fields, F.lit(False).alias("outside"), part.alias("part"),
                          F.explode(F.sequence(first, slices - 1)).alias("slice"))
    outsiders = near.where("component <> main").select(
        *fields, F.lit(True).alias("outside"), F.explode(F.sequence(first, parts - 1)).alias("part"),
        slice_.alias("slice"))
    tasks = 1 + near.count() // size
    found = staged(members.union(outsiders).groupBy(F.pmod(F.xxhash64("main", "part", "slice"), F.lit(tasks)))
                   .applyInPandas(_across(percent), "a long, b long"), "found")
    discard(full)
    return found


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links lead
    to, ``kept`` is true for that document. Null and empty texts and texts without
    words have an empty set and stay alone. Rows with equal sets are one node, so
    copies cost next to nothing; rows with the same id count as the same document.
    Extra columns do no harm, and an empty table gives an empty result.
    """
    marked = staged(signatures(docs, width), "signatures")
    sets = marked.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = staged(
        sets.join(marked.withColumnRenamed("doc_id", "node"), ["digest", "node"]).dropDuplicates(["digest"]), "nodes")
    rows = nodes.select("node", "registers").mapInPandas(_bands, "band int, key long, node long")
    shared = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    rows = staged(rows.join(shared, ["band", "key"]), "bands")
    # The document whose bands are most popular lies in the middle of its group: it leads.
    rank = rows.groupBy("node").agg(F.sum("n").alias("rank"))
    lead = rows.join(rank, "node").groupBy("band", "key").agg(F.max_by("node", F.struct("rank", "node")).alias("leader"))
    pairs = rows.join(lead, ["band", "key"]).where("leader <> node").select(
        F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    links = _confirmed(pairs, nodes, docs, width, percent)
    groups = components(links)
    more = _links_across_groups(_apart(rows, groups), nodes, docs, width, percent)
    # Links between groups join them as a whole, so the groups themselves stand for the links that made them.
    groups = components(more.union(groups.toDF("a", "b")))
    grouped = nodes.select("digest", "node").join(groups, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return marked.drop("registers").join(grouped, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of two words."""
    return near_duplicates(table(spark, folder, "documents"), width=2)
