"""Removes long byte strings that occur more than once anywhere in the corpus.

Every start of a 200-byte string belongs to an anchor: of the places in the
string's first part, the one whose next bytes have the smallest hash. Two equal
strings have their anchors at the same place, so only anchors whose following
bytes occur again elsewhere can matter. Where all strings of an anchor lie in text
that occurs twice as a whole, all of them repeat. Only at the edges of such text
are the strings compared one by one, by fingerprint. Far fewer rows than bytes are
moved this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import discard, staged, table

LENGTH = 200
#: How many starts share the choice of an anchor, and the bytes after it that every string of it has.
REACH = 110
CORE = LENGTH - REACH + 1
_random = np.random.default_rng(11)
_LETTER = _random.integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Hashes of any substrings of a text, from running sums of a polynomial modulo 2**64."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, raw: np.ndarray, which: int):
        known = self._powers.get(which)
        if known is None or len(known[0]) <= len(raw):
            size = 2 * len(raw) + (1 << 20)
            both = []
            for base in (_BASE[which], pow(_BASE[which], -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps))
            known = self._powers[which] = tuple(both)
        self.back = known[1]
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTER[which][raw] * known[0][:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.back[start]
        return _mix(value + (end - start).astype(np.uint64)).view(np.int64)


def anchors(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the strings at ``starts`` (ascending), with the first and last start of each."""
    eight = raw[:-7].astype(np.uint64)
    for k in range(1, 8):
        eight |= raw[k:len(raw) - 7 + k].astype(np.uint64) << np.uint64(8 * k)
    order = _mix(eight) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(eight), dtype=np.uint64)
    # The minimum of each run of REACH values: from a block's end backwards, and from the next one's start.
    blocks = np.full(-(-len(order) // REACH) * REACH, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, REACH)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = np.minimum(backward[starts], onward[starts + REACH - 1]) & np.uint64(0xFFFFFFFF)
    new = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.concatenate((new[1:], [len(starts)])) - 1
    return chosen[new].astype(np.int64), starts[new], starts[last]


def _chunks(batch: pd.DataFrame, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, list, list]]:
    """Documents of at least LENGTH bytes, a few joined at a time: bytes, keys, and where each begins."""
    texts, keys, begins, size = [], [], [0], 0
    for key, text in zip(batch["doc"], batch["text"]):
        raw = (text or "").encode("utf-8", "replace")
        if len(raw) < LENGTH:
            continue
        texts.append(raw)
        keys.append(key)
        size += len(raw)
        begins.append(size)
        if size >= most:
            yield np.frombuffer(b"".join(texts), np.uint8), keys, begins
            texts, keys, begins, size = [], [], [0], 0
    if texts:
        yield np.frombuffer(b"".join(texts), np.uint8), keys, begins


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for raw, keys, begins in _chunks(batch):
            starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(begins, begins[1:])])
            at, low, high = anchors(raw, starts)
            doc = np.searchsorted(begins, low, "right") - 1
            base = np.array(begins)[doc]
            yield pd.DataFrame({
                "core": Fingerprints(raw, 0).of(at, at + CORE),
                "context": _mix(Fingerprints(raw, 1).of(low, high + LENGTH).view(np.uint64)
                                + (at - low).astype(np.uint64)).view(np.int64),
                "doc": np.array(keys, np.int64)[doc],
                "low": (low - base).astype(np.int32), "high": (high - base).astype(np.int32),
            })


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of all strings of the anchors listed with each text.

    Document and start are only given for strings whose fate is open.
    """
    def joined(parts: list[tuple]) -> pd.DataFrame:
        prints, docs, starts, single = map(np.concatenate, zip(*parts))
        return pd.DataFrame({
            "print": prints, "doc": pd.arrays.IntegerArray(docs, ~single),
            "start": pd.arrays.IntegerArray(starts.astype(np.int32), ~single),
        })

    for batch in batches:
        parts, size = [], 0
        for doc, text, edges in zip(batch["doc"], batch["text"], batch["edges"]):
            prints = Fingerprints(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), 1)
            low, high = (np.array([e[k] for e in edges], np.int64) for k in ("low", "high"))
            count = high - low + 1
            start = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            single = np.repeat(np.array([e["single"] for e in edges], bool), count)
            parts.append((prints.of(start, start + LENGTH), np.full(len(start), doc, np.int64), start, single))
            size += len(start)
            if size > 500_000:
                yield joined(parts)
                parts, size = [], 0
        if parts:
            yield joined(parts)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            raw = (text or "").encode("utf-8", "replace")
            ranges = ranges if ranges is not None else ()
            unsure, spans = {r["low"] for r in ranges if r["unsure"]}, []
            for low, high in sorted((r["low"], r["high"] + LENGTH) for r in ranges
                                    if r["sure"] or not (r["unsure"] or r["low"] in unsure)):
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = max(high, spans[-1][1])
                else:
                    spans.append([low, high])
            at, kept = 0, hashlib.sha256()
            for low, high in spans:
                kept.update(raw[at:low])
                at = high
            kept.update(raw[at:])
            out.append((len(raw), sum(b - a for a, b in spans), spans, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "spans", "kept_sha256"]).assign(
            doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256"]]


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Where strings of LENGTH bytes start that also start elsewhere: ``doc, low, high, sure, unsure``.

    ``docs`` has a key ``doc`` and ``text``. A range (both ends inclusive) counts if
    it is ``sure``, or if its document has no ``unsure`` range with the same ``low``:
    the latter withdraws an anchor of which only some strings repeat.
    """
    found = staged(docs.mapInPandas(_find_anchors, "core long, context long, doc long, low int, high int"), "anchors")
    again = found.groupBy("core").agg(
        F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b")).where("n > 1")
    known = staged(found.join(again.select("core", (F.col("a") == F.col("b")).alias("same")), "core"), "repeated")
    discard(found)
    # Anchors with the same core but different surroundings: some of these may occur only once.
    kinds = staged(known.where("NOT same").groupBy("core", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "low", "high")).alias("one")), "kinds")
    edges = kinds.groupBy("core").agg(F.min("n").alias("least")).where("least = 1").select("core")
    listed = staged(kinds.join(edges, "core", "left_semi").select("one.*", (F.col("n") == 1).alias("single")), "edges")
    discard(kinds)
    by_text = listed.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "single")).alias("edges"))
    strings = staged(docs.join(by_text, "doc").select("doc", "text", "edges").mapInPandas(
        _strings, "print long, doc long, start int"), "strings")
    twice = strings.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    at_edges = staged(strings.where("doc IS NOT NULL").join(twice, "print", "left_semi").select("doc", "start"), "starts")
    discard(strings)
    yes, no = F.lit(True), F.lit(False)
    return known.select("doc", "low", "high", no.alias("sure"), no.alias("unsure")).union(
        listed.where("single").select("doc", "low", "high", no, yes)).union(
        at_edges.select("doc", "start", "start", yes, no))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut strings of LENGTH bytes that start twice out of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_bytes, n_removed, spans, kept_sha256``: ``spans`` are the
    removed byte ranges (ends exclusive), the digest is that of the remaining
    bytes. All occurrences go, those within one document too. Null texts are empty,
    repeated rows repeat each other, and extra columns do no harm.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    ranges = repeated_starts(keyed.select("doc", "text")).groupBy(F.col("doc").alias("of")).agg(
        F.collect_list(F.struct("low", "high", "sure", "unsure")).alias("ranges"))
    rows = keyed.join(ranges, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "ranges")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, spans array<array<long>>, kept_sha256 string")


def deduplicated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes removed as repeated, and a digest of those that stay."""
    return remove_repeated_text(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
