"""Finds passages of evaluation benchmarks in training documents.

The benchmark's word windows become a hash set that is sent to every executor.
Documents are scanned window by window in parallel, where they lie; a hit on
the hash is confirmed against the words themselves. A benchmark too large for
one set is worked off in blocks of bounded size, each in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table

#: ASCII letters in lower case and digits are kept, as are all bytes of other characters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out + ids[starts + k].astype(np.uint64) + np.uint64(1)) * _STEP
        out ^= out >> np.uint64(29)
    return out


def window_set(items: list[tuple[str | None, str | None]], width: int) -> tuple[dict, dict, dict]:
    """The windows of some benchmark items, as three plain tables to broadcast.

    They are: a number for every word, the items of every window (a tuple of word
    numbers) by window length, and the sorted window hashes by window length.
    """
    numbers: dict[bytes, int] = {}
    windows: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in tokens(text)]
        size = min(width, len(ids))
        for i in range(len(ids) - size + 1 if ids else 0):
            windows.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), set()).add(item)
    hashes = {}
    for size, known in windows.items():
        flat = np.array(list(known), np.int64).ravel()
        hashes[size] = np.unique(_hashes(flat, np.arange(len(known)) * size, size))
    return numbers, windows, hashes


def find_windows(ids: np.ndarray, windows: dict, hashes: dict) -> Iterator[tuple[int, int, set]]:
    """Start, length and items of every known window in ``ids``; 0 stands for words in no window."""
    unknown = np.concatenate(([0], np.cumsum(ids == 0)))
    for size, known in hashes.items():
        starts = np.flatnonzero(unknown[size:] == unknown[:-size])
        if len(starts):
            starts = starts[np.isin(_hashes(ids, starts, size), known)]
        for start in starts.tolist():
            found = windows[size].get(tuple(ids[start:start + size].tolist()))
            if found is not None:
                yield start, size, found


def _scan(shared, columns: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers, windows, hashes = shared.value
    number = numbers.get
    for batch in batches:
        ids, begins, at = [], [], 0
        for text in batch["text"]:
            of_text = tokens(text)
            ids.append(np.fromiter(map(number, of_text, repeat(0)), np.int64, len(of_text)))
            ids.append(np.zeros(1, np.int64))  # no window reaches across documents
            begins.append(at)
            at += len(of_text) + 1
        begins.append(at)
        joined = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        begins = np.array(begins)
        marked: dict[int, np.ndarray] = {}
        items: dict[int, set] = {}
        for start, size, found in find_windows(joined, windows, hashes):
            row = int(np.searchsorted(begins, start, "right")) - 1
            if row not in marked:
                marked[row] = np.zeros(begins[row + 1] - begins[row], bool)
                for a, b in zip(batch["hits"].iat[row][::2], batch["hits"].iat[row][1::2]):
                    marked[row][a:b] = True
            marked[row][start - begins[row]:start - begins[row] + size] = True
            items.setdefault(row, set()).update(i for i in found if i is not None)
        hits, named = list(batch["hits"]), list(batch["items"])
        for row, mark in marked.items():
            hits[row] = np.flatnonzero(np.diff(np.concatenate(([0], mark.view(np.int8), [0]))))
            named[row] = sorted({*named[row], *items[row]})
        yield batch.assign(n_words=np.diff(begins) - 1, hits=hits, items=named)[columns]


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                       block_bytes: int = 32 << 20) -> DataFrame:
    """Occurrences of benchmark windows in every row of ``docs`` (``doc_id``, ``text``).

    A window is ``width`` consecutive words of an item of ``benchmark``
    (``item_id``, ``text``), or all words of a shorter item. Returns ``doc_id,
    n_words, hits, items``: ``hits`` lists the word positions of hit runs as
    start, end, start, end and so on (ends exclusive), ``items`` the ids of items
    with a window in the text, as strings. Null and empty texts have no words and
    no hits; an item without an id marks words but is not listed; repeated rows are
    judged one by one; empty tables on either side and extra columns do no harm.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words"))
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + int(total // block_bytes)
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(window_set([tuple(r) for r in part], width))
        last = block + 1 == blocks
        schema = out.drop("text").schema if last else out.schema
        out = out.mapInPandas(lambda batches, s=shared, c=schema.names: _scan(s, c, batches), schema)
        if not last:
            out = staged(out, "decontamination")
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ends = F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    hit = F.aggregate(ends, F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
