"""Groups embedding vectors around centroids, in exact integer arithmetic.

The nearest centroid is found by the threshold algorithm. Every dimension keeps
its centroids sorted by value. From a vector's own value the lists are walked
outward, nearest entry first, and each centroid met is compared in full. No
centroid still unmet can be nearer than the walk has come in all dimensions
together, so the walk ends once that sum exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table

#: Largest component after scaling. Squared distances of up to 64 such components fit a long.
LARGEST = 2**27
FAR = np.iinfo(np.int64).max


def kept_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of all complete vectors.

    Vectors that are null, of another length or have a null or non-finite component are
    left out. Scaled components beyond 2**27 either way count as that limit. Repeated
    rows stay, extra columns go.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * scale))).cast("int"))
    return vectors.where((F.size(x) == dimensions) & finite).select("vec_id", scaled.alias("v"))


def nearest_centroids(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; the smaller number on ties."""
    (rows, dims), k = values.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists, every = np.take_along_axis(centroids, order, axis=0), np.arange(dims)
    above = np.stack([np.searchsorted(lists[:, j], values[:, j]) for j in every], axis=1)
    below = above - 1
    best, nearest = np.full(rows, FAR), np.full(rows, k)
    met, live = np.zeros((rows, k), dtype=bool), np.arange(rows)
    while len(live):
        x, lo, hi = values[live], below[live], above[live]
        down = np.where(lo >= 0, x - lists[np.maximum(lo, 0), every], FAR)
        up = np.where(hi < k, lists[np.minimum(hi, k - 1), every] - x, FAR)
        step_down = down <= up
        below[live], above[live] = lo - step_down, hi + ~step_down
        fresh = np.zeros((len(live), k), dtype=bool)
        fresh[np.arange(len(live))[:, None], order[np.where(step_down, lo, hi), every]] = True
        row, centroid = np.nonzero(fresh & ~met[live])
        met[live] |= fresh
        distance = np.full((len(live), k), FAR)
        distance[row, centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        found = distance.argmin(axis=1)
        least = distance[np.arange(len(live)), found]
        nearer = (least < best[live]) | ((least == best[live]) & (found < nearest[live]))
        best[live[nearer]], nearest[live[nearer]] = least[nearer], found[nearer]
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        live = live[(frontier <= best[live]) & ~met[live].all(axis=1)]
    return nearest, best


def _blocks(batch: pd.DataFrame, rows: int = 1000) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for at in range(0, len(batch), rows):
        part = batch.iloc[at:at + rows]
        yield part, np.stack(part["v"].to_numpy()).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; those without stay."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for _, values in _blocks(batch):
                nearest, _ = nearest_centroids(values, centroids)
                np.add.at(total, nearest, values)
                np.add.at(count, nearest, 1)
        used = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    parts = vectors.select("v").mapInPandas(sums, "cluster int, n long, total array<long>")
    means = parts.select("cluster", "n", F.posexplode("total").alias("dim", "part")).groupBy(
        "cluster", "dim").agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in means.collect():  # one row per centroid and dimension
        moved[r["cluster"], r["dim"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector of ``kept_vectors``, and the centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256 after ``seed``.
    With fewer vectors than ``clusters`` there are fewer centroids, with none no rows.
    """
    vectors = staged(vectors, "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], dtype=np.int64)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, values in _blocks(batch):
                nearest, distance = nearest_centroids(values, centroids)
                yield pd.DataFrame({"vec_id": part["vec_id"], "cluster": nearest, "distance": distance})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInPandas(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the clusters' inertia and a digest of its centroid."""
    rows, centroids = cluster_vectors(kept_vectors(table(spark, folder, "embeddings")))
    rows = staged(rows, "clusters")
    inertia = {r["cluster"]: r["s"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
