"""Learns text quality from trusted good documents and unlabelled ones.

No bad examples are needed. The share of good documents among the unlabelled is
estimated first. A logistic model then minimises the non-negative risk of
positive-unlabelled learning: what the good documents contribute to the
unlabelled part is taken off, and the rest, the risk on bad documents, is kept
from turning negative.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import held_out, labelled_sample, table

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b" \t\n\x0b\x0c\r"
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_SYMBOL = bytes(b for b in range(256) if b not in b"#*$%&|<>")
_NOT_MARK = bytes(b for b in range(256) if b not in b"!?")
_DIGITS = b"0123456789"


def features(text: str | None) -> list[float]:
    """Shares that describe a text's form, each about 0 to 1; all zero but one for a text without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * 10 + [1.0]
    n, size = len(words), len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        min(1.0, np.log1p(n) / 10),
        min(1.0, (size - n) / n / 20),
        min(2.0, len(raw.translate(None, _NOT_SYMBOL)) / n),
        min(2.0, len(raw.translate(None, _NOT_MARK)) / n),
        len(raw.translate(None, _NOT_UPPER)) / size,
        (size - len(raw.translate(None, _DIGITS))) / size,
        len(raw.translate(None, _LETTERS)) / size,
        1.0 - len(set(words)) / n,
        1.0 - len(set(lines)) / len(lines),
        min(1.5, len(zlib.compress(raw, 1)) / (size + 20)),
        0.0,
    ]


def _expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares and roots, so that a linear model can bend."""
    return np.column_stack([np.ones(len(x)), x, x * x, np.sqrt(np.maximum(x, 0))])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _descend(start: np.ndarray, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    w, m, v = start.copy(), 0.0, 0.0
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def class_prior(good: np.ndarray, mixed: np.ndarray, least: float = 0.3) -> float:
    """The share of good documents among unlabelled ones, from scores of both.

    Above any score, the unlabelled hold at least the good ones' part. The lowest
    ratio of the two, over scores that keep enough good documents to tell, is
    therefore the largest share that fits.
    """
    cuts = np.quantile(good, np.linspace(0, 1 - least, 50))
    ratios = [(mixed >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit(good: np.ndarray, mixed: np.ndarray, steps: int = 600, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """A logistic model of good documents, from features of good and of unlabelled ones."""
    both = _expand(np.vstack([good, mixed]))
    mean, scale = both.mean(0), both.std(0) + 1e-6
    mean[0], scale[0] = 0.0, 1.0
    p, u = (_expand(good) - mean) / scale, (_expand(mixed) - mean) / scale

    def tell_apart(w: np.ndarray) -> np.ndarray:
        return (u.T @ _sigmoid(u @ w)) / len(u) - (p.T @ (1 - _sigmoid(p @ w))) / len(p) + decay * w

    first = _descend(np.zeros(p.shape[1]), tell_apart, steps // 2)
    prior = class_prior(p @ first, u @ first)

    def risk(w: np.ndarray) -> np.ndarray:
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        as_bad = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        of_bad = (u.T @ su) / len(u) - prior * (p.T @ sp) / len(p)
        if as_bad < 0:  # the estimate has overshot: step back until it is a risk again
            return -of_bad
        return -prior * (p.T @ (1 - sp)) / len(p) + of_bad + decay * w

    return {"w": _descend(first, risk, steps), "mean": mean, "scale": scale, "prior": np.array(prior)}


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return _sigmoid(((_expand(x) - model["mean"]) / model["scale"]) @ model["w"])


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"x": [features(t) for t in batch["text"]]})


def train(docs: DataFrame, good: DataFrame, most: int = 16_000) -> dict[str, np.ndarray] | None:
    """Fit on ``good`` (``text``) and about ``most`` rows of ``docs``; None if either is empty."""
    share = int(min(1.0, most / max(1, docs.count())) * 1_000_000)
    mixed = docs.where(F.pmod(F.xxhash64(F.lit("mixed"), "doc_id"), F.lit(1_000_000)) < share)
    known, unknown = (np.array([r["x"] for r in t.select("text").mapInPandas(_features, "x array<double>").collect()])
                      for t in (good, mixed))
    return fit(known, unknown) if len(known) and len(unknown) else None


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; 0.5 everywhere without a model.

    Null and empty texts are scored like texts without words. Repeated rows and
    extra columns do no harm.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([features(t) for t in batch["text"]]).reshape(len(batch), -1)
            score = predict(model, x) if model and len(batch) else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    ids = docs.select("doc_id", "text")
    return ids.mapInPandas(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned outside the held-out third of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    good = labelled_sample(docs, labels, "quality", 3, 1, most=16_000).where("label = 1")
    return score_quality(docs, train(docs, good)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
