"""Document quality: logistic regression over hashed word n-grams, fitted online.

The weights come from follow-the-regularised-leader updates (FTRL-proximal), which
keep most of them at exactly zero.  A text's features are the relative frequencies
of its hashed words, word pairs (all pairs of a word with itself are one feature) and
runs of punctuation; its score is the logistic
of their sparse dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import derive, shared, sums
from armlog.llm.words import ALPHANUMERIC, MARKS, mix, words

BUCKETS = 1 << 18
# Relative frequencies are small; this factor brings dot products to the logistic's scale.
SCALE = 20.0


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, buckets, starts): three groups of features for each slice of texts."""
    for plain, marks in zip(words(texts, ALPHANUMERIC), words(texts, MARKS), strict=True):
        pairs = mix(plain.hashes[:-1] * np.uint64(3) + plain.hashes[1:]) if len(plain.hashes) else plain.hashes
        if len(pairs):
            pairs[plain.hashes[:-1] == plain.hashes[1:]] = np.uint64(0)
        last = np.zeros(len(plain.hashes), bool)
        last[plain.starts[1:][plain.counts() > 0] - 1] = True
        keep = ~last[:-1] if len(last) else last
        for hashes, starts in (
            (plain.hashes, plain.starts),
            (pairs[keep], plain.starts - np.append(0, np.cumsum(plain.counts() > 0))),
            (marks.hashes ^ np.uint64(1), marks.starts),
        ):
            yield plain.first, (hashes >> np.uint64(46)).astype(np.int64), starts


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_rows: int = 20_000,
    passes: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, drawn by a hash of their key.

    Only the drawn keys are broadcast, so texts aren't shuffled; one task then sees
    the drawn documents' feature counts, in hash order, ``passes`` times.  Rows
    without key, text or label are left out; without any row all scores are 0.5.
    """
    drawn = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["key"])
        .orderBy(F.xxhash64("key"), "key")
        .limit(most_rows)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna().join(F.broadcast(drawn), "key")

    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(batch.num_rows)]
            for first, buckets, starts in _features(batch["text"]):
                for i in range(len(starts) - 1):
                    at, n = np.unique(buckets[starts[i] : starts[i + 1]], return_counts=True)
                    found[first + i].append((at, n / max(1, n.sum())))
            return [
                pa.array([np.concatenate([a for a, _ in x]).astype(np.int32).tobytes() for x in found], pa.binary()),
                pa.array([np.concatenate([n for _, n in x]).astype(np.float32).tobytes() for x in found], pa.binary()),
            ]

        return compute

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [
            (np.frombuffer(a, np.int32), np.frombuffer(x, np.float32) * SCALE, y)
            for b in batches
            for a, x, y in zip(b["buckets"].to_pylist(), b["shares"].to_pylist(), b["label"].to_pylist(), strict=True)
        ]
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            zi = z[at]
            step = (beta + np.sqrt(n[at])) / alpha + l2
            return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / step)

        for _ in range(passes):
            for buckets, shares, y in seen:
                at, x = np.append(buckets, BUCKETS), np.append(shares, 1.0)
                w = weights(at)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
                z_add = g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                np.add.at(z, at, z_add)
                np.add.at(n, at, g * g)
        w = weights(slice(None)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()], pa.binary())], names=["weights"])

    features = derive(rows, ["key", "label"], ["text"], "buckets binary, shares binary", start)
    ordered = features.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key")
    (row,) = ordered.mapInArrow(fit, "weights binary").collect() or [None]
    found = np.frombuffer(row["weights"], np.float32) if row else np.zeros(BUCKETS + 1, np.float32)
    return QualityModel(found[:-1], float(found[-1]))


def score(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score``, the probability of a good label, to the kept columns.

    Texts that are null, empty or without words and punctuation get the score of the
    model's bias alone.
    """
    sent = shared(docs.sparkSession, model)

    def start() -> Callable[[pa.RecordBatch], list]:
        known = sent()

        def compute(batch: pa.RecordBatch) -> list:
            total = np.full(batch.num_rows, known.bias)
            for first, buckets, starts in _features(batch[text]):
                found = sums(known.weights[buckets].astype(np.float64), starts)
                total[first : first + len(found)] += SCALE * found / np.maximum(1, np.diff(starts))
            return [1 / (1 + np.exp(-np.clip(total, -30, 30)))]

        return compute

    return derive(docs, keep, [text], "score double", start)
