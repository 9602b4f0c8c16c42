"""A factorisation machine that scores the quality of texts.

Features are a text's hashed words, structure statistics in steps (letter
case, symbols, digits, repeated words and lines, word and line length) and its
length as metadata.  The score is the logistic function of a linear part plus
all pairwise interactions of low-rank factors; these take linear time, as half
the difference between squared sums and sums of squares.

The model learns from at most ``TRAINING_ROWS`` labelled documents, picked by
a hash of their id, so the fit's cost and memory are bounded; the features are
drawn on the executors and every document is scored.

Edge cases: NULL counts as empty text and has a score; labels that are NULL or
belong to no document are ignored; repeated rows are all scored; without
labelled documents every score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources.tables import read_table

WORD_SLOTS = 1 << 15
STEPS = 24
STATISTICS = 9
SIZE = WORD_SLOTS + STEPS * STATISTICS
RANK = 4
TRAINING_ROWS = 10_000
KEEP_SCORE = 0.3


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their values."""
    text = text or ""
    words = text.lower().split()
    counts = Counter(words)
    slots = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS for w in counts), np.int64, len(counts))
    weights = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
    weights /= max(np.sqrt((weights**2).sum()), 1.0)

    length, lines = max(len(text), 1), text.split("\n")
    upper = len(re.findall(r"[A-Z]", text))
    letters = len(re.findall(r"[^\W\d_]", text))
    shares = [
        upper / length,
        1 - (letters + text.count(" ")) / length,
        len(re.findall(r"\d", text)) / length * 4,
        len(re.findall(r"[^\w\s.,;:'\"-]", text)) / length * 4,
        1 - len(counts) / max(len(words), 1),
        1 - len(set(lines)) / len(lines),
        length / max(len(words), 1) / 20,
        np.log1p(length / len(lines)) / 12,
        np.log1p(len(text)) / 16,
    ]
    steps = np.minimum(np.array(shares) * STEPS, STEPS - 1).astype(np.int64)
    return (
        np.concatenate([slots, WORD_SLOTS + np.arange(STATISTICS) * STEPS + steps]),
        np.concatenate([weights, np.full(STATISTICS, 0.5)]),
    )


class Machine:
    """Bias, weights and factors; ``raw`` is the score before the logistic function."""

    def __init__(self, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(SIZE)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (SIZE, RANK))

    def raw(self, slots: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
        parts = self.factors[slots] * values[:, None]
        sums = parts.sum(axis=0)
        return self.bias + self.weights[slots] @ values + 0.5 * float((sums**2).sum() - (parts**2).sum()), sums

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*features(text))[0], -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Stochastic gradient descent with a step size per weight that shrinks as gradients add up."""
        order = np.random.default_rng(11)
        seen_weights, seen_factors = np.full(SIZE, 1e-2), np.full((SIZE, RANK), 1e-2)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                slots, values, label = rows[i]
                raw, sums = self.raw(slots, values)
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label
                own = self.factors[slots]
                slope = error * values + decay * self.weights[slots]
                bend = error * values[:, None] * (sums - own * values[:, None]) + decay * own
                seen_weights[slots] += slope**2
                seen_factors[slots] += bend**2
                self.bias -= 0.01 * error
                self.weights[slots] -= rate * slope / np.sqrt(seen_weights[slots])
                self.factors[slots] -= 0.2 * rate * bend / np.sqrt(seen_factors[slots])


def held_out() -> Column:
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Machine:
    """Fit on up to ``limit`` labelled documents that are not held out."""
    chosen = (
        labels.where("doc_id is not null and quality is not null").where(~held_out())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")

    def draw(batches):
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "slots": [s.astype("<i4").tobytes() for s, _ in found],
                "sizes": [v.astype("<f4").tobytes() for _, v in found],
            })

    # Rows that repeat an id count once, which keeps the fit within its bound.
    drawn = texts.mapInPandas(draw, "doc_id long, quality int, slots binary, sizes binary").groupBy("doc_id").agg(
        F.min(F.struct("slots", "sizes", "quality")).alias("row")
    )
    rows = [
        (np.frombuffer(r.row.slots, "<i4"), np.frombuffer(r.row.sizes, "<f4").astype(float), r.row.quality)
        for r in drawn.orderBy("doc_id").toLocalIterator()
    ]
    machine = Machine()
    if rows:
        machine.fit(rows)
    else:
        machine.factors[:] = 0
    return machine


def quality_score(spark: SparkSession, machine: Machine):
    """A column function from a text to its score between 0 and 1."""
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row."""
    score = quality_score(docs.sparkSession, learn(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
