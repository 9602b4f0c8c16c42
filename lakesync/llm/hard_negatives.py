"""Hard negatives for anchors: rows of another label that score nearly as high as a positive.

The scores are inner products of whole-number vectors.  For each anchor, the
best rows of its own label are its positives, and each positive opens a window
of scores just below its own, which the best rows of other labels fill.

Both searches join by threshold.  Anchors are indexed by dimension, but only
up to the point from which the rest of their vector, times the longest row,
could no longer reach the threshold.  Rows add up partial scores over the
indexed dimensions; a pair goes on only if what the two have left could still
lift it to the threshold.  Thresholds begin high, where few pairs survive, and
are lowered for those anchors whose windows didn't fill.

Anchors are searched for in blocks of at most ``BLOCK``, each broadcast to the
tasks that hold the rows; a task returns no more rows per window than asked.

Edge cases: rows with a NULL id or label, or a vector that is NULL or holds a
NULL or non-finite number, take no part, nor do vectors too long for a 64-bit
score; a shorter vector counts as filled up with zeros; exact repeats count
once; ties go to the smaller id; without anchors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import work_dir

BLOCK = 20_000
STEP = 8
PAIRS_AT_ONCE = 4_000_000
# Where thresholds begin: shares of the anchor's own square, and of the positive's score.
POSITIVE_STARTS = [0.4, 0.2]
NEGATIVE_STARTS = [0.95]
FOUND = "anchor long, window int, score long, vec_id long"


def matrix(vectors, width: int, dtype) -> np.ndarray:
    """Vectors as rows, cut or filled up with zeros to one width."""
    out = np.zeros((len(vectors), width), dtype=dtype)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector[:width]
    return out


def tail_lengths(rows: np.ndarray) -> np.ndarray:
    """Length of what is left of each row at every ``STEP`` dimensions, ending with zero."""
    squares = np.add.reduceat(rows.astype(float) ** 2, np.arange(0, rows.shape[1], STEP), axis=1)
    return np.sqrt(np.hstack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(rows), 1))]))


class AnchorIndex:
    """Anchors by dimension, as far as each needs to be indexed."""

    def __init__(self, vectors, lows):
        self.width = max(max(map(len, vectors)), 1)
        self.vectors, self.lows = matrix(vectors, self.width, np.float64), np.asarray(lows, float)
        self.tails = tail_lengths(self.vectors)

    def pairs(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``row, anchor, score`` of all pairs that reach the anchor's threshold."""
        tails = tail_lengths(rows)
        reach = tails[:, 0].max()
        # Steps to index: from there on, the rest of the anchor is too short for any row.
        steps = (self.tails * reach >= self.lows[:, None] - 0.5).sum(axis=1)
        steps = np.minimum(steps, self.tails.shape[1] - 1)
        order = np.argsort(-steps, kind="stable")
        # Sums below 2**24 are exact in 32 bits, those below 2**53 in 64.
        most = reach * self.tails[:, 0].max()
        exact = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object
        vectors, lows, steps = self.vectors[order].astype(exact), self.lows[order], steps[order]
        left, rows = self.tails[order], rows.astype(exact)
        scores = np.zeros((len(rows), len(order)), dtype=exact)
        for step in range(steps.max(initial=0)):
            indexed, part = np.searchsorted(-steps, -step), slice(step * STEP, (step + 1) * STEP)
            scores[:, :indexed] += rows[:, part] @ vectors[:indexed, part].T
        for step in np.unique(steps):
            first, last = np.searchsorted(-steps, [-step, -step + 1])
            lift = np.outer(tails[:, step], left[first:last, step])
            i, j = np.nonzero(scores[:, first:last] + lift >= lows[first:last] - 0.5)
            j += first
            rest = slice(step * STEP, None)
            total = scores[i, j] + (rows[i, rest] * vectors[j, rest]).sum(axis=1)
            kept = total >= lows[j]
            yield i[kept], order[j[kept]], total[kept].astype(np.int64)


def best_of(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best rows of each window."""
    found = found.sort_values(["score", "vec_id"], ascending=[False, True])
    return found[found.groupby(["anchor", "window"]).cumcount() < count]


def matches(rows: DataFrame, anchors: pd.DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best rows of each task for every window of the anchors.

    ``anchors`` has ``vec_id, label, vector, lows, highs``; window ``w`` takes
    scores from ``lows[w]`` to ``highs[w]``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value
        ids, labels = wanted["vec_id"].to_numpy(), wanted["label"].to_numpy()
        # Anchors with fewer windows than others get some that nothing fits.
        lows, highs = np.full((2, len(wanted), wanted["lows"].map(len).max()), np.array([1 << 62, -1 << 62])[:, None, None])
        for i, windows in enumerate(zip(wanted["lows"], wanted["highs"])):
            lows[i, :len(windows[0])], highs[i, :len(windows[0])] = windows
        index = AnchorIndex(wanted["vector"], lows.min(axis=1))
        best, held = pd.DataFrame(columns=["anchor", "window", "score", "vec_id"], dtype=np.int64), []
        size = max(PAIRS_AT_ONCE // len(wanted), 1)
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch[start:start + size]
                row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                for i, j, score in index.pairs(matrix(part["vector"], index.width, np.float64)):
                    fits = (row_labels[i] == labels[j]) == same_label
                    fits &= row_ids[i] != ids[j]
                    i, j, score = i[fits], j[fits], score[fits]
                    for window in range(lows.shape[1]):
                        inside = (lows[j, window] <= score) & (score <= highs[j, window])
                        held.append(pd.DataFrame({
                            "anchor": ids[j[inside]], "window": window, "score": score[inside], "vec_id": row_ids[i[inside]],
                        }))
                if sum(map(len, held)) > 500_000:
                    best, held = best_of(pd.concat([best, *held]), count), []
        yield best_of(pd.concat([best, *held]), count)

    return rows.select("vec_id", "label", "vector").mapInPandas(search, FOUND)


def fill_windows(rows: DataFrame, anchors: DataFrame, starts: list[float], same_label: bool, count: int) -> DataFrame:
    """``anchor, window, rank, score, vec_id``: the best ``count`` rows in each window of the anchors.

    ``anchors`` has ``vec_id, label, vector, lows, highs``.  A search begins
    at each of the ``starts`` in turn (a share of the window's upper end or,
    if that is open, of the anchor's own square) and ends at the windows' lows.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "threshold-join")
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    anchors = anchors.withColumn("own", own).withColumn("block", F.lit(0))
    total = anchors.count()
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(total // BLOCK + 1)).cast("int"))
    for turn, share in enumerate([*starts, None]):
        lows = F.col("lows") if share is None else F.transform(F.arrays_zip("lows", "highs"), lambda w: F.greatest(
            w["lows"], F.floor(F.least(w["highs"], F.col("own")) * share).cast("long")
        ))
        now = anchors.select("vec_id", "label", "vector", "block", lows.alias("lows"), "highs")
        for block in range(total // BLOCK + 1):
            wanted = now.where(F.col("block") == block).drop("block").toPandas()
            found = matches(rows, wanted, same_label, count) if len(wanted) else spark.createDataFrame([], FOUND)
            best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
            found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            found.write.parquet(f"{folder}/turn={turn}/block={block}")
        if share is None:
            break
        # Anchors with a window that is neither full nor searched to its end go on.
        filled = spark.read.parquet(f"{folder}/turn={turn}").where(F.col("rank") == count)
        full = filled.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_set("window").alias("full"))
        both = now.select("vec_id", F.col("lows").alias("searched")).join(full, "vec_id", "left")
        open_windows = F.filter(F.sequence(F.lit(0), F.size("lows") - 1), lambda w: (
            F.get("searched", w) > F.get("lows", w)) & ~F.coalesce(F.array_contains("full", w), F.lit(False)))
        anchors = anchors.join(both, "vec_id").where(F.size(open_windows) > 0).drop("searched", "full").checkpoint()
    found = spark.read.parquet(folder)
    last = found.groupBy("anchor").agg(F.max("turn").alias("turn"))
    return found.join(last, ["anchor", "turn"]).select("anchor", "window", "rank", "score", "vec_id")


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can take part, each number times ``scale`` and rounded down."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    finite = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x))
    # Also leaves out what is infinite.
    square = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    rows = table.select("vec_id", "label", scaled.alias("scaled")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (square < 2.0**62)
    )
    return rows.select("vec_id", "label", F.transform("scaled", lambda x: F.floor(x)).alias("vector")).distinct()


def hard_negatives(table: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """Hard negatives for the rows of ``vec_id, embedding, label`` where ``anchor`` holds.

    A negative of a positive scores from ``least`` percent of it up to the
    same.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    spark, folder = table.sparkSession, work_dir(table.sparkSession, "hard-negatives")
    whole_vectors(table).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Rows that repeat an id all take part, but the id has one anchor.
    anchors = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    farthest = F.array(F.lit(1 << 62))
    every = anchors.withColumns({"lows": F.transform(farthest, lambda x: -x), "highs": farthest})
    fill_windows(rows, every, POSITIVE_STARTS, True, positives).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")

    best = found.groupBy(F.col("anchor").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best")
    )
    windows = anchors.join(best, "vec_id").withColumn("highs", F.col("best.score")).withColumn(
        "lows", F.transform("highs", lambda high: F.ceil(high * least / 100).cast("long"))
    ).drop("best")
    below = fill_windows(rows, windows, NEGATIVE_STARTS, False, negatives)
    return below.select(
        F.col("anchor").alias("anchor_id"), (F.col("window") + 1).alias("place"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    ).join(
        found.select(F.col("anchor").alias("anchor_id"), F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["anchor_id", "place"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
