"""Hard negatives against a search through all pairs."""

import math
import random

from pyspark.sql import functions as F

from lakesync.llm import hard_negatives as mining
from lakesync.sources.tables import read_table


def expected(rows, every):
    """``(anchor, positive, rank, negative, positive score, negative score)``, comparing each anchor with all rows."""
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if i is not None and label is not None and usable(v)}
    anchors = {}
    for i, label, v in sorted(whole):
        if i % every == 0:
            anchors.setdefault(i, (label, v))
    out = []
    for anchor, (label, v) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, other, w in whole if i != anchor)
        for top, positive, _ in [s for s in scored if s[2]][:5]:
            below = [s for s in scored if not s[2] and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            out += [(anchor, positive, n + 1, i, -top, -s) for n, (s, i, _) in enumerate(below)]
    return sorted(out)


def result(table, every):
    return sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_embeddings_table(spark, data_root):
    for scale in ("sf0.01", "odd"):
        table = read_table(spark, f"{data_root}/{scale}", "embeddings")
        rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
        assert result(table, 20) == expected(rows, 20) != []


def test_odd_vectors_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 7)
    monkeypatch.setattr(mining, "PAIRS_AT_ONCE", 50)
    pick = random.Random(3)
    rows = [(i, [pick.choice((-1.0, -0.5, 0.0, 0.25, 1.0)) for _ in range(pick.choice((9, 9, 12)))], i % 3) for i in range(90)]
    rows += [(100, None, 1), (101, [1.0, None], 1), (102, [float("nan")], 1), (103, [float("inf")], 1), (104, [1.0], None), (None, [1.0], 1)]
    rows += [(105, [], 1), (106, [0.0] * 9, 1), (110, [3000.0] * 9, 2), (120, [2900.0] * 9, 1), rows[4], rows[10]]
    rows += [(i, [1e-9] * 9, 5) for i in (200, 201)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<float>, label int, rank int, score int")
    assert result(table, 10) == expected(rows, 10) != []


def test_without_anchors(spark):
    assert result(spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int"), 10) == []
    assert result(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 10) == []
