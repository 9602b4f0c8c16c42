"""Held-out accuracy of the quality model, its identity, and odd rows."""

import numpy as np

from lakesync.llm import quality
from lakesync.sources.tables import read_table


def test_linear_time_score_equals_all_pairs():
    machine = quality.Machine()
    slots, values = quality.features("Some words, some MORE words 12!")
    pairs = sum(
        machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j]
        for i in range(len(slots)) for j in range(i)
    )
    assert np.isclose(machine.raw(slots, values)[0], pairs)


def test_held_out_documents_are_ranked_right(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.document_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    rows = scored.select("score", "predicted", "quality").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    auc = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    right = np.mean([r.predicted == r.quality for r in rows])
    assert auc > 0.9 and right > 0.85, (auc, right, len(good), len(bad))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "x", 1), (2, "y " * 50_000, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    assert [r.score for r in quality.score_documents(docs, labels).collect()] == [0.5] * 4
    assert quality.score_documents(docs.limit(0), labels).count() == 0
