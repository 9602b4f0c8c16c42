"""Slot table: even shares, few moves, and placement of every row."""

from collections import Counter

from lakesync.llm.placement import SHARDS, fill_slots, place


def test_shares_are_even_and_few_slots_move():
    full, less = fill_slots(SHARDS), fill_slots(SHARDS[:-1])
    shares = Counter(full).values()
    assert max(shares) - min(shares) <= 1
    kept = sum(a == b for a, b in zip(full, less) if a != len(SHARDS) - 1)
    assert kept > 0.9 * len(full)


def test_every_row_is_placed(spark):
    docs = spark.createDataFrame([(i % 50 or None, "x") for i in range(200)], "doc_id long, slot string")
    rows = place(docs).collect()
    assert len(rows) == 200 and len({(r.doc_id, r.shard) for r in rows}) == 50
    assert place(docs.limit(0)).count() == 0
