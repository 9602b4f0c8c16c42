"""SimHash components against a comparison of all fingerprints."""

import random

import xxhash

from lakesync.llm import simhash


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "a B c d e a b c".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("a B\tc d\n e a b c") % (1 << 64) == want
    assert simhash.fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def linked(values):
    """Smallest value reachable over links of at most two bits."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            best = min(label[b] for b in values if bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
            changed |= best < label[a]
            label[a] = min(best, label[a])
    return label


def test_links_equal_brute_force_with_and_without_crowded_keys(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.add(base)
            base ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (1 << rng.randrange(64) if rng.random() < .2 else 0)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = linked(values)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    for crowded in (64, 1):
        found = {r.node: r.component for r in simhash.star_components(simhash.near_pairs(prints, crowded=crowded)).collect()}
        assert {v: found.get(v, v) for v in values} == want


def test_odd_rows(spark):
    rows = [(3, "x y z w", 1), (1, "x y z w", 2), (1, "x y z w", 2), (7, None, 3), (5, "", 4), (None, "q r s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, None), (1, 1), (1, 1), (3, 1), (5, 5), (7, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    rows = [(3, "x y z w", 1, "a"), (1, "x y z w", 2, "b"), (1, "x y z w", 2, "b"), (7, None, 3, "c"), (None, "q r s", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _fingerprint int, row string")
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
