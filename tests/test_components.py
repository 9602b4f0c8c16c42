"""Connected components: long chains and shared groups."""

from lakesync.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    rows = [(i, f"g{i}") for i in range(1000)] + [(i + 1, f"g{i}") for i in range(999)] + [(5000, "alone"), (None, "g1")]
    found = dict(connected_components(spark.createDataFrame(rows, "n int, g string"), "n", "g").collect())
    assert found == {i: 0 for i in range(1000)} | {5000: 5000}
