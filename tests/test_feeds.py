"""Feed jobs against a plain-Python reading of the same landed pages."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lakesync.plans import directory
from lakesync.sources import feeds
from lakesync.sources.field_profile import field_profile
from lakesync.streaming.directory import unsettled_pages
from tests import feeds_by_hand as ref
from tests.compare import normalised_rows, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_matches_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = directory.snapshot(spark.read.parquet(f"{folder}/feed_pages.parquet"))
    assert got.columns == directory.SNAPSHOT_COLUMNS
    assert spark_rows(got) == normalised_rows(ref.snapshot(ref.pages(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_page_health_matches_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert spark_rows(directory.feed_page_health(spark, folder)) == normalised_rows(ref.feed_page_health(folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_directory_sync_laws(spark, data_root, scale):
    """No account is lost, vanished accounts are tombstoned, and a rerun changes nothing."""
    from lakesync.session import work_dir
    from lakesync.sources.tables import TableStore

    folder = os.path.join(data_root, scale)
    history = spark.read.parquet(f"{folder}/directory_history.parquet").select(*directory.BASE_COLUMNS)
    fresh = directory.snapshot(spark.read.parquet(f"{folder}/feed_pages.parquet"))
    store = TableStore(spark, work_dir(spark, "test-sync"))
    first = directory.sync_directory(store, fresh, previous=history)
    flags = first.select("user_id", "account_enabled", "account_deleted").toArrow().to_pylist()
    rows = {r["user_id"]: r for r in flags}
    fresh_ids = {r.user_id for r in fresh.select("user_id").collect()}
    assert {r.user_id for r in history.select("user_id").collect()} <= set(rows)
    for uid, r in rows.items():
        if uid in fresh_ids:
            assert r["account_deleted"] is False
        else:
            assert r["account_deleted"] is True and r["account_enabled"] is False
    second = directory.sync_directory(store, fresh)
    assert spark_rows(second) == spark_rows(first)


def test_empty_snapshot_is_refused(spark, data_root):
    from lakesync.session import work_dir
    from lakesync.sources.tables import TableStore

    folder = os.path.join(data_root, "sf0.001")
    fresh = directory.snapshot(spark.read.parquet(f"{folder}/feed_pages.parquet")).limit(0)
    store = TableStore(spark, work_dir(spark, "test-empty"))
    with pytest.raises(ValueError):
        directory.sync_directory(store, fresh)
    assert not store.exists("directory_raw")


@pytest.mark.parametrize("scale", SCALES)
def test_directory_changes_match_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert spark_rows(directory.directory_changes(spark, folder)) == normalised_rows(ref.directory_changes(folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_jobs_keep_values(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    history = spark.read.parquet(f"{folder}/directory_history.parquet")
    widened = directory.directory_widen_schema(spark, folder)
    assert widened.columns == history.columns
    assert widened.where("account_deleted IS NOT NULL").count() == 0
    fresh = directory.snapshot(spark.read.parquet(f"{folder}/feed_pages.parquet"))
    assert spark_rows(widened.drop("account_deleted")) == spark_rows(fresh)

    migrated = directory.directory_schema_migration(spark, folder)
    kept = [c for c in history.columns if c not in directory.SIGN_IN_COLUMNS]
    assert migrated.columns == kept + directory.SIGN_IN_COLUMNS
    assert [f.dataType.simpleString() for f in migrated.schema.fields[-3:]] == ["timestamp"] * 3
    assert migrated.where(" OR ".join(f"{c} IS NOT NULL" for c in directory.SIGN_IN_COLUMNS)).count() == 0
    assert spark_rows(migrated.select(*kept)) == spark_rows(history.select(*kept))


def test_bodies_are_json_only_as_a_whole(spark):
    # Made-up response bodies, some damaged on purpose.
    bodies = [
        ('{"value":[]}', True), ('{"a":1,"a":2}', True), ("[1, 2]", True), ("{}", True), ('{"value":[]} trailing text', False),
        ("<html></html>", False), ("", False), (None, False), ('{"value":[', False), ("1,2", False),
        ('{"value":[]}] tail', False), ('{"value":[]}],[', False), ("{'value':[]}", False), ('{"value":[]},"x"', False), ("[NaN]", False),
    ]
    rows = spark.createDataFrame(bodies, "body string, want boolean")
    assert rows.where(feeds.is_json(F.col("body")) != F.col("want")).collect() == []
    assert rows.select(feeds.is_json_object(F.lit('\n {"error":{}}'))).first()[0]


def test_differing_items_of_one_id_fail_readers_that_do_not_use_it(spark):
    items = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "id string, n int")
    with pytest.raises(Exception, match="conflicting items"):
        feeds.distinct_items(items).select("n").collect()


def landed(spark, *responses):
    """Made-up responses of the users feed: (page, attempt, status, items)."""
    rows = [
        (i, "users", "https://example.net/users", None, page, attempt, status, json.dumps({"value": items}))
        for i, (page, attempt, status, items) in enumerate(responses)
    ]
    schema = "page_id long, feed string, seed_url string, parent_id string, page_no int, attempt int, http_status int, body string"
    return spark.createDataFrame(rows, schema)


def test_only_text_passes_for_text(spark):
    good = {"id": "a", "mail": None, "onPremisesSyncEnabled": True, "signInActivity": {"lastSignInDateTime": None}, "more": 1}
    row = directory.users_flat(landed(spark, (1, 1, 200, [good]))).first()
    assert (row.user_id, row.mail, row.on_premise_sync_enabled) == ("a", None, "true")
    for wrong in ({"id": 5}, {"mail": True}, {"surname": {"x": 1}}, {"signInActivity": {"lastSignInDateTime": 3}}):
        with pytest.raises(Exception, match="text expected"):
            directory.users_flat(landed(spark, (1, 1, 200, [good | wrong]))).collect()


def test_stream_waits_for_pages_without_a_good_answer(spark):
    answered = landed(spark, (1, 1, 200, [{"id": "a"}]), (2, 1, 429, []), (2, 2, 200, [{"id": "b"}]))
    assert unsettled_pages(answered).isEmpty()
    assert [tuple(r) for r in unsettled_pages(answered.where("attempt = 1")).collect()] == [("https://example.net/users", 2)]


def test_field_profile_counts_every_value(spark):
    items = [{"id": "a", "n": [1, {"x": None}], "o": {"y": True}}, 5, {"id": "b", "id ": 1.5}]
    pages = landed(spark, (1, 1, 200, items), (1, 2, 500, items)).withColumn("fetched_at", F.timestamp_seconds(F.col("attempt")))
    found = {(r.path, r.json_type): r.found for r in field_profile(pages).collect()}
    assert found == {
        ("$", "object"): 2, ("$", "number"): 1, ("$.id", "string"): 2, ("$.id ", "number"): 1, ("$.n", "array"): 1, ("$.n[]", "number"): 1,
        ("$.n[]", "object"): 1, ("$.n[].x", "null"): 1, ("$.o", "object"): 1, ("$.o.y", "boolean"): 1,
    }
    assert field_profile(pages.limit(0)).collect() == []
