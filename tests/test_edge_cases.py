"""Edge cases on small rows built here, with odd rows on purpose."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from lakesync.functions.timestamps import parse_iso_instant
from lakesync.operators.intervals import attach_covering_span, coalesce_spans, flag_covered
from lakesync.plans import attendance
from lakesync.sources.feeds import classify_pages, final_pages, unwrap_items
from lakesync.sources.tables import TableStore

D = dt.date
SPANS = "sid string, start_date date, end_date date, eid string"
FACTS = "id string, sid string, d date"


def _spans(spark, rows):
    return spark.createDataFrame(rows, SPANS)


def test_flag_bounds_nulls_and_repeats(spark):
    spans = _spans(spark, [
        ("s1", D(2025, 1, 1), D(2025, 1, 31), "e1"),
        ("s1", D(2025, 1, 20), D(2025, 2, 10), "e2"),   # overlaps e1
        ("s1", D(2025, 3, 1), None, "e3"),              # still open
        ("s2", None, D(2025, 12, 31), "e4"),            # no start: never covers
        ("s3", D(2025, 5, 1), D(2025, 4, 1), "e5"),     # ends before it starts
    ])
    facts = spark.createDataFrame([
        ("a", "s1", D(2025, 1, 1)),    # on the start
        ("b", "s1", D(2025, 2, 10)),   # on the end
        ("c", "s1", D(2025, 2, 11)),   # a day outside, in the gap
        ("d", "s1", D(2025, 1, 25)),   # two spans cover: still one row
        ("e", "s1", D(2030, 1, 1)),    # open end
        ("f", "s2", D(2025, 6, 1)),
        ("g", "s3", D(2025, 4, 15)),
        ("h", None, D(2025, 1, 5)),
        ("i", "s1", None),
        ("j", "S1", D(2025, 1, 5)),    # other case: no match
        ("k", "s1", D(2025, 1, 5)),    # three rows share an id,
        ("k", "s1", D(2025, 1, 6)),    # two covered,
        ("k", "s1", D(2025, 2, 20)),   # one not
    ], FACTS)
    out = flag_covered(facts, spans, "sid", "d", out="v").select("id", "d", "v").collect()
    got = sorted((r.id, r.d, r.v) for r in out)
    assert len(out) == 13
    flags = {}
    for i, d, v in got:
        flags.setdefault(i, []).append(v)
    assert flags == {
        "a": [1], "b": [1], "c": [0], "d": [1], "e": [1], "f": [0], "g": [0], "h": [0], "i": [0],
        "j": [0], "k": [1, 1, 0],
    }


def test_covering_span_prefers_latest_start_then_smallest_id(spark):
    spans = _spans(spark, [
        ("s1", D(2025, 1, 1), None, "e9"),
        ("s1", D(2025, 2, 1), None, "e5"),
        ("s1", D(2025, 2, 1), D(2025, 3, 1), "e3"),
    ])
    facts = spark.createDataFrame([("x", "s1", D(2025, 2, 15)), ("y", "s1", D(2025, 1, 15)),
                                   ("z", "s1", D(2024, 1, 1))], FACTS)
    out = attach_covering_span(facts, spans, "sid", "d", span_id="eid").collect()
    got = {r.id: (r.span_id, r.span_start) for r in out}
    assert got == {"x": ("e3", D(2025, 2, 1)), "y": ("e9", D(2025, 1, 1)), "z": (None, None)}


def test_coalesce_joins_overlapping_and_adjoining(spark):
    spans = _spans(spark, [
        ("s1", D(2025, 1, 1), D(2025, 1, 10), "a"),
        ("s1", D(2025, 1, 11), D(2025, 1, 20), "b"),   # adjoins a
        ("s1", D(2025, 1, 22), D(2025, 1, 25), "c"),   # a gap of one day
        ("s1", D(2025, 1, 24), None, "d"),             # overlaps c, open
        ("s1", None, D(2025, 1, 2), "x"),              # ignored
    ])
    out = sorted(tuple(r) for r in coalesce_spans(spans, "sid").select("sid", "start_date", "end_date", "spans").collect())
    assert out == [("s1", D(2025, 1, 1), D(2025, 1, 20), 2), ("s1", D(2025, 1, 22), None, 2)]


def test_iso_instants(spark):
    df = spark.createDataFrame(
        [("2024-03-01T10:00:00+01:00",), ("2025-07-16T19:44:55.2498249Z",), ("x",), ("2025-07-16 19:44:55Z",),
         ("2025-07-16T19:44:55",), (None,)], "s string")
    got = [r.t for r in df.select(parse_iso_instant("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert got[1] == dt.datetime(2025, 7, 16, 19, 44, 55, 249824)
    assert got[2:] == [None, None, None, None]


PAGE = "page_id bigint, feed string, seed_url string, parent_id string, page_no int, attempt int, http_status int, body string"


def test_page_classes_and_final_attempts(spark):
    pages = spark.createDataFrame([
        (1, "users", "s", None, 1, 1, 502, "<html>bad gateway</html>"),
        (2, "users", "s", None, 1, 2, 403, '{"error": {"code": "Forbidden", "message": "no"}}'),
        (3, "users", "s", None, 2, 1, 500, "{}"),
        (4, "users", "s", None, 2, 2, 429, '{"error": {"code": "TooManyRequests"}}'),
        (5, "users", "s", None, 3, 1, 200, '{"value": []}'),
    ], PAGE)
    got = {r.page_id: (r.status_class, r.error_code, r.error_message, r.is_last)
           for r in classify_pages(pages).collect()}
    assert got[1] == ("non_json", None, None, False)
    assert got[2] == ("failed", "Forbidden", "no", True)
    assert got[3] == ("failed", "UNKNOWN", "{}", False)
    assert got[4] == ("throttled", "TooManyRequests", '{"error": {"code": "TooManyRequests"}}', True)
    assert got[5] == ("ok", None, None, True)
    with pytest.raises(Exception):
        final_pages(pages, "users").collect()
    assert final_pages(pages, "users", strict=False).count() == 1


def test_unwrap_items_rules(spark):
    schema = "id STRING, on BOOLEAN"
    ok = spark.createDataFrame([
        (1, "f", "s", None, 1, 1, 200, json.dumps({"value": [{"id": "a", "on": True, "extra": 1}, {"id": "b"}]})),
        (2, "f", "s", None, 2, 1, 200, json.dumps({"value": []})),
        (3, "f", "s", None, 3, 1, 200, json.dumps({"other": 1})),
    ], PAGE)
    rows = sorted(tuple(r) for r in unwrap_items(ok, schema).collect())
    assert rows == [("a", True), ("b", None)]
    wrong_type = spark.createDataFrame([(1, "f", "s", None, 1, 1, 200, json.dumps({"value": [{"id": "a", "on": "yes"}]}))], PAGE)
    with pytest.raises(Exception):
        unwrap_items(wrong_type, schema).collect()
    not_array = spark.createDataFrame([(1, "f", "s", None, 1, 1, 200, json.dumps({"value": "x"}))], PAGE)
    with pytest.raises(Exception):
        unwrap_items(not_array, schema).collect()


def test_store_refuses_schema_change_and_keeps_old_version(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}/store")
    store.write("t", spark.createDataFrame([(1,)], "a int"))
    with pytest.raises(ValueError):
        store.write("t", spark.createDataFrame([("x",)], "a string"), allow_schema_change=False)
    bad = spark.createDataFrame([(1,)], "a int").select(F.raise_error(F.lit("boom")).cast("int").alias("a"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert [tuple(r) for r in store.read("t").collect()] == [(1,)]


def test_overlapping_pairs_once_across_years(spark):
    from lakesync.operators.intervals import overlapping_pairs

    spans = _spans(spark, [
        ("s1", D(2020, 3, 1), D(2024, 6, 30), "a"),    # long span, many years
        ("s1", D(2022, 12, 31), D(2023, 1, 2), "b"),   # overlap with a crosses a year end
        ("s1", D(2024, 6, 30), None, "c"),             # touches a on its last day, open
        ("s1", D(2025, 1, 1), D(2025, 1, 1), "d"),     # inside c only
        ("s1", D(2019, 1, 1), D(2019, 12, 31), "e"),   # before all
        ("s2", D(2021, 1, 1), None, "f"),
        ("s2", D(2021, 5, 1), D(2020, 1, 1), "g"),     # ends before it starts: ignored
    ])
    got = sorted((r.a_eid, r.b_eid) for r in overlapping_pairs(spans, "sid", "eid").collect())
    assert got == [("a", "b"), ("a", "c"), ("c", "d")]


def test_covering_span_carries_extra_columns(spark):
    spans = spark.createDataFrame([
        ("s1", D(2025, 1, 1), None, "e1", "school-a"),
        ("s1", D(2025, 3, 1), D(2025, 3, 31), "e2", "school-b"),
    ], "sid string, start_date date, end_date date, eid string, school string")
    facts = spark.createDataFrame([("x", "s1", D(2025, 3, 5)), ("y", "s1", D(2025, 2, 5)), ("z", None, None)], FACTS)
    out = attach_covering_span(facts, spans, "sid", "d", span_id="eid", extra=(("school", "enrolled_at"),))
    got = {r.id: (r.span_id, r.enrolled_at) for r in out.collect()}
    assert got == {"x": ("e2", "school-b"), "y": ("e1", "school-a"), "z": (None, None)}


def test_phone_required_fields_inside_arrays(spark, tmp_path):
    from lakesync.plans import directory

    # Made-up phone-feed pages with deliberately incomplete items.
    items = [
        {"id": "u1", "userPrincipalName": "a@x", "telephoneNumbers": [{"telephoneNumber": "1", "assignmentCategory": "primary"}]},
        {"userPrincipalName": "b@x", "telephoneNumbers": [{"assignmentCategory": "primary"}]},
        {"id": "u3", "userPrincipalName": None, "telephoneNumbers": [{"telephoneNumber": "3"}, {"telephoneNumber": "4", "assignmentCategory": "alternate"}]},
        {"id": "u4", "userPrincipalName": "d@x", "telephoneNumbers": None},
        {"id": "u5", "userPrincipalName": "e@x"},
    ]
    rows = [
        (7, "phones", "s", None, 1, 1, 200, json.dumps({"value": items})),
        (7, "phones", "s", None, 1, 1, 200, json.dumps({"value": items})),    # landed twice
        (8, "phones", "s", None, 2, 1, 502, "<html>bad gateway</html>"),        # not a JSON page
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, PAGE).write.parquet(str(folder / "feed_pages.parquet"))
    got = sorted((tuple(r) for r in directory.phone_feed_required_fields(spark, str(folder)).collect()),
                 key=lambda t: (t[0], t[1], t[2] or 0, t[3]))
    assert got == [
        (7, 2, None, "id"),
        (7, 2, 1, "telephoneNumber"),
        (7, 3, None, "userPrincipalName"),
        (7, 3, 1, "assignmentCategory"),
    ]


def test_missing_exactly_a_tenth_is_persistent(spark, tmp_path):
    from lakesync.plans.attendance_reports import persistent_absentees

    day = dt.date(2025, 1, 6)
    rows = [(s, "y", i > 0, True, 1, day) for s, marks in (("s", 10), ("t", 11)) for i in range(marks)]
    spark.createDataFrame(
        rows, "student_unique_id string, academic_year_name string, is_present boolean, is_possible_attendance boolean, valid_mark int, date date"
    ).write.parquet(str(tmp_path / "roll_call_history.parquet"))
    assert [r.student_unique_id for r in persistent_absentees(spark, str(tmp_path)).collect()] == ["s"]


def test_attendance_merge_flags_its_batch_once(spark, data_root):
    def enrolment_scans(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Relation [enrolment_unique_id")

    marks, enrolments, history = (
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("roll_call_marks", "enrolments", "roll_call_history")
    )
    versions = attendance.batch_versions(marks)
    once = enrolment_scans(attendance.flag_marks(marks, enrolments))
    assert once > 0
    assert enrolment_scans(attendance.merge_marks(history, versions, enrolments, D(2025, 1, 1))) == once
    assert enrolment_scans(attendance.upsert_marks(history, versions, enrolments)) == once
