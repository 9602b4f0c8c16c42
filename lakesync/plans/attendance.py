"""Register marks: validity flags, batch hygiene and the history merge.

The school information system delivers the latest extract of register marks
(the *batch*).  The attendance job

1. labels the batch's versions (``lakesync.operators.versions``): exact
   repeats once, the newest version per record key, and a quarantine of
   NULL keys and keys whose newest version is ambiguous;
2. flags each mark 1 when one of the student's enrolment spans covers its
   date (``lakesync.operators.intervals``);
3. merges the flagged batch into the mark history by record key, deleting
   history marks the batch no longer holds, but only from the batch's
   earliest date on (earlier history is outside the extract's window);
4. stores the quarantine and the new history, each replacing the old
   version only once written in full.

The functions named like the reports take ``(spark, folder)`` and read the
Parquet tables in ``folder``; the others work on DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.timestamps import parse_change_time
from lakesync.operators.intervals import attach_covering_span, covered_facts, flag_covered
from lakesync.operators.merge import merge_upsert, merge_window_delete
from lakesync.operators.versions import STATUS, key_status, version_status
from lakesync.session import work_dir
from lakesync.sources.tables import TableStore, read_table

KEY = "attendance_roll_call_record_unique_id"
STUDENT = "student_unique_id"

MARK_COLUMNS = [
    "attendance_roll_call_record_id",
    "attendance_roll_call_record_unique_id",
    "student_unique_id",
    "student_id",
    "application_id",
    "attendance_roll_call_id",
    "attendance_roll_call_unique_id",
    "raw_mark",
    "mark_code",
    "minutes_late",
    "period",
    "date",
    "academic_year_unique_id",
    "academic_year_id",
    "academic_year_name",
    "is_present",
    "is_authorized_absent",
    "is_unauthorized_absent",
    "is_possible_attendance",
    "record_changed_in_warehouse_datetime",
    "academic_year_code",
    "extraction_date_time",
]
HISTORY_COLUMNS = MARK_COLUMNS + ["valid_mark"]


# ---------------------------------------------------------------- DataFrame level


def marks_changed_at() -> F.Column:
    return parse_change_time(F.col("record_changed_in_warehouse_datetime"))


def batch_versions(marks: DataFrame) -> DataFrame:
    """Distinct batch rows labelled latest / older / tied / null_key."""
    return version_status(marks.select(*MARK_COLUMNS), KEY, marks_changed_at())


def flag_marks(marks: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Marks plus ``valid_mark`` (1 when an enrolment span covers the date)."""
    return flag_covered(marks, enrolments, STUDENT, "date", out="valid_mark")


def delete_bound(marks: DataFrame) -> dt.date | None:
    """Earliest mark date over every batch row; None for an undated batch."""
    return marks.agg(F.min("date")).first()[0]


def merge_marks(
    history: DataFrame, versions: DataFrame, enrolments: DataFrame, bound: dt.date | None
) -> DataFrame:
    """The next mark history (see module docstring)."""
    clean = flag_marks(versions.where(F.col(STATUS) == "latest").drop(STATUS), enrolments)
    return merge_window_delete(
        history.select(*HISTORY_COLUMNS),
        clean.select(*HISTORY_COLUMNS),
        KEY,
        "date",
        F.lit(bound).cast("date"),
        batch_keys=key_status(versions, KEY),
    )


def quarantine_rows(versions: DataFrame) -> DataFrame:
    """Batch rows the merge refuses, with their reason."""
    return versions.where(F.col(STATUS).isin("null_key", "tied")).select(
        *MARK_COLUMNS,
        F.when(F.col(STATUS) == "tied", F.lit("tied_versions"))
        .otherwise(F.lit("null_key"))
        .alias("reason"),
    )


def sync_attendance(
    store: TableStore,
    marks: DataFrame,
    enrolments: DataFrame,
    history_table: str = "roll_call_history",
    quarantine_table: str = "roll_call_quarantine",
    previous: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Run the attendance merge against ``store``; returns (history, row count).

    The current history is the store's latest version of ``history_table``,
    or ``previous`` when the last run's table lives elsewhere.  The first
    load stores the flagged batch as the history.  Every write is a new
    version that replaces the old only once complete, and the merge is
    idempotent, so a rerun after a stop yields the same table.
    """
    versions = batch_versions(marks).persist()
    try:
        store.write(quarantine_table, quarantine_rows(versions))
        if previous is None and store.exists(history_table):
            previous = store.read(history_table)
        if previous is not None:
            # Removing copies cannot change the earliest date, so the bound
            # comes from the cached versions rather than a second scan.
            nxt = merge_marks(previous, versions, enrolments, delete_bound(versions))
        else:
            latest = versions.where(F.col(STATUS) == "latest").drop(STATUS)
            nxt = flag_marks(latest, enrolments).select(*HISTORY_COLUMNS)
        written = store.write(history_table, nxt)
    finally:
        versions.unpersist()
    return written, written.count()


def upsert_marks(history: DataFrame, versions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Upsert the newest batch versions into history, deleting nothing."""
    latest = versions.where(F.col(STATUS) == "latest").drop(STATUS)
    clean = flag_marks(latest, enrolments).select(*HISTORY_COLUMNS)
    return merge_upsert(history.select(*HISTORY_COLUMNS), clean, KEY, source_keys=latest)


def upsert_batch(
    store: TableStore,
    marks: DataFrame,
    enrolments: DataFrame,
    table: str = "roll_call_history",
    previous: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch into the stored history (or ``previous``); the first load becomes the history."""
    versions = batch_versions(marks).persist()
    try:
        if previous is None and store.exists(table):
            previous = store.read(table)
        if previous is None:
            previous = store.spark.createDataFrame([], flag_marks(versions.drop(STATUS), enrolments).select(*HISTORY_COLUMNS).schema)
        return store.write(table, upsert_marks(previous, versions, enrolments))
    finally:
        versions.unpersist()


def merge_outcome(
    history: DataFrame, versions: DataFrame, enrolments: DataFrame, bound: dt.date | None
) -> DataFrame:
    """Keys updated, inserted, kept and deleted by the merge, and how many valid.

    One pass over the labelled batch, already partitioned on the key, gives
    each key its ambiguity and the student and date of its newest version;
    only those are flagged, and history meets them in one join on the key.
    """
    latest = F.col(STATUS) == "latest"
    keys = (
        versions.where(F.col(STATUS) != "null_key")
        .groupBy(KEY)
        .agg(
            F.max((F.col(STATUS) == "tied").cast("int")).cast("boolean").alias("left_out"),
            F.max(F.when(latest, F.col(STUDENT))).alias(STUDENT),
            F.max(F.when(latest, F.col("date"))).alias("date"),
        )
    )
    flagged = flag_marks(keys, enrolments).select(
        KEY, "left_out", F.when(~F.col("left_out"), F.col("valid_mark")).alias("new_valid")
    )
    old = history.select(KEY, "date", F.col("valid_mark").alias("old_valid"), F.lit(True).alias("in_history"))
    both = old.join(flagged, KEY, "full_outer")
    b = F.lit(bound).cast("date")
    outcome = (
        F.when(F.col("left_out") == F.lit(False), F.when(F.col("in_history"), "updated").otherwise("inserted"))
        .when(F.col("left_out") == F.lit(True), F.when(F.col("in_history"), "kept"))
        .when(F.col("date").isNull() | b.isNull() | (F.col("date") < b), "kept")
        .otherwise("deleted")
    )
    valid = (
        F.when(F.col("left_out") == F.lit(False), F.col("new_valid"))
        .when(outcome == "kept", F.col("old_valid"))
        .otherwise(F.lit(0))
    )
    return (
        both.select(outcome.alias("outcome"), valid.alias("v"))
        .where(F.col("outcome").isNotNull())
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("v") == 1, 1)).alias("flagged_valid"),
        )
    )


# ---------------------------------------------------------------- (spark, folder) jobs


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "roll_call_marks"),
        read_table(spark, folder, "enrolments"),
        read_table(spark, folder, "roll_call_history"),
    )


def attendance_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest mark batch into the previous run's mark history.

    The merged history is stored in a fresh table store under the session's
    shared folder and returned read back.
    """
    marks, enrolments, history = _inputs(spark, folder)
    store = TableStore(spark, work_dir(spark, "attendance-sync"))
    written, _ = sync_attendance(store, marks, enrolments, previous=history.select(*HISTORY_COLUMNS))
    return written


def mark_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the flagged batch into a working copy of the history, deleting nothing."""
    marks, enrolments, history = _inputs(spark, folder)
    return upsert_batch(TableStore(spark, work_dir(spark, "mark-upsert")), marks, enrolments, previous=history)


def attendance_merge_outcome(spark: SparkSession, folder: str) -> DataFrame:
    marks, enrolments, history = _inputs(spark, folder)
    return merge_outcome(history, batch_versions(marks), enrolments, delete_bound(marks))


def attendance_batch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks")
    return quarantine_rows(batch_versions(marks))


def attendance_delete_bound(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks")
    return marks.agg(F.min("date").alias("min_date"), F.count(F.lit(1)).alias("batch_rows"))


def attendance_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks").select(*MARK_COLUMNS)
    return flag_marks(marks, read_table(spark, folder, "enrolments"))


def covered_marks(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks").select(*MARK_COLUMNS)
    return covered_facts(marks, read_table(spark, folder, "enrolments"), STUDENT, "date")


def marks_with_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks").select(KEY, STUDENT, "date")
    return attach_covering_span(
        marks,
        read_table(spark, folder, "enrolments"),
        STUDENT,
        "date",
        span_id="enrolment_unique_id",
        out_id="enrolment_unique_id",
        out_start="enrolment_start",
    )


def marks_outside_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and student, marks no enrolment span covers, and why."""
    marks = read_table(spark, folder, "roll_call_marks").select("application_id", STUDENT, "date")
    enrolments = read_table(spark, folder, "enrolments")
    flagged = flag_marks(marks, enrolments).where(F.col("valid_mark") == 0)
    enrolled = enrolments.select(F.col(STUDENT).alias("__s")).distinct().withColumn("__has", F.lit(True))
    with_reason = flagged.join(enrolled, flagged[STUDENT] == enrolled["__s"], "left")
    return with_reason.groupBy("application_id", STUDENT).agg(
        F.count(F.lit(1)).alias("outside_marks"),
        F.count(F.when(F.col("__has").isNull(), 1)).alias("no_enrolment"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def stale_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "roll_call_history").select(KEY, STUDENT, "date", "valid_mark")
    flagged = flag_covered(
        history, read_table(spark, folder, "enrolments"), STUDENT, "date", out="current"
    )
    return flagged.where(
        F.col("valid_mark").isNull() | (F.col("valid_mark") != F.col("current"))
    ).select(KEY, STUDENT, "date", F.col("valid_mark").alias("stored"), "current")


def late_corrections(spark: SparkSession, folder: str, lag_days: int = 14) -> DataFrame:
    """Batch marks changed more than ``lag_days`` after the day they record."""
    marks = read_table(spark, folder, "roll_call_marks").select(*MARK_COLUMNS).dropDuplicates()
    timed = marks.withColumn("changed_at", marks_changed_at()).where(
        F.col("changed_at").isNotNull() & F.col("date").isNotNull()
    )
    lag = F.datediff(F.to_date("changed_at"), F.col("date"))
    return timed.where(lag > lag_days).select(
        KEY, STUDENT, "application_id", "date", "mark_code", "changed_at", lag.cast("int").alias("lag")
    )


def batch_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys arriving more than once: rows, distinct versions and extracts.

    Distinct versions are counted by grouping on (key, whole row) first, so
    no per-key list of rows is ever built, and copies of one row are
    collapsed by map-side partial aggregation before any shuffle.
    """
    marks = read_table(spark, folder, "roll_call_marks").select(*MARK_COLUMNS).where(F.col(KEY).isNotNull())
    per_version = marks.groupBy(*MARK_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(KEY)
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("extraction_date_time").alias("extracts"),
        )
        .where(F.col("rows") > 1)
        .select(KEY, F.col("rows").cast("bigint"), "versions", "extracts")
    )


def marks_at_other_school(spark: SparkSession, folder: str) -> DataFrame:
    """Marks recorded at one school while the student is enrolled at another.

    Each mark is attributed to its covering enrolment as in
    ``marks_with_enrolment`` (latest start, then smallest id); marks whose
    enrolment belongs to a different school are counted per (recording
    school, enrolling school), with the students concerned.  Such marks
    usually mean a register entry under the wrong school.
    """
    marks = read_table(spark, folder, "roll_call_marks").select("application_id", STUDENT, "date")
    attached = attach_covering_span(
        marks,
        read_table(spark, folder, "enrolments"),
        STUDENT,
        "date",
        span_id="enrolment_unique_id",
        extra=(("application_id", "enrolled_application_id"),),
    )
    other = attached.where(
        F.col("span_id").isNotNull() & ~F.col("application_id").eqNullSafe(F.col("enrolled_application_id"))
    )
    return other.groupBy("application_id", "enrolled_application_id").agg(
        F.count(F.lit(1)).alias("marks"), F.count_distinct(STUDENT).alias("students")
    )


def mark_code_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the merge rewrites stored mark codes, per school.

    For every key the batch updates (its single newest version), compare the
    stored mark code with the new one; count keys per (school, old code, new
    code) where they differ, NULL counting as a value.  Large counts of one
    change (e.g. a late-arrival code replaced by an absence) show a pattern
    of corrections worth a look before the sync lands.
    """
    marks, _, history = _inputs(spark, folder)
    latest = batch_versions(marks).where(F.col(STATUS) == "latest").select(
        KEY, "application_id", F.col("mark_code").alias("new_code")
    )
    old = history.select(KEY, F.col("mark_code").alias("old_code"))
    changed = latest.join(old, KEY).where(~F.col("old_code").eqNullSafe(F.col("new_code")))
    return changed.groupBy("application_id", "old_code", "new_code").agg(F.count(F.lit(1)).alias("keys"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CHANGED_AT_SQL = (
    "coalesce(try_strptime(record_changed_in_warehouse_datetime, '%Y-%m-%d %H:%M:%S.%g'),"
    " try_strptime(record_changed_in_warehouse_datetime, '%Y-%m-%dT%H:%M:%SZ'))"
)

_COVERED_SQL = """EXISTS (SELECT 1 FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
      AND e.start_date <= m.date AND (e.end_date >= m.date OR e.end_date IS NULL))"""

ATTENDANCE_VALIDITY_FLAGS_SQL = f"""
SELECT m.*, CASE WHEN {_COVERED_SQL} THEN 1 ELSE 0 END::INT AS valid_mark
FROM roll_call_marks m
"""

COVERED_MARKS_SQL = f"SELECT m.* FROM roll_call_marks m WHERE {_COVERED_SQL}"

ATTENDANCE_DELETE_BOUND_SQL = (
    "SELECT min(date) AS min_date, count(*)::BIGINT AS batch_rows FROM roll_call_marks"
)

_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM roll_call_marks),
t AS (SELECT d.*, {_CHANGED_AT_SQL} AS ts FROM d),
r AS (
  SELECT t.*,
    (ts IS NOT DISTINCT FROM max(ts) OVER (PARTITION BY attendance_roll_call_record_unique_id)) AS is_top
  FROM t WHERE attendance_roll_call_record_unique_id IS NOT NULL),
v AS (
  SELECT r.*, sum(CASE WHEN is_top THEN 1 ELSE 0 END)
     OVER (PARTITION BY attendance_roll_call_record_unique_id) AS n_top FROM r)
"""

ATTENDANCE_BATCH_QUARANTINE_SQL = f"""
{_VERSIONS_SQL}
SELECT * EXCLUDE (ts, is_top, n_top), 'tied_versions' AS reason FROM v WHERE is_top AND n_top > 1
UNION ALL
SELECT DISTINCT *, 'null_key' AS reason FROM roll_call_marks
WHERE attendance_roll_call_record_unique_id IS NULL
"""

_MERGE_SQL = f"""
{_VERSIONS_SQL},
clean AS (SELECT * EXCLUDE (ts, is_top, n_top) FROM v WHERE is_top AND n_top = 1),
flagged AS (
  SELECT m.*, CASE WHEN {_COVERED_SQL} THEN 1 ELSE 0 END::INT AS valid_mark FROM clean m),
tied AS (SELECT DISTINCT attendance_roll_call_record_unique_id AS k FROM v WHERE is_top AND n_top > 1),
bound AS (SELECT min(date) AS b FROM roll_call_marks)
"""

ATTENDANCE_SYNC_SQL = f"""
{_MERGE_SQL}
SELECT * FROM flagged
UNION ALL
SELECT h.* FROM roll_call_history h, bound
WHERE h.attendance_roll_call_record_unique_id NOT IN (SELECT attendance_roll_call_record_unique_id FROM flagged)
  AND (h.attendance_roll_call_record_unique_id IN (SELECT k FROM tied)
       OR h.date IS NULL OR bound.b IS NULL OR h.date < bound.b)
"""

MARK_HISTORY_UPSERT_SQL = f"""
{_MERGE_SQL}
SELECT * FROM flagged
UNION ALL
SELECT h.* FROM roll_call_history h
WHERE h.attendance_roll_call_record_unique_id NOT IN (SELECT attendance_roll_call_record_unique_id FROM flagged)
"""

ATTENDANCE_MERGE_OUTCOME_SQL = f"""
{_MERGE_SQL},
o AS (
  SELECT CASE WHEN f.attendance_roll_call_record_unique_id IS NOT NULL THEN 'updated'
              WHEN h.attendance_roll_call_record_unique_id IN (SELECT k FROM tied) THEN 'kept'
              WHEN h.date IS NULL OR bound.b IS NULL OR h.date < bound.b THEN 'kept'
              ELSE 'deleted' END AS outcome,
         CASE WHEN f.attendance_roll_call_record_unique_id IS NOT NULL THEN f.valid_mark
              WHEN h.attendance_roll_call_record_unique_id IN (SELECT k FROM tied)
                   OR h.date IS NULL OR bound.b IS NULL OR h.date < bound.b THEN h.valid_mark
              ELSE 0 END AS v
  FROM roll_call_history h CROSS JOIN bound
  LEFT JOIN flagged f USING (attendance_roll_call_record_unique_id)
  UNION ALL
  SELECT 'inserted', f.valid_mark FROM flagged f
  WHERE f.attendance_roll_call_record_unique_id NOT IN (
    SELECT attendance_roll_call_record_unique_id FROM roll_call_history))
SELECT outcome, count(*)::BIGINT AS keys, count(*) FILTER (WHERE v = 1)::BIGINT AS flagged_valid
FROM o GROUP BY outcome
"""

MARKS_WITH_ENROLMENT_SQL = """
SELECT m.attendance_roll_call_record_unique_id, m.student_unique_id, m.date,
  (SELECT e.enrolment_unique_id FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
     AND e.start_date <= m.date AND (e.end_date >= m.date OR e.end_date IS NULL)
   ORDER BY e.start_date DESC, e.enrolment_unique_id ASC LIMIT 1) AS enrolment_unique_id,
  (SELECT e.start_date FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
     AND e.start_date <= m.date AND (e.end_date >= m.date OR e.end_date IS NULL)
   ORDER BY e.start_date DESC, e.enrolment_unique_id ASC LIMIT 1) AS enrolment_start
FROM roll_call_marks m
"""

MARKS_OUTSIDE_ENROLMENT_SQL = f"""
SELECT application_id, student_unique_id, count(*)::BIGINT AS outside_marks,
  count(*) FILTER (WHERE student_unique_id IS NULL OR student_unique_id NOT IN
        (SELECT student_unique_id FROM enrolments))::BIGINT AS no_enrolment,
  count(*) FILTER (WHERE date IS NULL)::BIGINT AS null_date,
  min(date) AS first_date, max(date) AS last_date
FROM roll_call_marks m WHERE NOT {_COVERED_SQL}
GROUP BY application_id, student_unique_id
"""

STALE_VALIDITY_FLAGS_SQL = f"""
SELECT * FROM (
  SELECT m.attendance_roll_call_record_unique_id, m.student_unique_id, m.date,
         m.valid_mark AS stored, CASE WHEN {_COVERED_SQL} THEN 1 ELSE 0 END::INT AS current
  FROM roll_call_history m)
WHERE stored IS NULL OR stored <> current
"""

LATE_CORRECTIONS_SQL = f"""
SELECT attendance_roll_call_record_unique_id, student_unique_id, application_id, date, mark_code,
       changed_at, (CAST(changed_at AS DATE) - date)::INT AS lag
FROM (SELECT DISTINCT *, {_CHANGED_AT_SQL} AS changed_at FROM roll_call_marks)
WHERE changed_at IS NOT NULL AND date IS NOT NULL AND CAST(changed_at AS DATE) - date > 14
"""

BATCH_DUPLICATE_REPORT_SQL = """
SELECT attendance_roll_call_record_unique_id, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM roll_call_marks x
     WHERE x.attendance_roll_call_record_unique_id = m.attendance_roll_call_record_unique_id))::BIGINT
     AS versions,
  count(DISTINCT extraction_date_time)::BIGINT AS extracts
FROM roll_call_marks m WHERE attendance_roll_call_record_unique_id IS NOT NULL
GROUP BY attendance_roll_call_record_unique_id HAVING count(*) > 1
"""

MARK_CODE_CHANGES_SQL = f"""
{_VERSIONS_SQL},
clean AS (SELECT * EXCLUDE (ts, is_top, n_top) FROM v WHERE is_top AND n_top = 1)
SELECT c.application_id, h.mark_code AS old_code, c.mark_code AS new_code, count(*)::BIGINT AS keys
FROM clean c JOIN roll_call_history h USING (attendance_roll_call_record_unique_id)
WHERE h.mark_code IS DISTINCT FROM c.mark_code
GROUP BY 1, 2, 3
"""

MARKS_AT_OTHER_SCHOOL_SQL = """
WITH a AS (
  SELECT m.application_id, m.student_unique_id,
    (SELECT e.application_id FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
       AND e.start_date <= m.date AND (e.end_date >= m.date OR e.end_date IS NULL)
     ORDER BY e.start_date DESC, e.enrolment_unique_id ASC LIMIT 1) AS enrolled_application_id,
    (SELECT count(*) FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
       AND e.start_date <= m.date AND (e.end_date >= m.date OR e.end_date IS NULL)) AS covering
  FROM roll_call_marks m)
SELECT application_id, enrolled_application_id, count(*)::BIGINT AS marks,
       count(DISTINCT student_unique_id)::BIGINT AS students
FROM a WHERE covering > 0 AND application_id IS DISTINCT FROM enrolled_application_id
GROUP BY 1, 2
"""
