"""Erasing students who left long ago from every stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import work_dir
from lakesync.sources.tables import TableStore, read_table

ERASE_BEFORE = dt.date(2024, 7, 18)
STUDENT = "student_unique_id"
# Each table's student column and its count in the report.  The enrolments tell who is due, so they
# are replaced last: a run that stopped half-way finds the same students again.
STUDENT_TABLES = {
    "roll_call_history": (STUDENT, "marks"),
    "src_intervention_attendance": (STUDENT, "intervention_marks"),
    "directory_history": ("arbor_unique_id", "accounts"),
    "enrolments": (STUDENT, "enrolment_rows"),
}


def due_students(enrolments: DataFrame, cutoff: dt.date) -> DataFrame:
    """``student_unique_id, left_on`` of students whose enrolments all ended before ``cutoff``."""
    per_student = enrolments.where(F.col(STUDENT).isNotNull()).groupBy(STUDENT).agg(
        F.max("end_date").alias("left_on"), F.bool_or(F.col("end_date").isNull()).alias("enrolled")
    )
    return per_student.where(~F.col("enrolled") & (F.col("left_on") < F.lit(cutoff))).drop("enrolled")


def erase_departed(store: TableStore, cutoff: dt.date) -> DataFrame:
    """Replace the stored tables by ones without due students; returns the rows removed per student.

    The list of students and the report are stored before anything is removed.
    """
    due = store.write("erasure/students", due_students(store.read("enrolments"), cutoff))
    report = due
    for table, (column, count) in STUDENT_TABLES.items():
        rows = store.read(table).groupBy(F.col(column).alias(STUDENT)).agg(F.count(F.lit(1)).alias(count))
        report = report.join(rows, STUDENT, "left")
    counts = ("enrolment_rows", "marks", "intervention_marks", "accounts")
    report = store.write("erasure/report", report.select(STUDENT, "left_on", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts)))
    for table, (column, _) in STUDENT_TABLES.items():
        rows = store.read(table)
        store.write(table, rows.join(due.select(F.col(STUDENT).alias(column)), column, "left_anti").select(rows.columns))
    return report


def departed_student_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase departed students from a working copy of the stored tables."""
    store = TableStore(spark, work_dir(spark, "erasure"))
    for table in STUDENT_TABLES:
        store.write(table, read_table(spark, folder, table))
    return erase_departed(store, ERASE_BEFORE)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEPARTED_STUDENT_ERASURE_SQL = """
SELECT student_unique_id, max(end_date) AS left_on, count(*)::BIGINT AS enrolment_rows,
  (SELECT count(*) FROM roll_call_history h WHERE h.student_unique_id = e.student_unique_id)::BIGINT AS marks,
  (SELECT count(*) FROM src_intervention_attendance a WHERE a.student_unique_id = e.student_unique_id)::BIGINT AS intervention_marks,
  (SELECT count(*) FROM directory_history d WHERE d.arbor_unique_id = e.student_unique_id)::BIGINT AS accounts
FROM enrolments e WHERE student_unique_id IS NOT NULL GROUP BY student_unique_id
HAVING bool_and(coalesce(end_date < DATE '2024-07-18', false))
"""
