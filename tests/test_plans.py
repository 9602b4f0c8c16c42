"""Physical plans: no all-pairs joins, no Python on the hot path, one fact scan."""

import os

import pytest

from lakesync.plans import attendance, attendance_reports, directory, enrolment, interventions

QUERIES = [
    attendance.attendance_validity_flags, attendance.covered_marks, attendance.marks_with_enrolment,
    attendance.marks_outside_enrolment, attendance.stale_validity_flags, attendance.attendance_merge_outcome,
    attendance.attendance_batch_quarantine, attendance.batch_duplicate_report, attendance.late_corrections,
    attendance_reports.attendance_rate_by_student, attendance_reports.daily_attendance_by_school,
    attendance_reports.unauthorised_absence_streaks, attendance_reports.most_absent_students,
    attendance_reports.register_completeness, enrolment.enrolment_spans_merged,
    enrolment.students_in_multiple_schools, enrolment.enrolment_coverage_gaps,
    directory.directory_users_flat, directory.directory_changes, directory.duplicate_account_identifiers,
    directory.student_account_attendance,
    interventions.student_support_overview, interventions.intervention_marks_outside_enrolment,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pairs_and_no_python(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_flags_scan_the_marks_once_and_keep_them_whole(spark, data_root):
    plan = _plan(attendance.attendance_validity_flags(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("roll_call_marks.parquet") == 1
    assert "Exchange hashpartitioning(attendance_roll_call_record_unique_id" not in plan


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(attendance_reports.most_absent_students(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") == 2


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(attendance_reports.attendance_rate_by_student(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "raw_mark" not in scan and "extraction_date_time" not in scan
