"""Approximate reports stay within their stated tolerances of exact answers."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lakesync.plans import attendance_reports, directory
from tests import feeds_by_hand as ref


def within_rank_window(value, values, q):
    ordered = sorted(values)
    n = len(ordered)
    lo = max(1, math.ceil((q - 0.01) * n))
    hi = min(n, max(1, math.ceil((q + 0.01) * n)))
    return value in ordered[lo - 1:hi]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minutes_late_quantiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    late = defaultdict(list)
    for r in pq.read_table(f"{folder}/roll_call_marks.parquet", columns=["application_id", "minutes_late"]).to_pylist():
        if r["minutes_late"] is not None and r["minutes_late"] > 0:
            late[r["application_id"]].append(r["minutes_late"])
    got = {r.application_id: r for r in attendance_reports.minutes_late_quantiles(spark, folder).collect()}
    assert set(got) == set(late)
    for school, values in late.items():
        row = got[school]
        assert row.late_rows == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert within_rank_window(v, values, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    students = defaultdict(set)
    for r in pq.read_table(f"{folder}/roll_call_marks.parquet",
                           columns=["application_id", "date", "student_unique_id"]).to_pylist():
        if r["date"] is not None:
            s = students[(r["application_id"], r["date"])]
            if r["student_unique_id"] is not None:
                s.add(r["student_unique_id"])
    got = {(r.application_id, r.date): r.students_est
           for r in attendance_reports.distinct_students_per_day_approx(spark, folder).collect()}
    assert set(got) == set(students)
    for k, exact in students.items():
        assert abs(got[k] - len(exact)) <= 0.05 * len(exact)

    days = defaultdict(set)
    for u in ref.users_flat(ref.pages(folder)):
        if u[16] is not None:
            days[u[16].date()].add(u[0])
    # Through Arrow: year-1 sign-in times cannot be collected into Python datetimes.
    est = {r["day"]: r["accounts_est"] for r in directory.directory_sign_ins_approx(spark, folder).toArrow().to_pylist()}
    assert set(est) == set(days)
    for d, ids in days.items():
        assert abs(est[d] - len(ids)) <= 0.05 * len(ids)
