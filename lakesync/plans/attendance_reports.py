"""Attendance reports over the mark history and the raw batch.

All are grouped aggregates with partial (map-side) aggregation, so a student
or school holding a large share of the marks costs one partial row per task,
not a hot reducer.  Where a report needs an order within a student (streaks),
marks are first reduced to one row per session, which bounds each student's
window by the school calendar rather than by the number of marks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import parse_change_time, week_start
from lakesync.sources.tables import read_table

WHITE_SPACE = " \t\n\r\v\f"


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _session(c: str = "period") -> Column:
    return F.upper(F.trim(F.col(c), F.lit(WHITE_SPACE)))


def possible_valid_marks(history: DataFrame) -> DataFrame:
    """Valid, possible marks of a known student on a known date."""
    return history.where(
        (F.col("valid_mark") == 1)
        & _true("is_possible_attendance")
        & F.col("student_unique_id").isNotNull()
        & F.col("date").isNotNull()
    )


def rates_by_student(history: DataFrame) -> DataFrame:
    return (
        possible_valid_marks(history)
        .groupBy("student_unique_id", "academic_year_name")
        .agg(
            F.count(F.lit(1)).alias("possible"),
            _count_if(_true("is_present")).alias("present"),
            _count_if(_true("is_authorized_absent")).alias("authorised"),
            _count_if(_true("is_unauthorized_absent")).alias("unauthorised"),
        )
        .withColumn("rate", F.col("present") / F.col("possible"))
    )


def attendance_rate_by_student(spark: SparkSession, folder: str) -> DataFrame:
    return rates_by_student(read_table(spark, folder, "roll_call_history"))


def persistent_absentees(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    marks = possible_valid_marks(read_table(spark, folder, "roll_call_history")).where(
        F.col("academic_year_name").isNotNull()
    )
    per = marks.groupBy("student_unique_id", "academic_year_name").agg(
        F.count(F.lit(1)).alias("possible"), _count_if(_true("is_present")).alias("present")
    )
    rate = F.lit(1.0) - F.col("present") / F.col("possible")
    # Decided on exact numbers: in doubles, 1 - 0.9 is just below 0.1.
    absent = F.col("possible") - F.col("present")
    reached = absent >= F.lit(Decimal(str(threshold))) * F.col("possible")
    return per.where(reached).withColumn("absence_rate", rate)


def daily_attendance_by_school(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "roll_call_history").where(F.col("date").isNotNull())
    possible = _true("is_possible_attendance")
    return history.groupBy("application_id", "date", _session().alias("session")).agg(
        F.count(F.lit(1)).alias("marks"),
        _count_if(F.col("valid_mark") == 1).alias("valid"),
        _count_if(possible).alias("possible"),
        _count_if(possible & _true("is_present")).alias("present"),
        _count_if(possible & _true("is_unauthorized_absent")).alias("unauthorised"),
    )


def register_completeness(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "roll_call_history")
    changed = parse_change_time("record_changed_in_warehouse_datetime")
    code = F.col("mark_code")
    return history.groupBy("attendance_roll_call_unique_id").agg(
        F.count(F.lit(1)).alias("marks"),
        F.count_distinct("student_unique_id").alias("students"),
        _count_if(code.isNull() | (F.trim(code, F.lit(WHITE_SPACE)) == "")).alias("missing_code"),
        F.min(changed).alias("first_changed"),
        F.max(changed).alias("last_changed"),
    )


def weekly_rates(history: DataFrame) -> DataFrame:
    """Possible and present marks per school and week of a mark history."""
    return (
        possible_valid_marks(history).groupBy("application_id", week_start("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("possible"),
            _count_if(_true("is_present")).alias("present"),
            _count_if(_true("is_unauthorized_absent")).alias("unauthorised"),
        )
        .withColumn("rate", F.col("present") / F.col("possible"))
    )


def weekly_attendance_trend(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_rates(read_table(spark, folder, "roll_call_history"))


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    late = read_table(spark, folder, "roll_call_history").where(
        F.col("student_unique_id").isNotNull() & (F.col("minutes_late") > 0)
    )
    return late.groupBy("student_unique_id").agg(
        F.count(F.lit(1)).alias("late_marks"),
        F.sum(F.col("minutes_late").cast("bigint")).alias("total_minutes"),
        F.max("minutes_late").alias("max_minutes"),
        F.max("date").alias("last_late_date"),
    )


def unauthorised_absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive unauthorised sessions per student.

    Gaps and islands: with sessions in (date, AM before PM) order, the
    difference between a session's position among all the student's sessions
    and its position among the unauthorised ones is constant along a run.
    """
    history = read_table(spark, folder, "roll_call_history")
    session = _session()
    rows = history.where(
        F.col("student_unique_id").isNotNull()
        & F.col("date").isNotNull()
        & _true("is_possible_attendance")
        & session.isin("AM", "PM")
    )
    sessions = rows.groupBy("student_unique_id", "date", session.alias("period")).agg(
        F.max(_true("is_unauthorized_absent").cast("int")).alias("unauth")
    )
    order = Window.partitionBy("student_unique_id").orderBy("date", "period")
    by_kind = Window.partitionBy("student_unique_id", "unauth").orderBy("date", "period")
    runs = (
        sessions.withColumn("__grp", F.row_number().over(order) - F.row_number().over(by_kind))
        .where(F.col("unauth") == 1)
        .groupBy("student_unique_id", "__grp")
        .agg(
            F.count(F.lit(1)).cast("int").alias("length"),
            F.min(F.struct("date", "period")).alias("start"),
        )
    )
    # Longest run first, then the earliest start (AM sorts before PM).
    earliest_longest = F.struct((F.lit(0) - F.col("length")).alias("neg_len"), F.col("start").alias("s"))
    best = runs.groupBy("student_unique_id").agg(
        F.min_by(F.col("start"), earliest_longest).alias("start"),
        F.max("length").alias("longest"),
    )
    return best.select(
        "student_unique_id",
        "longest",
        F.col("start.date").alias("start_date"),
        F.col("start.period").alias("start_period"),
    )


def raw_mark_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "roll_call_marks")
    raw = F.upper(F.trim(F.col("raw_mark"), F.lit(WHITE_SPACE)))
    mismatch = ~raw.eqNullSafe(F.col("mark_code"))
    return (
        marks.where(mismatch)
        .groupBy("raw_mark", "mark_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def distinct_students_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate per school and day (1% relative standard error)."""
    marks = read_table(spark, folder, "roll_call_marks").where(F.col("date").isNotNull())
    return marks.groupBy("application_id", "date").agg(
        F.approx_count_distinct("student_unique_id", rsd=0.01).cast("double").alias("students_est")
    )


def minutes_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles from a mergeable quantile sketch per school."""
    late = read_table(spark, folder, "roll_call_marks").where(F.col("minutes_late") > 0)
    q = F.percentile_approx("minutes_late", [0.5, 0.9, 0.99], 10000)
    return (
        late.groupBy("application_id")
        .agg(F.count(F.lit(1)).alias("late_rows"), q.alias("q"))
        .select(
            "application_id",
            "late_rows",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def attendance_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "roll_call_history").where(F.col("valid_mark") == 1)
    return history.groupBy("application_id", "academic_year_name", "mark_code").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("student_unique_id").alias("students")
    )


def most_absent_students(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top ``k`` students per school by unauthorised absences.

    Absences are first aggregated per (school, student); the ranking window
    then holds one row per student of a school, never raw marks.
    """
    history = read_table(spark, folder, "roll_call_history").where(
        (F.col("valid_mark") == 1)
        & F.col("student_unique_id").isNotNull()
        & F.col("is_unauthorized_absent")
    )
    per = history.groupBy("application_id", "student_unique_id").agg(
        F.count(F.lit(1)).alias("absences")
    )
    rank = F.row_number().over(
        Window.partitionBy("application_id").orderBy(F.desc("absences"), F.asc("student_unique_id"))
    )
    return (
        per.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("application_id", "rank", "student_unique_id", "absences")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_POSSIBLE_VALID = """valid_mark = 1 AND coalesce(is_possible_attendance, false)
  AND student_unique_id IS NOT NULL AND date IS NOT NULL"""

ATTENDANCE_RATE_BY_STUDENT_SQL = f"""
SELECT student_unique_id, academic_year_name, count(*)::BIGINT AS possible,
  count(*) FILTER (WHERE is_present)::BIGINT AS present,
  count(*) FILTER (WHERE is_authorized_absent)::BIGINT AS authorised,
  count(*) FILTER (WHERE is_unauthorized_absent)::BIGINT AS unauthorised,
  (count(*) FILTER (WHERE is_present))::DOUBLE / count(*) AS rate
FROM roll_call_history WHERE {_POSSIBLE_VALID}
GROUP BY student_unique_id, academic_year_name
"""

PERSISTENT_ABSENTEES_SQL = f"""
SELECT * FROM (
  SELECT student_unique_id, academic_year_name, count(*)::BIGINT AS possible,
    count(*) FILTER (WHERE is_present)::BIGINT AS present,
    1.0 - (count(*) FILTER (WHERE is_present))::DOUBLE / count(*) AS absence_rate
  FROM roll_call_history WHERE {_POSSIBLE_VALID} AND academic_year_name IS NOT NULL
  GROUP BY student_unique_id, academic_year_name)
WHERE (possible - present) * 10 >= possible
"""

DAILY_ATTENDANCE_BY_SCHOOL_SQL = """
SELECT application_id, date, upper(trim(period)) AS session, count(*)::BIGINT AS marks,
  count(*) FILTER (WHERE valid_mark = 1)::BIGINT AS valid,
  count(*) FILTER (WHERE is_possible_attendance)::BIGINT AS possible,
  count(*) FILTER (WHERE is_possible_attendance AND is_present)::BIGINT AS present,
  count(*) FILTER (WHERE is_possible_attendance AND is_unauthorized_absent)::BIGINT AS unauthorised
FROM roll_call_history WHERE date IS NOT NULL
GROUP BY application_id, date, upper(trim(period))
"""

REGISTER_COMPLETENESS_SQL = """
SELECT attendance_roll_call_unique_id, count(*)::BIGINT AS marks,
  count(DISTINCT student_unique_id)::BIGINT AS students,
  count(*) FILTER (WHERE mark_code IS NULL OR trim(mark_code) = '')::BIGINT AS missing_code,
  min(ts) AS first_changed, max(ts) AS last_changed
FROM (SELECT *, coalesce(
        try_strptime(record_changed_in_warehouse_datetime, '%Y-%m-%d %H:%M:%S.%g'),
        try_strptime(record_changed_in_warehouse_datetime, '%Y-%m-%dT%H:%M:%SZ')) AS ts
      FROM roll_call_history)
GROUP BY attendance_roll_call_unique_id
"""

WEEKLY_ATTENDANCE_TREND_SQL = f"""
SELECT application_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
  count(*)::BIGINT AS possible, count(*) FILTER (WHERE is_present)::BIGINT AS present,
  count(*) FILTER (WHERE is_unauthorized_absent)::BIGINT AS unauthorised,
  (count(*) FILTER (WHERE is_present))::DOUBLE / count(*) AS rate
FROM roll_call_history WHERE {_POSSIBLE_VALID}
GROUP BY 1, 2
"""

LATE_ARRIVAL_SUMMARY_SQL = """
SELECT student_unique_id, count(*)::BIGINT AS late_marks, sum(minutes_late)::BIGINT AS total_minutes,
  max(minutes_late)::INT AS max_minutes, max(date) AS last_late_date
FROM roll_call_history WHERE student_unique_id IS NOT NULL AND minutes_late > 0
GROUP BY student_unique_id
"""

UNAUTHORISED_ABSENCE_STREAKS_SQL = """
WITH s AS (
  SELECT student_unique_id, date, upper(trim(period)) AS period,
         bool_or(coalesce(is_unauthorized_absent, false)) AS unauth
  FROM roll_call_history
  WHERE student_unique_id IS NOT NULL AND date IS NOT NULL AND is_possible_attendance
    AND upper(trim(period)) IN ('AM', 'PM')
  GROUP BY 1, 2, 3),
g AS (
  SELECT *, row_number() OVER (PARTITION BY student_unique_id ORDER BY date, period)
          - row_number() OVER (PARTITION BY student_unique_id, unauth ORDER BY date, period) AS grp
  FROM s),
r AS (
  SELECT student_unique_id, grp, count(*)::INT AS len,
         min(strftime(date, '%Y-%m-%d') || period) AS st
  FROM g WHERE unauth GROUP BY 1, 2),
b AS (
  SELECT *, row_number() OVER (PARTITION BY student_unique_id ORDER BY len DESC, st) AS rn FROM r)
SELECT student_unique_id, len AS longest, CAST(substr(st, 1, 10) AS DATE) AS start_date,
       substr(st, 11) AS start_period
FROM b WHERE rn = 1
"""

RAW_MARK_MISMATCHES_SQL = """
SELECT raw_mark, mark_code, count(*)::BIGINT AS rows FROM roll_call_marks
WHERE upper(trim(raw_mark)) IS DISTINCT FROM mark_code
GROUP BY raw_mark, mark_code
"""

ATTENDANCE_CODE_BREAKDOWN_SQL = """
SELECT application_id, academic_year_name, mark_code, count(*)::BIGINT AS sessions,
  count(DISTINCT student_unique_id)::BIGINT AS students
FROM roll_call_history WHERE valid_mark = 1
GROUP BY application_id, academic_year_name, mark_code
"""

MOST_ABSENT_STUDENTS_SQL = """
SELECT application_id, rank::INT AS rank, student_unique_id, absences FROM (
  SELECT application_id, student_unique_id, count(*)::BIGINT AS absences,
    row_number() OVER (PARTITION BY application_id ORDER BY count(*) DESC, student_unique_id) AS rank
  FROM roll_call_history
  WHERE valid_mark = 1 AND student_unique_id IS NOT NULL AND is_unauthorized_absent
  GROUP BY application_id, student_unique_id)
WHERE rank <= 20
"""
