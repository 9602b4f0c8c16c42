"""Intervention sessions beside register attendance.

Interventions are extra support sessions (reading groups, mentoring) with
their own session marks.  These reports join them to the enrolment spans and
to the register attendance rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.intervals import flag_covered
from lakesync.operators.running import totals_before
from lakesync.plans.attendance_reports import possible_valid_marks, rates_by_student
from lakesync.sources.tables import read_table

SUPPORT_YEAR = "2024/2025"
EFFECT_DAYS = 56


def _true(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(False))


def intervention_attendance_rates(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "src_intervention_attendance")
    names = read_table(spark, folder, "src_interventions").select(
        "intervention_unique_id", "intervention_name", "category_name"
    )
    possible = _true("is_possible_attendance")
    per = marks.groupBy("intervention_unique_id").agg(
        F.count_distinct("intervention_session_unique_id").alias("sessions"),
        F.count(F.lit(1)).alias("marks"),
        F.count(F.when(possible, 1)).alias("possible"),
        F.count(F.when(possible & _true("is_present"), 1)).alias("present"),
    )
    rate = F.when(F.col("possible") > 0, F.col("present") / F.col("possible"))
    return per.join(names, "intervention_unique_id", "left").select(
        "intervention_unique_id", "intervention_name", "category_name", "sessions", "marks", "possible",
        "present", rate.alias("rate"),
    )


def intervention_marks_outside_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    marks = read_table(spark, folder, "src_intervention_attendance").select(
        "intervention_attendance_record_unique_id",
        "student_unique_id",
        "intervention_unique_id",
        F.to_date("start_datetime").alias("session_date"),
    )
    flagged = flag_covered(
        marks, read_table(spark, folder, "enrolments"), "student_unique_id", "session_date", out="__in"
    )
    return flagged.where(F.col("__in") == 0).drop("__in")


def student_support_overview(spark: SparkSession, folder: str, year: str = SUPPORT_YEAR) -> DataFrame:
    marks = read_table(spark, folder, "src_intervention_attendance").where(
        F.col("student_unique_id").isNotNull()
    )
    support = marks.groupBy("student_unique_id").agg(
        F.count_distinct("intervention_unique_id").alias("interventions"),
        F.count(F.lit(1)).alias("intervention_marks"),
        F.count(F.when(_true("is_present"), 1)).alias("intervention_present"),
    )
    rates = rates_by_student(read_table(spark, folder, "roll_call_history")).where(
        F.col("academic_year_name") == year
    ).select(
        "student_unique_id",
        F.col("possible").alias("register_possible"),
        F.col("present").alias("register_present"),
        F.col("rate").alias("register_rate"),
    )
    return support.join(rates, "student_unique_id", "left")


def window_rates(asked: DataFrame, days: DataFrame, keys: list[str], days_around: int) -> DataFrame:
    """Possible and present marks before and after each intervention's start, added up over its rows of ``keys``.

    ``asked`` has ``intervention_unique_id, start`` and the keys, ``days`` the
    keys with daily ``possible`` and ``present``.
    """
    edges = F.array(*(
        F.struct(F.date_add("start", shift).alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
        for shift, before, after in ((-days_around, -1, 0), (0, 1, -1), (days_around, 0, 1))
    ))
    lookups = asked.select("intervention_unique_id", *keys, F.inline(edges))
    totals = totals_before(days, lookups, keys, ["possible", "present"])
    return lookups.join(totals, [*keys, "at"]).groupBy("intervention_unique_id").agg(*(
        F.sum(F.col(side) * F.col(what)).alias(f"{what}_{side}") for side in ("before", "after") for what in ("possible", "present")
    ))


def intervention_attendance_effect(spark: SparkSession, folder: str, days_around: int = EFFECT_DAYS) -> DataFrame:
    """Register attendance of each intervention's students before and after it began, beside the rest of the school.

    Marks are added up per day first; the windows then read running totals.
    The peers are the whole school less the participants.
    """
    interventions = read_table(spark, folder, "src_interventions").select(
        "intervention_unique_id", "application_id", F.to_date("start_datetime").alias("start")
    )
    taking_part = read_table(spark, folder, "src_intervention_attendance").select(
        "intervention_unique_id", "student_unique_id"
    ).where(F.col("student_unique_id").isNotNull()).distinct()
    days = possible_valid_marks(read_table(spark, folder, "roll_call_history")).groupBy(
        "application_id", "student_unique_id", "date"
    ).agg(F.count(F.lit(1)).alias("possible"), F.count_if(_true("is_present")).alias("present"))

    def daily(*keys: str) -> DataFrame:
        return days.groupBy(*keys, "date").agg(F.sum("possible").alias("possible"), F.sum("present").alias("present"))

    asked = taking_part.join(interventions, "intervention_unique_id")
    school, student = "application_id", "student_unique_id"
    own = window_rates(asked, daily(student), [student], days_around)
    there = window_rates(asked, days, [school, student], days_around)
    whole = window_rates(interventions, daily(school), [school], days_around)
    sizes = taking_part.groupBy("intervention_unique_id").agg(F.count(student).alias("participants"))
    rows = interventions.select("intervention_unique_id").join(sizes, "intervention_unique_id", "left")
    for name, part in (("own", own), ("there", there), ("whole", whole)):
        part = part.select("intervention_unique_id", F.struct(*part.columns[1:]).alias(name))
        rows = rows.join(part, "intervention_unique_id", "left")

    def count(part: str, what: str) -> F.Column:
        return F.coalesce(F.col(f"{part}.{what}"), F.lit(0))

    def rate(present: F.Column, possible: F.Column) -> F.Column:
        return F.when(possible > 0, present / possible)

    rates = {f"rate_{side}": rate(count("own", f"present_{side}"), count("own", f"possible_{side}")) for side in ("before", "after")}
    rates |= {f"peer_{side}": rate(
        count("whole", f"present_{side}") - count("there", f"present_{side}"),
        count("whole", f"possible_{side}") - count("there", f"possible_{side}"),
    ) for side in ("before", "after")}
    effect = (F.col("rate_after") - F.col("rate_before")) - (F.col("peer_after") - F.col("peer_before"))
    return rows.select(
        "intervention_unique_id", F.coalesce("participants", F.lit(0)).alias("participants"), *(r.alias(n) for n, r in rates.items())
    ).withColumn("effect", effect)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERVENTION_ATTENDANCE_RATES_SQL = """
SELECT a.intervention_unique_id, i.intervention_name, i.category_name, a.sessions, a.marks, a.possible,
  a.present, CASE WHEN a.possible > 0 THEN a.present::DOUBLE / a.possible END AS rate
FROM (SELECT intervention_unique_id, count(DISTINCT intervention_session_unique_id)::BIGINT AS sessions,
        count(*)::BIGINT AS marks, count(*) FILTER (WHERE is_possible_attendance)::BIGINT AS possible,
        count(*) FILTER (WHERE is_possible_attendance AND is_present)::BIGINT AS present
      FROM src_intervention_attendance GROUP BY intervention_unique_id) a
LEFT JOIN src_interventions i USING (intervention_unique_id)
"""

INTERVENTION_MARKS_OUTSIDE_ENROLMENT_SQL = """
SELECT intervention_attendance_record_unique_id, student_unique_id, intervention_unique_id,
       CAST(start_datetime AS DATE) AS session_date
FROM src_intervention_attendance m
WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.student_unique_id = m.student_unique_id
  AND e.start_date <= CAST(m.start_datetime AS DATE)
  AND (e.end_date >= CAST(m.start_datetime AS DATE) OR e.end_date IS NULL))
"""

STUDENT_SUPPORT_OVERVIEW_SQL = """
WITH r AS (
  SELECT student_unique_id, count(*)::BIGINT AS possible,
         count(*) FILTER (WHERE is_present)::BIGINT AS present
  FROM roll_call_history
  WHERE valid_mark = 1 AND is_possible_attendance AND student_unique_id IS NOT NULL AND date IS NOT NULL
    AND academic_year_name = '2024/2025'
  GROUP BY student_unique_id)
SELECT s.student_unique_id, count(DISTINCT intervention_unique_id)::BIGINT AS interventions,
  count(*)::BIGINT AS intervention_marks, count(*) FILTER (WHERE is_present)::BIGINT AS intervention_present,
  any_value(r.possible) AS register_possible, any_value(r.present) AS register_present,
  any_value(r.present::DOUBLE / r.possible) AS register_rate
FROM src_intervention_attendance s LEFT JOIN r USING (student_unique_id)
WHERE s.student_unique_id IS NOT NULL
GROUP BY s.student_unique_id
"""

INTERVENTION_ATTENDANCE_EFFECT_SQL = """
WITH i AS (SELECT intervention_unique_id AS i, application_id AS school, CAST(start_datetime AS DATE) AS start FROM src_interventions),
part AS (SELECT DISTINCT intervention_unique_id AS i, student_unique_id AS s FROM src_intervention_attendance WHERE student_unique_id IS NOT NULL),
m AS (
  SELECT application_id AS school, student_unique_id AS s, date, coalesce(is_present, false)::INT AS present FROM roll_call_history
  WHERE valid_mark = 1 AND is_possible_attendance AND student_unique_id IS NOT NULL AND date IS NOT NULL),
near AS (
  SELECT i.i, m.date >= i.start AS later, m.present, m.school = i.school AS here, p.s IS NOT NULL AS takes_part
  FROM i JOIN m ON m.date >= i.start - 56 AND m.date < i.start + 56 LEFT JOIN part p ON p.i = i.i AND p.s = m.s),
r AS (
  SELECT i, avg(present) FILTER (takes_part AND NOT later) AS rate_before, avg(present) FILTER (takes_part AND later) AS rate_after,
    avg(present) FILTER (here AND NOT takes_part AND NOT later) AS peer_before,
    avg(present) FILTER (here AND NOT takes_part AND later) AS peer_after FROM near GROUP BY i)
SELECT i.i AS intervention_unique_id, (SELECT count(*) FROM part p WHERE p.i = i.i)::BIGINT AS participants,
  rate_before, rate_after, peer_before, peer_after, (rate_after - rate_before) - (peer_after - peer_before) AS effect
FROM i LEFT JOIN r ON r.i = i.i
"""
