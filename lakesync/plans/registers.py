"""Registers beside the roll, and absence as it builds up over a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.operators.intervals import coalesce_spans, covers
from lakesync.plans.attendance_reports import possible_valid_marks
from lakesync.sources.tables import read_table


def register_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and register day: students on roll, how many of them were marked, and marked ones not on roll.

    The roll is swept in time: a student's merged periods at a school add one
    at their start and take one off after their end, and the running sum of a
    school is read on its register days.  So no day meets all students.
    """
    student = F.struct("application_id", "student_unique_id").alias("student")
    spans = read_table(spark, folder, "enrolments").where(
        F.col("application_id").isNotNull() & F.col("student_unique_id").isNotNull()
    )
    periods = coalesce_spans(spans.select(student, "start_date", "end_date"), "student").select(
        F.col("student").alias("enrolled"), "start_date", "end_date"
    )

    marked = read_table(spark, folder, "roll_call_history").where(F.col("date").isNotNull()).select(
        "application_id", "date", "student_unique_id"
    ).distinct().withColumn("student", student)
    found = marked.join(
        periods, (F.col("student") == F.col("enrolled")) & covers(F.col("date"), F.col("start_date"), F.col("end_date")), "left"
    )
    on_roll = F.col("enrolled").isNotNull()
    days = found.groupBy("application_id", "date").agg(
        F.count_if(on_roll).alias("marked"), F.count_if(~on_roll & F.col("student_unique_id").isNotNull()).alias("not_on_roll")
    )

    changes = periods.select(F.col("enrolled.application_id").alias("application_id"), F.explode(F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("change")),
        F.struct(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("change")),
    )).alias("c")).where(F.col("c.date").isNotNull()).groupBy("application_id", "c.date").agg(F.sum("c.change").alias("change"))
    timeline = changes.unionByName(days, allowMissingColumns=True)
    # Changes of a day count for its register.
    upto = Window.partitionBy("application_id").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    swept = timeline.withColumn("on_roll", F.coalesce(F.sum("change").over(upto), F.lit(0))).where(F.col("marked").isNotNull())
    return swept.select("application_id", "date", "on_roll", "marked", (F.col("on_roll") - F.col("marked")).alias("unmarked"), "not_on_roll")


def persistent_absence_onset(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each persistent absentee has missed a tenth of all sessions so far, to the last.

    Marks become one row per student and day first, so a window holds at most
    one school year of days.
    """
    marks = possible_valid_marks(read_table(spark, folder, "roll_call_history")).where(F.col("academic_year_name").isNotNull())
    keys = ["student_unique_id", "academic_year_name"]
    days = marks.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(~F.coalesce("is_present", F.lit(False))).alias("missed")
    )
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    over = 10 * F.sum("missed").over(upto) >= F.sum("marks").over(upto)
    judged = days.withColumn("over", over).withColumn("last_under", F.max(F.when(~F.col("over"), F.col("date"))).over(whole))
    since = F.col("last_under").isNull() | (F.col("date") > F.col("last_under"))
    return judged.groupBy(*keys).agg(
        F.min(F.when(since, F.col("date"))).alias("onset"),
        *(F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
          for name, when in (("before", ~since), ("since", since)) for c in ("marks", "missed")),
    ).where(F.col("onset").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB)

REGISTER_GAPS_SQL = """
WITH days AS (SELECT DISTINCT application_id, date FROM roll_call_history WHERE date IS NOT NULL),
roll AS (
  SELECT DISTINCT d.application_id, d.date, e.student_unique_id FROM days d JOIN enrolments e
    ON e.application_id = d.application_id AND e.start_date <= d.date AND (e.end_date >= d.date OR e.end_date IS NULL)
  WHERE e.student_unique_id IS NOT NULL),
marked AS (SELECT DISTINCT application_id, date, student_unique_id FROM roll_call_history
  WHERE date IS NOT NULL AND student_unique_id IS NOT NULL),
paired AS (
  SELECT coalesce(r.application_id, m.application_id) AS application_id, coalesce(r.date, m.date) AS date,
    r.student_unique_id AS r, m.student_unique_id AS m
  FROM roll r FULL JOIN marked m USING (application_id, date, student_unique_id))
SELECT d.application_id, d.date, count(r)::BIGINT AS on_roll, count(*) FILTER (r IS NOT NULL AND m IS NOT NULL)::BIGINT AS marked,
  count(*) FILTER (r IS NOT NULL AND m IS NULL)::BIGINT AS unmarked, count(*) FILTER (r IS NULL AND m IS NOT NULL)::BIGINT AS not_on_roll
FROM days d LEFT JOIN paired b ON b.application_id = d.application_id AND b.date = d.date GROUP BY ALL
"""

PERSISTENT_ABSENCE_ONSET_SQL = """
WITH m AS (
  SELECT student_unique_id, academic_year_name, date, NOT coalesce(is_present, false) AS missed FROM roll_call_history
  WHERE valid_mark = 1 AND is_possible_attendance AND student_unique_id IS NOT NULL AND date IS NOT NULL
    AND academic_year_name IS NOT NULL),
days AS (
  SELECT student_unique_id, academic_year_name, date,
    10 * sum(missed::INT) OVER w >= count(*) OVER w AS is_over
  FROM m WINDOW w AS (PARTITION BY student_unique_id, academic_year_name ORDER BY date)),
onsets AS (
  SELECT student_unique_id, academic_year_name, min(date) FILTER (ok) AS onset
  FROM (SELECT *, NOT EXISTS (SELECT 1 FROM days l WHERE l.student_unique_id = d.student_unique_id
      AND l.academic_year_name = d.academic_year_name AND l.date >= d.date AND NOT l.is_over) AS ok
    FROM (SELECT DISTINCT * FROM days) d) GROUP BY ALL)
SELECT student_unique_id, academic_year_name, onset,
  count(*) FILTER (date < onset)::BIGINT AS marks_before, count(*) FILTER (date < onset AND missed)::BIGINT AS missed_before,
  count(*) FILTER (date >= onset)::BIGINT AS marks_since, count(*) FILTER (date >= onset AND missed)::BIGINT AS missed_since
FROM onsets JOIN m USING (student_unique_id, academic_year_name) WHERE onset IS NOT NULL GROUP BY ALL
"""
