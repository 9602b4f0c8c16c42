"""Enrolment spans: coverage periods, data-quality checks and roll counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import month_start
from lakesync.operators.intervals import coalesce_spans, covers, overlapping_pairs
from lakesync.sources.tables import read_table

ROLL_DATE = dt.date(2025, 5, 15)


def on_roll(enrolments: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans covering ``as_of``."""
    return enrolments.where(covers(F.lit(as_of), F.col("start_date"), F.col("end_date")))


def enrolment_spans_merged(spark: SparkSession, folder: str) -> DataFrame:
    spans = coalesce_spans(read_table(spark, folder, "enrolments"), "student_unique_id")
    return spans.select("student_unique_id", "start_date", "end_date", "spans")


def invalid_enrolment_spans(spark: SparkSession, folder: str) -> DataFrame:
    e = read_table(spark, folder, "enrolments")
    reason = (
        F.when(F.col("start_date").isNull(), F.lit("no_start"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
    )
    return e.select(
        "enrolment_unique_id", "student_unique_id", "start_date", "end_date", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def enrolment_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Joiners and leavers per school and month (one pass, no join)."""
    e = read_table(spark, folder, "enrolments").where(
        ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))
    )
    events = e.select(
        "application_id",
        F.explode(
            F.array(
                F.struct(month_start("start_date").alias("month"), F.lit(1).alias("j"), F.lit(0).alias("l")),
                F.struct(month_start("end_date").alias("month"), F.lit(0).alias("j"), F.lit(1).alias("l")),
            )
        ).alias("ev"),
    ).where(F.col("ev.month").isNotNull())
    return (
        events.groupBy("application_id", F.col("ev.month").alias("month"))
        .agg(F.sum("ev.j").cast("bigint").alias("joiners"), F.sum("ev.l").cast("bigint").alias("leavers"))
        .where((F.col("joiners") > 0) | (F.col("leavers") > 0))
    )


def roll_on_date(spark: SparkSession, folder: str, as_of: dt.date = ROLL_DATE) -> DataFrame:
    e = on_roll(read_table(spark, folder, "enrolments"), as_of)
    return e.groupBy("application_id").agg(F.count_distinct("student_unique_id").alias("on_roll"))


def students_in_multiple_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one student's spans at different schools that share a day.

    Candidate pairs come from a binned range join on (student, year)
    (``overlapping_pairs``), never from every pair of a student's spans.
    """
    e = read_table(spark, folder, "enrolments")
    pairs = overlapping_pairs(e, "student_unique_id", "enrolment_unique_id", carry=("application_id",))
    return pairs.where(F.col("a_application_id") != F.col("b_application_id")).select(
        "student_unique_id",
        F.col("a_enrolment_unique_id").alias("first_enrolment"),
        F.col("b_enrolment_unique_id").alias("second_enrolment"),
        F.greatest("a_start_date", "b_start_date").alias("overlap_start"),
        F.least("a_end_date", "b_end_date").alias("overlap_end"),
    )


def enrolment_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days between a student's merged enrolment periods.

    Marks dated in a gap can never be valid; listing the gaps shows where
    enrolment records are missing.  One row per gap: the first and last
    uncovered day and its length.  The window holds one student's merged
    periods, a handful of rows.
    """
    periods = coalesce_spans(read_table(spark, folder, "enrolments"), "student_unique_id")
    nxt = F.lead("start_date").over(Window.partitionBy("student_unique_id").orderBy("start_date"))
    gaps = periods.withColumn("__next", nxt).where(F.col("__next").isNotNull() & F.col("end_date").isNotNull())
    return gaps.select(
        "student_unique_id",
        F.date_add("end_date", 1).alias("gap_start"),
        F.date_sub("__next", 1).alias("gap_end"),
        (F.datediff("__next", "end_date") - 1).cast("int").alias("gap_days"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

INVALID_ENROLMENT_SPANS_SQL = """
SELECT enrolment_unique_id, student_unique_id, start_date, end_date,
  CASE WHEN start_date IS NULL THEN 'no_start' ELSE 'end_before_start' END AS reason
FROM enrolments WHERE start_date IS NULL OR end_date < start_date
"""

ENROLMENT_CHURN_SQL = """
WITH e AS (SELECT * FROM enrolments WHERE NOT coalesce(end_date < start_date, false)),
ev AS (
  SELECT application_id, CAST(date_trunc('month', start_date) AS DATE) AS month, 1 AS j, 0 AS l
  FROM e WHERE start_date IS NOT NULL
  UNION ALL
  SELECT application_id, CAST(date_trunc('month', end_date) AS DATE), 0, 1 FROM e WHERE end_date IS NOT NULL)
SELECT application_id, month, sum(j)::BIGINT AS joiners, sum(l)::BIGINT AS leavers
FROM ev GROUP BY 1, 2
"""

ROLL_ON_DATE_SQL = """
SELECT application_id, count(DISTINCT student_unique_id)::BIGINT AS on_roll FROM enrolments
WHERE start_date <= DATE '2025-05-15' AND (end_date >= DATE '2025-05-15' OR end_date IS NULL)
GROUP BY application_id
"""

STUDENTS_IN_MULTIPLE_SCHOOLS_SQL = """
WITH e AS (SELECT * FROM enrolments
           WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date))
SELECT a.student_unique_id, a.enrolment_unique_id AS first_enrolment,
       b.enrolment_unique_id AS second_enrolment, greatest(a.start_date, b.start_date) AS overlap_start,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
            ELSE least(a.end_date, b.end_date) END AS overlap_end
FROM e a JOIN e b ON a.student_unique_id = b.student_unique_id
  AND a.enrolment_unique_id < b.enrolment_unique_id AND a.application_id <> b.application_id
  AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
  AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
"""

ENROLMENT_SPANS_MERGED_SQL = """
WITH e AS (SELECT student_unique_id, start_date AS s, coalesce(end_date, DATE '9999-12-31') AS e,
                  end_date IS NULL AS open
           FROM enrolments WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
r AS (SELECT *, max(e) OVER (PARTITION BY student_unique_id ORDER BY s, e
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM e),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s - 1 > reach THEN 1 ELSE 0 END)
          OVER (PARTITION BY student_unique_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM r)
SELECT student_unique_id, min(s) AS start_date,
       CASE WHEN bool_or(open) THEN NULL ELSE max(e) END AS end_date, count(*)::BIGINT AS spans
FROM g GROUP BY student_unique_id, island
"""

ENROLMENT_COVERAGE_GAPS_SQL = f"""
WITH p AS ({ENROLMENT_SPANS_MERGED_SQL}),
n AS (SELECT *, lead(start_date) OVER (PARTITION BY student_unique_id ORDER BY start_date) AS nxt FROM p)
SELECT student_unique_id, CAST(end_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       (nxt - end_date - 1)::INT AS gap_days
FROM n WHERE nxt IS NOT NULL AND end_date IS NOT NULL
"""
