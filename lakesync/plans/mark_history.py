"""The history of register marks across extracts that arrive out of order.

* an upsert that never replaces a newer mark with an older one;
* the trail of codes each mark has carried, for audits;
* how each extract restates weekly figures that were already reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import week_start
from lakesync.operators.merge import merge_in_turn, merge_newest
from lakesync.operators.versions import STATUS, version_status
from lakesync.plans.attendance import HISTORY_COLUMNS, KEY, MARK_COLUMNS, flag_marks, marks_changed_at, quarantine_rows
from lakesync.plans.attendance_reports import possible_valid_marks, weekly_rates
from lakesync.session import work_dir
from lakesync.sources.tables import TableStore, read_table

TRAIL_TABLES = ("roll_call_history", "roll_call_marks", "roll_call_extracts")


def newness() -> Column:
    """Marks compare by change time, then by extract; unknown times are the oldest."""
    return F.struct(marks_changed_at(), "extraction_date_time")


def newest_marks(extracts: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each mark's newest version with its validity flag; without a key or a single newest version, none."""
    versions = version_status(extracts.select(*MARK_COLUMNS), KEY, newness())
    return flag_marks(versions.where(F.col(STATUS) == "latest").drop(STATUS), enrolments).select(*HISTORY_COLUMNS)


def upsert_newest(
    store: TableStore, extracts: DataFrame, enrolments: DataFrame, table: str = "roll_call_history"
) -> DataFrame:
    """Upsert each mark's newest version into the stored history, unless the stored one is newer.

    Marks without a key, and marks whose newest version is ambiguous, are left
    out.  Without a stored history, the first load becomes it.
    """
    latest = newest_marks(extracts, enrolments)
    if store.exists(table):
        latest = merge_newest(store.read(table).select(*HISTORY_COLUMNS), latest, KEY, newness())
    return store.write(table, latest)


def code_versions(marks: DataFrame) -> DataFrame:
    """One row per run of equal codes of a mark: ``version_no, mark_code, valid_from, valid_to``.

    Repeats collapse before the shuffle; a window then holds one mark's changes.
    """
    timed = marks.select(KEY, marks_changed_at().alias("at"), "extraction_date_time", "mark_code").where(
        F.col(KEY).isNotNull() & F.col("at").isNotNull()
    )
    # Of rows changed at the same time, the latest extract counts, and in it the least code.
    per_extract = timed.groupBy(KEY, "at", "extraction_date_time").agg(F.min("mark_code").alias("mark_code"))
    per_change = per_extract.repartition(KEY).groupBy(KEY, "at").agg(
        F.max(F.struct("extraction_date_time", "mark_code"))["mark_code"].alias("mark_code")
    )
    changes = Window.partitionBy(KEY).orderBy("at")
    first = F.row_number().over(changes) == 1
    starts = per_change.withColumn("starts", first | ~F.col("mark_code").eqNullSafe(F.lag("mark_code").over(changes)))
    return starts.where("starts").select(
        KEY, F.row_number().over(changes).alias("version_no"), "mark_code", F.col("at").alias("valid_from"),
        F.lead("at").over(changes).alias("valid_to"),
    )


def restatements(store: TableStore, extracts: DataFrame, enrolments: DataFrame, table: str = "roll_call_history") -> DataFrame:
    """Merge the extracts into the stored history one after the other, and report the weekly figures each one changes.

    The merges are those of ``sync_attendance``, but the history is shuffled
    and written once for all of them.
    """
    stamped = extracts.where(F.col(STAMP).isNotNull())
    batches = stamped.groupBy(STAMP).agg(F.min("date").alias("bound")).sort(STAMP).collect()
    if not batches:
        return changed_weeks(store.read(table).withColumns({"since": F.lit(0), "until": F.lit(None).cast("int")}), [""])
    stamps = [r[STAMP] for r in batches]
    turn = F.array_position(F.array(*map(F.lit, stamps)), F.col(STAMP)).cast("int")
    versions = version_status(stamped.select(*MARK_COLUMNS), KEY, marks_changed_at(), [STAMP]).withColumn("turn", turn).persist()
    try:
        for i in range(1, len(stamps) + 1):
            store.write("roll_call_quarantine", quarantine_rows(versions.where(F.col("turn") == i)))
        latest = flag_marks(versions.where(F.col(STATUS) == "latest").drop(STATUS), enrolments)
        batch_keys = versions.where(F.col(STATUS) != "null_key").groupBy(KEY, "turn").agg(
            F.max((F.col(STATUS) == "tied").cast("int")).cast("boolean").alias("left_out")
        )
        bounds = [F.lit(r["bound"]).cast("date") for r in batches]
        history = store.read(table).select(*HISTORY_COLUMNS)
        merged = store.write(f"{table}_merges", merge_in_turn(history, latest, batch_keys, KEY, "date", bounds))
    finally:
        versions.unpersist()
    written = store.write(table, merged.where(F.col("until").isNull()).select(*HISTORY_COLUMNS))
    store.write("weekly_figures", weekly_rates(written).select(*WEEK, "possible", "present"))
    return store.write("restatements", changed_weeks(merged, stamps))


STAMP = "extraction_date_time"
WEEK = ["application_id", "week_start"]


def changed_weeks(merged: DataFrame, stamps: list[str]) -> DataFrame:
    """School weeks whose figures a merge changed, from marks with the merges ``since`` and ``until`` which they were stored."""
    present = F.coalesce("is_present", F.lit(False)).cast("int")
    marks = possible_valid_marks(merged).groupBy("application_id", week_start("date").alias("week_start"), "since", "until").agg(
        F.count(F.lit(1)).alias("possible"), F.sum(present).alias("present")
    )
    came = marks.select(*WEEK, F.col("since").alias("turn"), "possible", "present")
    left = marks.where(F.col("until").isNotNull()).select(*WEEK, F.col("until").alias("turn"), -F.col("possible"), -F.col("present"))
    changes = came.union(left).groupBy(*WEEK, "turn").agg(F.sum("possible").alias("possible"), F.sum("present").alias("present"))
    upto = Window.partitionBy(*WEEK).orderBy("turn")
    figures = {f"{c}_after": F.sum(c).over(upto) for c in ("possible", "present")}
    figures |= {f"{c}_before": after - F.col(c) for c, after in zip(("possible", "present"), list(figures.values()))}
    changed = changes.withColumns(figures).where((F.col("turn") > 0) & ((F.col("possible") != 0) | (F.col("present") != 0)))
    return changed.select(
        F.element_at(F.array(*map(F.lit, stamps)), F.col("turn")).alias(STAMP), *WEEK,
        *(f"{c}_{side}" for side in ("before", "after") for c in ("possible", "present")),
        *(F.when(F.col(f"possible_{s}") > 0, F.col(f"present_{s}") / F.col(f"possible_{s}")).alias(f"rate_{s}") for s in ("before", "after")),
    )


# ---------------------------------------------------------------- (spark, folder) jobs


def _store_with_history(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """A store of its own that begins with the previous run's history."""
    store = TableStore(spark, work_dir(spark, purpose))
    store.write("roll_call_history", read_table(spark, folder, "roll_call_history").select(*HISTORY_COLUMNS))
    return store


def mark_history_upsert_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the year's extracts, keeping stored marks that are newer."""
    store = _store_with_history(spark, folder, "newest-marks")
    return upsert_newest(store, read_table(spark, folder, "roll_call_extracts"), read_table(spark, folder, "enrolments"))


def mark_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every code each register mark has carried, and from when to when."""
    columns = [KEY, "record_changed_in_warehouse_datetime", "extraction_date_time", "mark_code"]
    history, marks, extracts = (read_table(spark, folder, t).select(*columns) for t in TRAIL_TABLES)
    return code_versions(history.unionByName(marks).unionByName(extracts))


def attendance_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each arriving extract changes weekly figures already reported."""
    store = _store_with_history(spark, folder, "restatements")
    return restatements(store, read_table(spark, folder, "roll_call_extracts"), read_table(spark, folder, "enrolments"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CHANGED_AT = """CASE WHEN regexp_full_match(record_changed_in_warehouse_datetime,
    '\\d{4}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d\\.\\d{3}|T\\d\\d:\\d\\d:\\d\\dZ)')
  THEN try_cast(replace(replace(record_changed_in_warehouse_datetime, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

MARK_HISTORY_UPSERT_RECENCY_SQL = f"""
WITH placed AS (
  SELECT *, rank() OVER (PARTITION BY {KEY} ORDER BY {_CHANGED_AT} DESC NULLS LAST, extraction_date_time DESC NULLS LAST) AS place
  FROM (SELECT DISTINCT * FROM roll_call_extracts) WHERE {KEY} IS NOT NULL),
fresh AS (
  SELECT * EXCLUDE (place), EXISTS (SELECT 1 FROM enrolments e WHERE e.student_unique_id = p.student_unique_id
    AND e.start_date <= p.date AND (e.end_date >= p.date OR e.end_date IS NULL))::INT AS valid_mark
  FROM placed p WHERE place = 1 QUALIFY count(*) OVER (PARTITION BY {KEY}) = 1),
every AS (
  SELECT {", ".join(HISTORY_COLUMNS)}, 0 AS source FROM roll_call_history UNION ALL
  SELECT {", ".join(HISTORY_COLUMNS)}, 1 FROM fresh)
SELECT * EXCLUDE (source) FROM every QUALIFY row_number() OVER (PARTITION BY {KEY}
  ORDER BY {_CHANGED_AT} DESC NULLS LAST, extraction_date_time DESC NULLS LAST, source DESC) = 1
"""

MARK_AUDIT_TRAIL_SQL = f"""
WITH marks AS (
  SELECT {KEY} AS k, {_CHANGED_AT} AS t, extraction_date_time AS x, mark_code FROM roll_call_history UNION ALL
  SELECT {KEY}, {_CHANGED_AT}, extraction_date_time, mark_code FROM roll_call_marks UNION ALL
  SELECT {KEY}, {_CHANGED_AT}, extraction_date_time, mark_code FROM roll_call_extracts),
changes AS (
  SELECT k, t, mark_code FROM marks WHERE k IS NOT NULL AND t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, t ORDER BY x DESC NULLS LAST, mark_code NULLS LAST) = 1),
starts AS (
  SELECT *, (row_number() OVER w) = 1 OR mark_code IS DISTINCT FROM lag(mark_code) OVER w AS starts FROM changes
  WINDOW w AS (PARTITION BY k ORDER BY t))
SELECT k AS {KEY}, (row_number() OVER w)::INT AS version_no, mark_code, t AS valid_from, lead(t) OVER w AS valid_to
FROM starts WHERE starts WINDOW w AS (PARTITION BY k ORDER BY t)
"""
