"""Streams end where the batch jobs end; merges obey their laws."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesync.models import risk
from lakesync.plans import attendance
from lakesync.session import work_dir
from lakesync.sources.tables import TableStore
from lakesync.streaming import directory as directory_stream
from lakesync.streaming import marks as marks_stream
from lakesync.plans import directory
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flag_stream_equals_batch(spark, folder):
    assert spark_rows(marks_stream.marks_stream_flags(spark, folder)) == spark_rows(
        attendance.attendance_validity_flags(spark, folder)
    )


def test_incremental_sync_equals_batch(spark, folder):
    assert spark_rows(marks_stream.attendance_sync_incremental(spark, folder)) == spark_rows(
        attendance.attendance_sync(spark, folder)
    )


def test_first_merge_of_a_stream_reads_the_previous_history_in_place(spark, folder, tmp_path):
    marks, enrolments, history = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("roll_call_marks", "enrolments", "roll_call_history"))
    store = TableStore(spark, work_dir(spark, "test-first-merge"))
    stream = marks_stream.landed_files(spark, f"{folder}/roll_call_marks.parquet", marks.schema)
    marks_stream.attendance_sync_stream(stream, enrolments, store, str(tmp_path / "checkpoint"), history).awaitTermination()
    assert store.path_of("roll_call_history").endswith("v=00000001")
    assert spark_rows(store.read("roll_call_history")) == spark_rows(attendance.attendance_sync(spark, folder))


def test_snapshot_stream_equals_batch(spark, folder):
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet")
    assert spark_rows(directory_stream.directory_snapshot_stream(spark, folder)) == spark_rows(
        directory.snapshot(pages)
    )


def test_snapshot_stream_keeps_the_last_good_snapshot(spark, folder, tmp_path):
    """While a page's last answer is a failure, accounts of that page must not vanish."""
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").where(F.col("feed").isin("users", "phones", "risks"))
    top = F.max("attempt").over(Window.partitionBy("seed_url", "page_no"))
    retried = pages.withColumn("last", F.col("attempt") == top).withColumn("retry", F.col("last") & (F.col("attempt") > 1))
    early, late = (retried.where(c).drop("last", "retry") for c in ("not retry", "retry"))
    store = TableStore(spark, work_dir(spark, "test-snapshot-stream"))
    landing = str(tmp_path / "pages")

    def arrive(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = marks_stream.landed_files(spark, f"{landing}/*.parquet", pages.schema)
        directory_stream.snapshot_stream(stream, store, "log", "raw", str(tmp_path / "checkpoint")).awaitTermination()

    arrive(early)
    assert not store.exists("raw")
    arrive(late)
    assert spark_rows(store.read("raw")) == spark_rows(directory.snapshot(pages))


def test_attendance_sync_rerun_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    marks = spark.read.parquet(f"{folder}/roll_call_marks.parquet")
    enrolments = spark.read.parquet(f"{folder}/enrolments.parquet")
    history = spark.read.parquet(f"{folder}/roll_call_history.parquet")
    store = TableStore(spark, work_dir(spark, "test-rerun"))
    first, n = attendance.sync_attendance(store, marks, enrolments, previous=history)
    second, m = attendance.sync_attendance(store, marks, enrolments)
    assert n == m == first.select(attendance.KEY).distinct().count()
    assert spark_rows(first) == spark_rows(second)
    assert store.read("roll_call_quarantine").count() > 0


def test_upsert_loses_no_history_key(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = attendance.mark_history_upsert(spark, folder)
    hist = spark.read.parquet(f"{folder}/roll_call_history.parquet")
    assert hist.select(attendance.KEY).subtract(out.select(attendance.KEY)).count() == 0


def test_first_load_stores_the_flagged_batch(spark, folder):
    marks = spark.read.parquet(f"{folder}/roll_call_marks.parquet")
    enrolments = spark.read.parquet(f"{folder}/enrolments.parquet")
    store = TableStore(spark, work_dir(spark, "test-first"))
    written, n = attendance.sync_attendance(store, marks, enrolments)
    clean = attendance.batch_versions(marks).where("version_status = 'latest'")
    assert n == clean.count() == written.count()


def test_model_learns_a_planted_signal(spark):
    """Made-up students: those absent early stay absent later; the model must see it."""
    rng = np.random.default_rng(7)
    rows = []
    for s in range(400):
        habit = rng.random() < 0.3
        early = float(rng.uniform(0.6, 0.85) if habit else rng.uniform(0.9, 1.0))
        rows.append((f"S{s:04d}", 40, early, 1 - early, 0.0, 0.0, 1, "school-a" if s % 2 else "school-b",
                     1.0 if habit else 0.0))
    df = spark.createDataFrame(
        rows,
        "student_unique_id string, early_possible long, early_present_rate double, "
        "early_unauthorised_rate double, early_authorised_rate double, early_late_rate double, "
        "enrolment_spans long, school string, label double",
    ).withColumn("held_out", risk.held_out(F.col("student_unique_id")))
    numeric = ["early_possible", "early_present_rate", "early_unauthorised_rate", "early_authorised_rate",
               "early_late_rate", "enrolment_spans"]
    scored = risk._fit_and_score(df, numeric, ["school"])
    metrics = risk.evaluate(scored)
    assert metrics["n"] > 30
    assert metrics["auc"] > 0.9
    assert metrics["accuracy"] > metrics["majority"]


def test_absence_model_needs_only_some_columns_of_the_history(spark, folder, tmp_path):
    for table in ("roll_call_history", "roll_call_extracts", "enrolments"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        if table == "roll_call_history":
            rows = rows.select(*risk.ABSENCE_COLUMNS)
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert risk.absence_risk_model(spark, str(tmp_path)).count() == risk.absence_risk_model(spark, folder).count() > 0


def test_models_score_every_subject(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = risk.absence_risk_model(spark, folder)
    feats = risk.absence_features(
        spark.read.parquet(f"{folder}/roll_call_history.parquet"), spark.read.parquet(f"{folder}/enrolments.parquet")
    )
    subject = ["student_unique_id", "academic_year_name"]
    assert feats.join(scored, subject, "left_anti").isEmpty()
    assert scored.count() == scored.select(*subject).distinct().count()
    bad = scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1) | F.col("risk_score").isNull())
    assert bad.count() == 0
    comp = risk.compromise_risk_model(spark, folder)
    assert comp.where("scope = 'next'").select("user_id").distinct().count() == comp.where("scope = 'next'").count()


def test_mark_counts_resume_without_double_counting(spark, data_root, tmp_path):
    from tests.compare import diff, duck
    from lakesync.streaming.marks import MARK_COUNTS_STREAM_SQL

    src = os.path.join(data_root, "odd")
    marks = spark.read.parquet(f"{src}/roll_call_marks.parquet")
    first, second = marks.randomSplit([0.5, 0.5], seed=3)
    landing = tmp_path / "landing"
    first.write.parquet(str(landing / "roll_call_marks-1"))
    store = TableStore(spark, f"file://{tmp_path}/store")
    checkpoint = f"file://{tmp_path}/checkpoint"

    def run():
        stream = marks_stream.landed_files(spark, f"file://{landing}/*", marks.schema)
        for q in marks_stream.start_mark_counts(stream, store, checkpoint):
            q.awaitTermination()

    run()
    early = store.read(marks_stream.COUNTS_TABLE)
    assert early.agg({"rows": "sum"}).first()[0] == first.distinct().count()
    # The second extract repeats part of the first one.
    second.unionByName(first.limit(50)).write.parquet(str(landing / "roll_call_marks-2"))
    run()
    assert diff(store.read(marks_stream.COUNTS_TABLE), duck(src), MARK_COUNTS_STREAM_SQL) is None
    # Replaying a logged batch must not count it twice.
    log = store.batch_paths(marks_stream.ROWS_LOG)[0]
    store.append_batch(marks_stream.ROWS_LOG, spark.read.parquet(log), 0)
    group = "application_id STRING, date DATE, mark_code STRING"
    counts = marks_stream.counts_from_logs(store, f"{group}, rows BIGINT", f"{group}, keys BIGINT")
    assert diff(counts, duck(src), MARK_COUNTS_STREAM_SQL) is None


def test_flag_stream_resumes_without_loss_or_repeats(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    marks = spark.read.parquet(f"{src}/roll_call_marks.parquet")
    enrolments = spark.read.parquet(f"{src}/enrolments.parquet")
    first, second = marks.randomSplit([0.5, 0.5], seed=5)
    landing = tmp_path / "landing"
    sink, checkpoint = f"file://{tmp_path}/flagged", f"file://{tmp_path}/checkpoint"

    def run():
        stream = marks_stream.landed_files(spark, f"file://{landing}/*", marks.schema)
        marks_stream.flag_marks_stream(stream, enrolments, sink, checkpoint).awaitTermination()

    first.write.parquet(str(landing / "a"))
    run()
    run()  # a restart with nothing new adds nothing
    second.write.parquet(str(landing / "b"))
    run()
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(attendance.flag_marks(marks, enrolments))


def test_snapshot_stream_resumes_across_landings(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{src}/feed_pages.parquet")
    # The first landing stops after the first attempt of every page; retries come later.
    first = pages.where(F.col("attempt") == 1)
    later = pages.where(F.col("attempt") > 1)
    landing = tmp_path / "landing"
    store = TableStore(spark, f"file://{tmp_path}/store")
    checkpoint = f"file://{tmp_path}/checkpoint"

    def run():
        stream = marks_stream.landed_files(spark, f"file://{landing}/*", pages.schema)
        directory_stream.snapshot_stream(stream, store, "log", "snapshot", checkpoint).awaitTermination()

    first.write.parquet(str(landing / "a"))
    run()
    later.write.parquet(str(landing / "b"))
    run()
    assert spark_rows(store.read("snapshot")) == spark_rows(directory.snapshot(pages))


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    spark.read.parquet(f"{folder}/roll_call_marks.parquet").repartition(3).write.parquet(str(tmp_path / "roll_call_marks.parquet"))
    spark.read.parquet(f"{folder}/roll_call_marks.parquet").write.parquet(str(tmp_path / "roll_call_marks_old.parquet"))
    spark.read.parquet(f"{folder}/enrolments.parquet").write.parquet(str(tmp_path / "enrolments.parquet"))
    flagged = marks_stream.marks_stream_flags(spark, str(tmp_path))
    assert flagged.count() == spark.read.parquet(f"{folder}/roll_call_marks.parquet").count()


def test_first_load_of_the_upsert_creates_the_history(spark, data_root):
    folder = os.path.join(data_root, "odd")
    marks, enrolments = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("roll_call_marks", "enrolments"))
    store = TableStore(spark, work_dir(spark, "test-first-upsert"))
    first = spark_rows(attendance.upsert_batch(store, marks, enrolments))
    assert first and spark_rows(attendance.upsert_batch(store, marks, enrolments)) == first


def test_models_find_the_habits_in_the_tables(spark, data_root):
    """Some students are often absent and some users easily taken in, all year long."""
    folder = os.path.join(data_root, "sf0.1")
    scored = risk.absence_risk_model(spark, folder).where(F.col("academic_year_name") == "2025/2026")
    assert risk.evaluate(scored)["auc"] > 0.6
    assert risk.evaluate(risk.compromise_risk_model(spark, folder).where("scope = 'past'"))["auc"] > 0.6
