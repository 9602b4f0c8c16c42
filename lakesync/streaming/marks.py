"""Register marks as a stream of landed extract files.

Three continuous jobs, each restartable from its checkpoint:

* ``flag_marks_stream`` - every landed mark plus ``valid_mark``, appended to
  a Parquet table through the file sink, whose commit log makes the output
  exactly-once across restarts.  The enrolment span index is a static side
  of a stream-static join, so only marks flow through the stream.
* ``start_mark_counts`` - running counts per (school, day, mark code) over
  distinct rows.  Streaming de-duplication keeps one state entry per
  distinct row (use the RocksDB provider on a cluster, so state spills to
  local disk and is snapshotted to the checkpoint); each micro-batch logs
  only the counts of rows it sees for the first time.
* ``attendance_sync_stream`` - the attendance merge run once per micro-batch,
  with the batch's own delete bound.  A batch takes all files that have landed;
  where each extract is one file, ``landed_files(..., files_per_batch=1)``
  merges waiting extracts one after the other.  The merge is idempotent, so a replayed
  micro-batch leaves the same table.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.plans.attendance import (
    HISTORY_COLUMNS,
    KEY,
    MARK_COLUMNS,
    flag_marks,
    sync_attendance,
)
from lakesync.session import work_dir
from lakesync.sources.tables import TableStore, read_table


def landed_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over the Parquet table at ``path``, one file or a folder of parts."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streams accept a single file only when a pattern names it, so the last
    # letter of a plain path becomes a pattern that matches just that letter.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def flag_marks_stream(marks: DataFrame, enrolments: DataFrame, sink: str, checkpoint: str):
    """Start the flagging stream; returns the running query."""
    flagged = flag_marks(marks.select(*MARK_COLUMNS), enrolments)
    return (
        flagged.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


GROUP = ["application_id", "date", "mark_code"]
ROWS_LOG = "mark_counts_rows_log"
KEYS_LOG = "mark_counts_keys_log"
COUNTS_TABLE = "mark_counts"
GROUP_DDL = "application_id STRING, date DATE, mark_code STRING"


def _count_new(store: TableStore, log: str, column: str, publishing: Lock):
    """foreachBatch body: log this batch's first-seen rows per group, then renew the counts table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*GROUP).agg(F.count(F.lit(1)).alias(column))
        store.append_batch(log, counts, batch_id)
        # Both streams renew the same table, one at a time.
        with publishing:
            publish_counts(store)

    return publish


def counts_from_logs(store: TableStore, rows_schema, keys_schema) -> DataFrame:
    """Running counts: the per-batch counts of both logs summed per group."""
    rows = store.read_batches(ROWS_LOG, rows_schema).groupBy(*GROUP).agg(F.sum("rows").alias("rows"))
    keys = store.read_batches(KEYS_LOG, keys_schema).groupBy(*GROUP).agg(F.sum("keys").alias("keys"))
    joined = rows.join(keys, [rows[c].eqNullSafe(keys[c]) for c in GROUP], "left")
    return joined.select(
        *[rows[c] for c in GROUP],
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"),
    )


def publish_counts(store: TableStore) -> DataFrame:
    """Replace the counts table by the sums of all that is logged."""
    return store.write(COUNTS_TABLE, counts_from_logs(store, f"{GROUP_DDL}, rows BIGINT", f"{GROUP_DDL}, keys BIGINT"))


def start_mark_counts(marks: DataFrame, store: TableStore, checkpoint: str):
    """Two de-duplicating streams feeding per-batch count logs.

    Streaming de-duplication emits each distinct row (and each distinct
    (group, key) pair) once, in the micro-batch where it first lands; its
    state is one entry per distinct row, held in the state store (use the
    RocksDB provider on a cluster).  Each micro-batch appends only its new
    counts, keyed by batch id, so a replayed batch is never counted twice and
    no group ever gathers its rows or keys in one place.  The counts table is
    renewed after each micro-batch of either stream; ``keys`` may trail
    ``rows`` until both have taken an arrival in.
    """
    publishing = Lock()
    rows = marks.select(*MARK_COLUMNS).dropDuplicates()
    pairs = marks.select(*GROUP, KEY).where(F.col(KEY).isNotNull()).dropDuplicates()
    queries = []
    for name, df, log, column in (("rows", rows, ROWS_LOG, "rows"), ("keys", pairs, KEYS_LOG, "keys")):
        queries.append(
            df.writeStream.outputMode("append")
            .foreachBatch(_count_new(store, log, column, publishing))
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def attendance_sync_stream(
    marks: DataFrame, enrolments: DataFrame, store: TableStore, checkpoint: str, previous: DataFrame | None = None
):
    """Merge each micro-batch into the stored history; the first one into ``previous`` while nothing is stored."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        sync_attendance(store, batch, enrolments, previous=None if store.exists("roll_call_history") else previous)

    return (
        marks.select(*MARK_COLUMNS)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- (spark, folder) jobs


def _marks_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "roll_call_marks").schema
    return landed_files(spark, f"{folder.rstrip('/')}/roll_call_marks.parquet", schema)


def marks_stream_flags(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "marks-stream")
    query = flag_marks_stream(
        _marks_stream(spark, folder), read_table(spark, folder, "enrolments"), f"{root}/flagged", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/flagged")


def mark_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "mark-counts")
    store = TableStore(spark, f"{root}/tables")
    marks = _marks_stream(spark, folder)
    for query in start_mark_counts(marks, store, f"{root}/_checkpoint"):
        query.awaitTermination()
    return store.read(COUNTS_TABLE) if store.exists(COUNTS_TABLE) else publish_counts(store)


def attendance_sync_incremental(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "attendance-stream")
    store = TableStore(spark, f"{root}/tables")
    history = read_table(spark, folder, "roll_call_history").select(*HISTORY_COLUMNS)
    query = attendance_sync_stream(
        _marks_stream(spark, folder), read_table(spark, folder, "enrolments"), store, f"{root}/_checkpoint", history
    )
    query.awaitTermination()
    return store.read("roll_call_history") if store.exists("roll_call_history") else history


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARK_COUNTS_STREAM_SQL = """
SELECT application_id, date, mark_code, count(*)::BIGINT AS rows,
       count(DISTINCT attendance_roll_call_record_unique_id)::BIGINT AS keys
FROM (SELECT DISTINCT * FROM roll_call_marks)
GROUP BY application_id, date, mark_code
"""
