"""The raw directory snapshot kept current while feed pages land.

Each micro-batch of landed responses is appended to a page log (one
committed attempt per batch id, so a replayed batch is not logged twice).
The snapshot is then rebuilt from every logged page and stored as a new
version.  While a page's final attempt is not ok (a throttled attempt whose
retry has not landed), the last good snapshot stays: without that page, its
accounts would seem to have left.  Once every response has arrived the snapshot
equals the batch job's, and if one is still missing at the end, the job fails.

Rebuilding reads the whole log, which is directory-sized (one row per
response page, not per mark), so it stays small next to the mark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.directory import DIRECTORY_FEEDS, SNAPSHOT_COLUMNS, snapshot
from lakesync.session import work_dir
from lakesync.sources.feeds import PAGE_KEY, final_pages
from lakesync.sources.tables import TableStore, read_table
from lakesync.streaming.marks import landed_files


def unsettled_pages(pages: DataFrame) -> DataFrame:
    """Pages of the directory feeds whose highest attempt is not single and ok."""
    wanted = pages.where(F.col("feed").isin(*DIRECTORY_FEEDS))
    return wanted.select(*PAGE_KEY).distinct().join(final_pages(wanted, strict=False), list(PAGE_KEY), "left_anti")


def snapshot_stream(pages: DataFrame, store: TableStore, log: str, table: str, checkpoint: str):
    schema = pages.schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(log, batch, batch_id)
        landed = store.read_batches(log, schema)
        if unsettled_pages(landed).isEmpty():
            store.write(table, snapshot(landed).select(*SNAPSHOT_COLUMNS))

    return (
        pages.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def directory_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "directory-stream")
    store = TableStore(spark, f"{root}/tables")
    schema = read_table(spark, folder, "feed_pages").schema
    query = snapshot_stream(
        landed_files(spark, f"{folder.rstrip('/')}/feed_pages.parquet", schema), store, "feed_page_log", "directory_raw",
        f"{root}/_checkpoint",
    )
    query.awaitTermination()
    missing = unsettled_pages(store.read_batches("feed_page_log", schema)).first()
    if missing:
        raise ValueError(f"feed page not loaded: {missing.seed_url} page {missing.page_no}")
    return store.read("directory_raw")
