"""Lines that documents share, kept only where they came first.

Documents arrive in batches.  The hashes of all lines seen so far lie in runs:
tables sorted and bucketed by hash, each line in one run only.  A new batch is
merged against the runs with anti joins, which shuffle the batch but never the
runs, and what it adds becomes a run of its own.  Once a level holds several
runs, they are merged into one run of the next level, so their number grows
with the logarithm of the number of batches.

Lines are compared without white space at their ends and with A-Z in lower
case.  Short ones never count as repeated.  Within a batch, the smallest
``doc_id`` keeps the line.

Everything runs in DataFrame functions.  Only line hashes are shuffled to find
repeats; a line held by very many documents is reduced to one row per task
first, and then spread by document.

Edge cases: a NULL or empty text is one empty line; rows that share an id are
one document; rows without an id are one document after all others; an empty
table gives an empty result.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.rows import lower_ascii
from lakesync.session import work_dir
from lakesync.sources.tables import read_table

LEAST_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 2
SPACE = " \t\n\v\f\r"
HASHES = ["h1", "h2"]


def text_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_hashes(docs: DataFrame) -> DataFrame:
    """``place, row, line, h1, h2`` of every line long enough to count as repeated.

    ``place`` orders documents, ``row`` tells their rows apart, ``line`` is the
    line's number, and the two hashes together identify its key.
    """
    lines = docs.select("place", "row", F.posexplode(text_lines()).alias("line", "text"))
    keys = lines.withColumn("text", F.btrim("text", F.lit(SPACE))).where(F.char_length("text") >= LEAST_CHARS)
    keys = keys.withColumn("text", lower_ascii(F.col("text")))
    return keys.select("place", "row", "line", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))


class LineRuns:
    """The lines seen so far, in levels of sorted runs (bucketed tables stored below ``folder``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def store(self, lines: DataFrame, level: int) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        lines.write.bucketBy(self.buckets, *HASHES).sortBy(*HASHES).option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)
        return self.spark.table(name)

    def compact(self) -> None:
        """Merge the runs of each full level into one run of the next."""
        for level, names in enumerate(self.levels):
            if len(names) >= RUNS_PER_LEVEL:
                merged = reduce(DataFrame.unionByName, map(self.spark.table, names))
                self.levels[level] = []
                self.store(merged.repartition(self.buckets, *HASHES), level + 1)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of line hashes; returns those of lines that came before or stand in an earlier document."""
        self.compact()
        first = lines.groupBy(*HASHES).agg(F.min("place").alias("place"))
        for name in chain(*self.levels):
            first = first.join(self.spark.table(name).select(*HASHES), HASHES, "left_anti")
        # Joined by document, too, so that a line of very many documents is spread over the tasks.
        return lines.join(self.store(first, 0), [*HASHES, "place"], "left_anti")


def first_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row, its text without the lines of earlier documents.

    The documents are added in ``batches`` of rising ids.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "repeated-lines")
    last = (1 << 63) - 1
    docs = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(last)).alias("place"), F.xxhash64("doc_id", "text").alias("row")
    )
    edges = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum(((F.col("place") > edge).cast("int") for edge in edges), F.lit(0))
    line_hashes(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("place long, row long, line int, h1 long, h2 long, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    for i in range(len(edges) + 1):
        repeats = runs.add(lines.where(F.col("batch") == i).drop("batch"))
        repeats.select("place", "row", "line").write.mode("append").parquet(f"{folder}/repeats")
    dropped = spark.read.parquet(f"{folder}/repeats").groupBy("place", "row").agg(F.collect_set("line").alias("dropped"))
    whole = docs.join(dropped, ["place", "row"], "left").withColumn("lines", text_lines())
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return whole.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of the kept text for the ``documents`` table."""
    return first_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
