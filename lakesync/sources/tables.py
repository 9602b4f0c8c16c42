"""Reading input tables and storing job outputs.

Inputs are Parquet tables read by path (``read_table``); column pruning and
filters reach the Parquet scan.

Outputs live in a :class:`TableStore`, a folder of named tables.  Each write
of a table goes to a new version folder ``<root>/<name>/v=<n>`` and becomes
the current version only when Spark's job commit has written its
``_SUCCESS`` marker.  So:

* a job that fails or is stopped part-way leaves the current version as it
  was ("replace only on success"), and a rerun computes the same result;
* a merge can read the current version while it writes the next one, which
  a plain Parquet overwrite of the same path cannot do;
* nothing is ever deleted: unfinished folders are skipped by readers and
  older versions stay for audit until an operator prunes them.

A table has one writer at a time (one scheduled job per table); two jobs
writing the same table concurrently could pick the same version number, and
the second would then fail rather than overwrite.

On a catalog with row-level operations (Delta, Iceberg) the same merges map
to ``DataFrame.mergeInto``; this store is what plain Parquet needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
BATCH_PREFIX = "batch="
ATTEMPT_PREFIX = "attempt="


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``.

    Every job starts by reading its inputs here, so this is also where the
    session is pinned to UTC: all time parsing and day arithmetic assume it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def same_columns(a: DataFrame, b: DataFrame) -> bool:
    """Names and types match in order (Parquet reads every column as nullable)."""
    def shape(df: DataFrame) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]

    return shape(a) == shape(b)


class TableStore:
    """A folder of versioned Parquet tables, shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _versions(self, name: str) -> tuple[list[int], list[int]]:
        """(all version numbers, committed version numbers) of a table."""
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return [], []
        every, done = [], []
        for st in fs.listStatus(p):
            base = st.getPath().getName()
            if st.isDirectory() and base.startswith(VERSION_PREFIX):
                n = int(base[len(VERSION_PREFIX):])
                every.append(n)
                if fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    done.append(n)
        return sorted(every), sorted(done)

    def path_of(self, name: str) -> str | None:
        """Folder of the current version, or None when never written."""
        _, done = self._versions(name)
        if not done:
            return None
        return f"{self.root}/{name}/{VERSION_PREFIX}{done[-1]:08d}"

    def exists(self, name: str) -> bool:
        return self.path_of(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.path_of(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, allow_schema_change: bool = True) -> DataFrame:
        """Store ``df`` as the next version of ``name`` and return it read back.

        With ``allow_schema_change=False`` a write whose column names or
        types differ from the current version is refused before anything is
        written.
        """
        if not allow_schema_change and self.exists(name):
            current = self.read(name)
            if not same_columns(current, df):
                raise ValueError(
                    f"refusing to change the schema of {name!r}: "
                    f"{current.schema.simpleString()} -> {df.schema.simpleString()}"
                )
        every, _ = self._versions(name)
        n = (every[-1] + 1) if every else 1
        path = f"{self.root}/{name}/{VERSION_PREFIX}{n:08d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ batch logs

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's rows to the log table ``name``.

        A replayed batch (same ``batch_id``) lands in a new attempt folder;
        readers take a single committed attempt per batch, so replays never
        double the rows and nothing has to be deleted.
        """
        path = f"{self.root}/{name}/{BATCH_PREFIX}{batch_id:012d}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)

    def batch_paths(self, name: str) -> list[str]:
        """One committed attempt folder per logged batch, in batch order."""
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        chosen = []
        for b in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
            if not b.getPath().getName().startswith(BATCH_PREFIX):
                continue
            attempts = sorted(
                st.getPath().toString()
                for st in fs.listStatus(b.getPath())
                if st.isDirectory() and fs.exists(self._Path(st.getPath(), "_SUCCESS"))
            )
            if attempts:
                chosen.append(attempts[0])
        return chosen

    def read_batches(self, name: str, schema) -> DataFrame:
        """All logged rows (an empty frame of ``schema`` before the first batch)."""
        paths = self.batch_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
