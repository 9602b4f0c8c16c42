"""Spark session settings and the shared working folder.

Jobs never pick a machine-local folder on their own: staged writes, stream
checkpoints and lineage cuts all go under the folder the cluster names in
``spark.checkpoint.dir``.  Only callers that run without a cluster setting
(tests, a laptop) pass ``default_checkpoint_dir`` to fill it in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, adaptive query
# execution for runtime re-planning (partition coalescing, skew splitting,
# broadcast conversion) and Arrow for the few pandas-backed steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "lakesync",
    shuffle_partitions: int | None = None,
    default_checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the job settings applied.

    ``default_checkpoint_dir`` is used only when the session has no
    ``spark.checkpoint.dir`` of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, JOB_CONF[key])
    if default_checkpoint_dir and not checkpoint_dir(spark):
        use_checkpoint_dir(spark, default_checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and staged tables, if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name ``path`` as the shared folder (for sessions that lack one)."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for staged writes"
        )
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a local Python package importable by executors' Python workers.

    Jobs that run Python on executors (the feed fetcher) need the package on
    every worker, as ``--py-files`` would give.  The package is zipped once
    per application into the shared folder and added with ``addPyFile``.
    """
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir)
    shipped = (spark.sparkContext.applicationId, package_dir)
    if shipped in _SHIPPED:
        return
    root = checkpoint_dir(spark)
    if root is None or "://" in root and not root.startswith("file:"):
        raise RuntimeError("ship_package needs a local or file: shared folder; use --py-files instead")
    folder = work_dir(spark, "py-files").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    base = os.path.dirname(package_dir)
    archive = os.path.join(folder, os.path.basename(package_dir) + ".zip")
    with zipfile.ZipFile(archive, "w") as z:
        for dirpath, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(shipped)
