"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark") -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling and
    partition coalescing, Arrow for pandas exchange and no web UI.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Stored timestamps are naive UTC; read and write them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, which is then set on
    the session so that later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str, root: str | None) -> str:
    """Where a maintained table lives: ``<root>/<name>``, which lasts between
    runs, or a new folder for a single run without a root."""
    return f"{root.rstrip('/')}/{name}" if root else job_dir(spark, name)


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Grouped pandas functions are pickled by reference, so executors import
    them.  The package is zipped once per session into the shared folder
    and added with ``addPyFile``, as ``--py-files`` would do.
    """
    import importlib
    import io
    import os
    import zipfile

    from tidemark.sources import fs

    if spark.conf.get("tidemark.code.shipped", "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(importlib.import_module("tidemark").__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    archive = f"{shared_dir(spark)}/code-{uuid.uuid4().hex[:8]}/tidemark.zip"
    fs.write_bytes(archive, buf.getvalue(), spark)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("tidemark.code.shipped", "true")
