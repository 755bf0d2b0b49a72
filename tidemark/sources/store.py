"""Versioned result tables in a shared folder.

A table is a folder of versions ``v=<n>``; each version is a complete
Parquet copy written once and marked committed with a ``_SUCCESS`` file.
Readers take the highest committed version.  Writing version ``n`` again is
skipped, so a stream batch replayed after a failure (same batch id, same
version) changes nothing, and a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs


def _versions(root: str) -> list[int]:
    out = []
    for name in fs.list_names(root):
        if name.startswith("v=") and fs.exists(f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(root: str) -> int | None:
    v = _versions(root)
    return v[-1] if v else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    v = latest_version(root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={v}")


def commit(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as ``version``; returns False when it already exists."""
    if version in _versions(root):
        return False
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    return True


def replace(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version and read it back."""
    commit(df, root, (latest_version(root) or 0) + 1)
    return read_latest(df.sparkSession, root, df.schema)


def add(df: DataFrame, root: str) -> DataFrame:
    """Append ``df`` to a log as its next batch and read the batch back."""
    done = [int(name[6:]) for name in fs.list_names(root) if name.startswith("batch=")]
    batch = max(done, default=-1) + 1
    append(df, root, batch)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/batch={batch}")


def append(df: DataFrame, root: str, batch_id: int, by: str | None = None) -> bool:
    """Append-only log: each batch lands in its own ``batch=<id>`` folder
    once, partitioned by the column ``by`` if given; a replayed batch id is
    skipped."""
    path = f"{root}/batch={batch_id}"
    if fs.exists(f"{path}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path, partitionBy=by)
    return True
