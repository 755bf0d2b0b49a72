"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.sources import fs
from tidemark.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    """Where a landed table lives: ``<dir>/<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Parquet column pruning and filter pushdown apply to whatever the caller
    selects or filters next.
    """
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(
        table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A path a file stream source accepts.

    A stream source lists a folder; a single landed file is turned into a
    glob that matches exactly that file.
    """
    if fs.is_file(path):
        head, _, base = path.rstrip("/").rpartition("/")
        return f"{head}/[{base[0]}]{base[1:]}"
    return path
