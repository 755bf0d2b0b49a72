"""File-system checks through Hadoop's FileSystem API.

The shared folder of a cluster is usually an object store or HDFS, which
Python's ``os`` module cannot see; the session's Hadoop configuration can.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _session(spark: SparkSession | None) -> SparkSession:
    s = spark or SparkSession.getActiveSession()
    if s is None:
        raise RuntimeError("no active Spark session")
    return s


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _fs_path(_session(spark), path)
    return bool(fs.exists(p))


def is_file(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _fs_path(_session(spark), path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(path: str, spark: SparkSession | None = None) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_path(_session(spark), path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_bytes(path: str, data: bytes, spark: SparkSession | None = None) -> None:
    """Write a small file (replacing it) through the session's file system."""
    fs, p = _fs_path(_session(spark), path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
