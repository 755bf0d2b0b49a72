"""Shared steps of the training-data operators: reading and writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_dir, ship_code


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the schema its files declare."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Later steps read files that every executor can reach, so nothing upstream
    is computed twice and a lost executor costs only its running tasks.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.written_to = path
    return table


def remove_folder(path: str, spark: SparkSession) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`written` made and that nothing reads any more."""
    remove_folder(table.written_to, table.sparkSession)


def prepare(spark: SparkSession, batch_bytes: int = 2 << 20) -> None:
    """Make the Python functions of this package importable on executors, and bound
    the batches that Spark sends to them by size: ten thousand texts can be long."""
    ship_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)
