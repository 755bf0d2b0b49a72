"""Ranks and limits that stay distributed.

A global ``row_number`` over an unpartitioned window moves every row into
one task.  :func:`global_rank` instead range-partitions and sorts, numbers
rows inside each sorted partition, and offsets each partition by the row
counts of the partitions before it (a table with one row per partition).
Small fixed limits use ``orderBy().limit(k)``, which plans as a distributed
top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import job_dir

_LOW_BITS = (1 << 33) - 1


def sorted_parts(df: DataFrame, order) -> DataFrame:
    """Rows in the total order ``order``, cut into sorted parts.

    Adds ``_pid``, the number of the part, and ``_local``, the 0-based place in
    it.  The numbered rows are written once: range boundaries are drawn from a
    sample, so computing the sort again for a second use could cut it elsewhere.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    path = job_dir(df.sparkSession, "sorted")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id())
     .withColumn("_pid", F.shiftright("_id", 33))
     .withColumn("_local", F.col("_id").bitwiseAND(F.lit(_LOW_BITS))).drop("_id")
     .write.parquet(path))
    return df.sparkSession.read.parquet(path)


def global_rank(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """Add a 1-based rank in the total order ``order`` (a list of sort
    columns that makes rows unique)."""
    ids = sorted_parts(df, order)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid", (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    # One row per partition of the sort: bounded by the partition count.
    ranked = ids.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("int"))
            .drop("_pid", "_local", "_off"))


def top_k(df: DataFrame, order, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_key(df: DataFrame, key, order, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows per key; Spark plans the filter on
    ``row_number`` as a per-partition group limit before the shuffle."""
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn(out, F.row_number().over(w).cast("int"))
            .filter(F.col(out) <= k))


def positions(df: DataFrame, key: str, order: str, bucket_width: int = 1 << 16,
              out: str = "n") -> DataFrame:
    """1-based position of each row within its key in ``order`` (a long).

    A plain ``row_number`` over ``partitionBy(key)`` puts a hot key's rows
    in one task.  Here rows are cut into ``order`` buckets of
    ``bucket_width``: each (key, bucket) is numbered on its own, then
    offset by the row counts of the key's earlier buckets, taken from a
    table with one row per (key, bucket).
    """
    b = df.withColumn("_bkt", F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    counts = b.groupBy(key, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = counts.select(key, "_bkt", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(key, "_bkt").orderBy(order))
    return (b.join(before, [key, "_bkt"]).withColumn(out, (F.col("_off") + local).cast("long"))
            .drop("_bkt", "_off"))
