"""The global retrain cooldown over emergency drift events.

An emergency passes only if ``cooldown`` hours have gone by since the last
*passed* one, over all tickers; blocked events do not extend the wait, so
this is not a session window.  Read sequentially it is a greedy scan over
one global order of events; here it runs as distributed joins instead, so
no task or group ever holds all events:

* events are numbered 1..n in the global order ``(checked_at,
  check_offset)`` by a range-partitioned sort;
* ``next(r)`` is the number of the first event at least ``cooldown`` after
  event ``r`` (``n + 1`` when there is none).  It is one plus the count of
  events earlier than ``t(r) + cooldown``: a probe row per event is sorted
  in with the events, and a global running count of events read at each
  probe gives it;
* the passed events are exactly the chain ``1, next(1), next(next(1))…``
  (after a passed event everything before ``next`` is blocked, and
  ``next`` passes).  The chain is found by pointer doubling: jump tables
  ``J_{k+1} = J_k ∘ J_k`` and a reached set grown by ``S ∪ J_k(S)`` per
  level, ``log2(n)`` levels of equi-joins in all.  Each level is written to
  the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import global_rank, sorted_parts
from tidemark.session import job_dir

OUT = ("ticker string, check_offset long, checked_at timestamp, drift_share double, "
       "passed boolean")


def _running_count(df: DataFrame, order, flag: str, out: str) -> DataFrame:
    """Adds ``out``: the number of rows with ``flag`` = 1 strictly before
    each row in the total order ``order``.

    Rows are range-partitioned and sorted; each partition counts locally
    and adds the totals of the partitions before it (one row per
    partition).
    """
    ids = sorted_parts(df, order)
    totals = ids.groupBy("_pid").agg(F.sum(flag).alias("_s"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_s").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    before = F.coalesce(F.sum(flag).over(Window.partitionBy("_pid").orderBy("_local")
                                         .rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    # One row per sort partition: bounded by the partition count.
    return (ids.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + before).cast("long"))
            .drop("_pid", "_local", "_off"))


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_cooldown(events: DataFrame, cooldown_hours: float = 6.0) -> DataFrame:
    """Mark each emergency event ``passed`` or blocked by the cooldown."""
    spark = events.sparkSession
    root = job_dir(spark, "cooldown")
    ev = events.select("ticker", "check_offset", "checked_at", "drift_share")
    ranked = _save(global_rank(ev, [F.col("checked_at"), F.col("check_offset"),
                                    F.col("ticker")], out="r").withColumn(
        "r", F.col("r").cast("long")), f"{root}/ranked")
    n = ranked.count()
    if n == 0:
        return spark.createDataFrame([], OUT)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(cooldown_hours * 3600.0))
    # Probes sort before events at the same time, so an event exactly one
    # cooldown later counts as far enough.
    rows = (ranked.select("r", F.col("checked_at").alias("_t"), F.lit(1).alias("_kind"),
                          F.lit(1).alias("_is_event"))
            .unionByName(ranked.select("r", (F.col("checked_at") + gap).alias("_t"),
                                       F.lit(0).alias("_kind"), F.lit(0).alias("_is_event"))))
    counted = _running_count(rows, [F.col("_t"), F.col("_kind"), F.col("r")], "_is_event",
                             "_before")
    jump = _save(counted.filter(F.col("_kind") == 0)
                 .select("r", (F.col("_before") + 1).alias("j")), f"{root}/jump0")
    reached = _save(spark.range(1, 2).select(F.col("id").alias("r")), f"{root}/reached0")
    levels = max(1, math.ceil(math.log2(n + 1)))
    end = n + 1
    for k in range(levels):
        step = (reached.join(jump, "r").select(F.col("j").alias("r"))
                .filter(F.col("r") <= n))
        reached = _save(reached.unionByName(step).distinct(), f"{root}/reached{k + 1}")
        if k + 1 < levels:
            nxt = (jump.alias("a").join(jump.alias("b"), F.col("a.j") == F.col("b.r"), "left")
                   .select(F.col("a.r").alias("r"),
                           F.coalesce(F.col("b.j"), F.lit(end)).alias("j")))
            jump = _save(nxt, f"{root}/jump{k + 1}")
    flagged = reached.withColumn("passed", F.lit(True))
    return (ranked.join(flagged, "r", "left")
            .select("ticker", "check_offset", "checked_at", "drift_share",
                    F.coalesce("passed", F.lit(False)).alias("passed")))
