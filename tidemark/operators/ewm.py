"""Recursive (exponentially weighted) averages as native window expressions.

``ewm(x, a)``: ``y[t0] = seed``, ``y[t] = (1-a)·y[t-1] + a·x[t]`` per key in
order.  Spark has no recursive window function, and a running sum of
``x[i]·d^-i`` (``d = 1-a``) overflows on long series, so the scan is blocked:

* rows are cut into time blocks of at most ``block_days`` calendar days, so a
  block holds a bounded number of rows;
* inside a block, ``z[t] = a·d^j·Σ x[i]·d^-i`` (``j`` = index in the block) is
  a plain running sum whose exponents stay far from overflow;
* the value carried into a block is folded over the earlier blocks' end
  values with ``aggregate``: ``C = fold(acc·d^len + z_end)``;
* ``y[t] = z[t] + d^(j+1)·C + d^(t-t0)·seed``.

Every window shares one partitioning (the key) and one sort order
``(key, block, order)``, so a whole panel of averages costs one shuffle and
one sort, spills like any window, and never leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDX = "_t"      # row index within the key, from 0
BLK = "_blk"    # time block id
JDX = "_j"      # row index within the block
BLEN = "_blen"  # rows in the block
HELPERS = [IDX, BLK, JDX, BLEN]

# Largest exponent of d allowed inside one block; e^600 is far from overflow.
_MAX_EXPONENT = 600.0


def block_days_for(alphas, cap: int = 2048) -> int:
    """Calendar days per block so that ``d^-rows`` stays finite for every alpha."""
    worst = max(-math.log(1.0 - a) for a in alphas)
    return max(1, min(cap, int(_MAX_EXPONENT / worst)))


def key_window(key: str, order: str):
    return Window.partitionBy(key).orderBy(BLK, order)


def block_window(key: str, order: str):
    return Window.partitionBy(key, BLK).orderBy(order)


def with_index(df: DataFrame, key: str = "ticker", order: str = "date",
               block_days: int = 2048) -> DataFrame:
    """Add the row index, block id, index in block and block length.

    ``order`` must be a date column unique within ``key`` (clean daily
    bars are), so a block of ``block_days`` days holds at most that many
    rows.  Calling it again on an indexed frame is a no-op.
    """
    if IDX in df.columns:
        return df
    wk, wb = key_window(key, order), block_window(key, order)
    return (df.withColumn(BLK, F.floor(F.datediff(F.col(order), F.lit("1970-01-01"))
                                       / F.lit(block_days)).cast("long"))
            .withColumn(IDX, F.row_number().over(wk) - 1)
            .withColumn(JDX, F.row_number().over(wb) - 1)
            .withColumn(BLEN, F.count(F.lit(1)).over(Window.partitionBy(key, BLK))))


def drop_index(df: DataFrame) -> DataFrame:
    return df.drop(*HELPERS)


def _local_and_carry(df: DataFrame, out: str, x: Column, d: float, alpha: float,
                     key: str, order: str) -> DataFrame:
    """Adds ``out`` = Σ_{i≤t} a·d^(t-i)·x[i] (NULL ``x`` counts as 0)."""
    wk, wb = key_window(key, order), block_window(key, order)
    z, c = f"_z_{out}", f"_c_{out}"
    x0 = F.coalesce(x, F.lit(0.0))
    df = df.withColumn(z, F.lit(alpha) * F.pow(F.lit(d), F.col(JDX))
                       * F.sum(x0 * F.pow(F.lit(d), -F.col(JDX))).over(
                           wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = F.collect_list(
        F.when(F.col(JDX) == F.col(BLEN) - 1, F.struct(F.col(z).alias("z"),
                                                       F.col(BLEN).alias("n")))
    ).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn(c, F.aggregate(
        ends, F.lit(0.0), lambda acc, s: acc * F.pow(F.lit(d), s["n"]) + s["z"]))
    return (df.withColumn(out, F.col(z) + F.pow(F.lit(d), F.col(JDX) + 1) * F.col(c))
            .drop(z, c))


def add_zero_seeded(df: DataFrame, out: str, x: Column, alpha: float,
                    key: str = "ticker", order: str = "date") -> DataFrame:
    """Adds ``out[t] = Σ_{i≤t} a·(1-a)^(t-i)·x[i]``, NULL ``x`` counting as 0.

    The ratio of two such sums is the bias-adjusted average ratio (pandas
    ``adjust=True``), since both share the same normaliser.
    """
    return _local_and_carry(with_index(df, key, order), out, x, 1.0 - alpha, alpha,
                            key, order)


def add_seeded(df: DataFrame, out: str, x: Column, alpha: float, seed: Column,
               start: Column, key: str = "ticker", order: str = "date") -> DataFrame:
    """Adds ``out``: ``y[start] = seed``, ``y[t] = d·y[t-1] + a·x[t]`` after,
    NULL before ``start``.  ``seed`` and ``start`` must not be window
    expressions; materialise them first."""
    d = 1.0 - alpha
    s, v, tail = f"_s_{out}", f"_v_{out}", f"_r_{out}"
    df = with_index(df, key, order).withColumn(s, start).withColumn(v, seed)
    df = _local_and_carry(df, tail, F.when(F.col(IDX) > F.col(s), x), d, alpha, key, order)
    return (df.withColumn(out, F.when(F.col(IDX) >= F.col(s),
                                      F.col(tail) + F.pow(F.lit(d), F.col(IDX) - F.col(s))
                                      * F.col(v)))
            .drop(s, v, tail))


def add_ewm(df: DataFrame, out: str, x: str, alpha: float, key: str = "ticker",
            order: str = "date") -> DataFrame:
    """Adds the recursive average of column ``x`` seeded with its first
    non-NULL value (pandas ``ewm(alpha=a, adjust=False)`` with leading NULLs)."""
    df = with_index(df, key, order)
    upto = key_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    st, sv = f"_fs_{out}", f"_fv_{out}"
    df = (df.withColumn(st, F.first(F.when(F.col(x).isNotNull(), F.col(IDX)),
                                    ignorenulls=True).over(upto))
          .withColumn(sv, F.first(F.col(x), ignorenulls=True).over(upto)))
    return add_seeded(df, out, F.col(x), alpha, F.col(sv), F.col(st), key, order).drop(st, sv)


def add_ewm_sma_seeded(df: DataFrame, out: str, x: str, alpha: float, n: int,
                       key: str = "ticker", order: str = "date") -> DataFrame:
    """Adds a recursive average whose first value, at the ``n``-th non-NULL
    row, is the mean of those ``n`` values (the moving-average seed used by
    charting libraries).  ``x`` must be non-NULL from its first value on."""
    df = with_index(df, key, order)
    wk = key_window(key, order)
    upto = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    st, mn, sv = f"_fs_{out}", f"_fm_{out}", f"_fv_{out}"
    df = (df.withColumn(st, F.first(F.when(F.col(x).isNotNull(), F.col(IDX)),
                                    ignorenulls=True).over(upto) + F.lit(n - 1))
          .withColumn(mn, F.avg(F.col(x)).over(wk.rowsBetween(-(n - 1), Window.currentRow))))
    df = df.withColumn(sv, F.first(F.when(F.col(IDX) == F.col(st), F.col(mn)),
                                   ignorenulls=True).over(upto))
    return (add_seeded(df, out, F.col(x), alpha, F.col(sv), F.col(st), key, order)
            .drop(st, mn, sv))
