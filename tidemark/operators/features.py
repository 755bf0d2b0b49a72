"""Model-ready features: sentiment merge, per-ticker scaling, windows, splits.

Per-ticker statistics (min, max, row counts) are window aggregates over the
same ``ticker`` partitioning as the indicators, so scaling and splitting add
no shuffle and no join back to a statistics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, ORDER = "ticker", "date"
SCALED_BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _ordered():
    return Window.partitionBy(KEY).orderBy(ORDER)


def merge_features(bars: DataFrame, daily: DataFrame, score_cols=("lexicon_score",),
                   backfill: bool = False) -> DataFrame:
    """Left-join daily scores onto each bar and fill gaps per ticker.

    A bar without a score takes the latest earlier score of its ticker
    (among bar dates), else 0; with ``backfill`` the gap before a ticker's
    first score takes that first score.  Scores dated off the bar calendar
    are ignored.  The fill never crosses tickers.
    """
    cols = list(score_cols)
    joined = bars.join(daily.select(KEY, ORDER, *cols), [KEY, ORDER], "left")
    upto = _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = _ordered().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in cols:
        filled = F.last(c, ignorenulls=True).over(upto)
        if backfill:
            filled = F.coalesce(filled, F.first(c, ignorenulls=True).over(whole))
        joined = joined.withColumn(c, F.coalesce(filled, F.lit(0.0)))
    return joined


def minmax_fit(bars: DataFrame, columns=SCALED_BAR_COLUMNS) -> DataFrame:
    """Per-ticker min and max of each column (``<col>_min``, ``<col>_max``)."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}_max")]
    return bars.groupBy(KEY).agg(*aggs)


def _range(lo, hi):
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def minmax_transform(bars: DataFrame, columns=SCALED_BAR_COLUMNS, suffix: str = "_s",
                     fit_rows=None) -> DataFrame:
    """Scale each column to ``(x - min)/(max - min)`` by its ticker's range.

    A zero range counts as 1 and nothing is clipped.  ``fit_rows`` (a
    boolean column) restricts the fit to some rows, e.g. the training split,
    so no later row leaks into the scale.
    """
    part = Window.partitionBy(KEY)
    out = bars
    for c in columns:
        x = F.col(c).cast("double")
        src = F.when(fit_rows, x) if fit_rows is not None else x
        lo, hi = F.min(src).over(part), F.max(src).over(part)
        out = out.withColumn(f"{c}{suffix}", (x - lo) / _range(lo, hi))
    return out


def minmax_inverse(scaled: DataFrame, fit: DataFrame, column: str = "close",
                   value: str = "y", out: str = "price") -> DataFrame:
    """Map scaled values back: ``y·(max - min) + min`` of the ticker's range
    (a zero range counts as 1)."""
    lo, hi = F.col(f"{column}_min"), F.col(f"{column}_max")
    return (scaled.join(fit.select(KEY, f"{column}_min", f"{column}_max"), KEY)
            .withColumn(out, F.col(value) * _range(lo, hi) + lo)
            .drop(f"{column}_min", f"{column}_max"))


def sequences(df: DataFrame, features, target: str, length: int = 10) -> DataFrame:
    """Sliding windows: for row j, ``x`` = feature vectors of rows
    j-length .. j-1 (oldest first) and ``y`` = target of row j.

    A ticker with n rows gives ``max(n - length, 0)`` samples.  Each window
    frame holds ``length`` rows, so memory per row is bounded.
    """
    frame = _ordered().rowsBetween(-length, -1)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    return (df.withColumn("x", F.collect_list(vec).over(frame))
            .filter(F.size("x") == length)
            .select(KEY, ORDER, "x", F.col(target).cast("double").alias("y")))


def chrono_split(df: DataFrame, fit_share: float = 0.85, train_share: float = 0.9,
                 out: str = "split") -> DataFrame:
    """Time-ordered split per ticker without shuffling rows.

    With n rows, ``k = floor(fit_share·n)`` and ``v = floor(train_share·k)``:
    index < v is ``train``, v ≤ index < k ``validation``, the rest ``test``.
    """
    idx = F.row_number().over(_ordered()) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    k = F.floor(F.lit(fit_share) * n)
    v = F.floor(F.lit(train_share) * k)
    return (df.withColumn("_i", idx).withColumn("_k", k).withColumn("_v", v)
            .withColumn(out, F.when(F.col("_i") < F.col("_v"), "train")
                        .when(F.col("_i") < F.col("_k"), "validation").otherwise("test"))
            .drop("_i", "_k", "_v"))


def min_history(df: DataFrame, n: int = 100) -> DataFrame:
    """Keep tickers with at least ``n`` rows (a window count, no join)."""
    return (df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
            .filter(F.col("_n") >= n).drop("_n"))


def series_coverage(bars: DataFrame) -> DataFrame:
    """Row count, first date and last date per ticker."""
    return bars.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_bars"),
                                 F.min(ORDER).alias("first_date"),
                                 F.max(ORDER).alias("last_date"))
