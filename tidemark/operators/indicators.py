"""Technical indicators over clean daily bars, one series per ticker.

Lookbacks count rows, not days: weekends and holidays are simply absent.
Every indicator is a window expression over ``partitionBy(ticker)`` ordered
by date; recursive averages use the blocked scan of :mod:`.ewm`.  A ticker's
series has at most one row per calendar day, so a window partition is
bounded by the calendar (a century of daily bars is about 25,000 rows), while
data growth spreads over more tickers and more tasks.  All indicators of a
panel share one shuffle on ``ticker`` and one sort.

Three dialects exist, as in the systems that produce these features:

* training (:func:`indicator_panel`): averages seeded with the first value,
  Wilder RSI, relative band width;
* live (:func:`latest_tick`): bias-adjusted RSI on the last 90 days;
* charting (:func:`indicator_panel_sma_seeded`): averages seeded with an
  n-row mean, absolute band width, OBV starting at the first volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators.ewm import (BLK, IDX, add_ewm, add_ewm_sma_seeded,
                                    add_zero_seeded, block_days_for, drop_index,
                                    with_index)

KEY, ORDER = "ticker", "date"


def _w():
    return Window.partitionBy(KEY).orderBy(BLK, ORDER)


def _last(n: int):
    return _w().rowsBetween(-(n - 1), Window.currentRow)


def _indexed(df: DataFrame, *alphas: float) -> DataFrame:
    return with_index(df, KEY, ORDER, block_days_for(alphas or (0.2,)))


def _prev_close(df: DataFrame) -> DataFrame:
    if "_prev_close" in df.columns:
        return df
    return df.withColumn("_prev_close", F.lag("close").over(_w()))


def ema(df: DataFrame, periods=(9, 21, 50), column: str = "close",
        prefix: str = "ema_") -> DataFrame:
    """``ema_n = ewm(close, 2/(n+1))`` from row 0, for each period."""
    alphas = [2.0 / (n + 1) for n in periods]
    df = _indexed(df, *alphas)
    for n, a in zip(periods, alphas):
        df = add_ewm(df, f"{prefix}{n}", column, a, KEY, ORDER)
    return df


def rsi_wilder(df: DataFrame, period: int = 14, out: str = "rsi") -> DataFrame:
    """Wilder RSI: gains and losses of the close difference, each smoothed by
    ``ewm(·, 1/period)`` from row 1.  NULL at row 0 and whenever the loss
    average is 0 (a series that never fell has no RSI)."""
    a = 1.0 / period
    df = _prev_close(_indexed(df, a))
    diff = F.col("close") - F.col("_prev_close")
    df = (df.withColumn("_gain", F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0))))
          .withColumn("_loss", F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))))
    df = add_ewm(add_ewm(df, "_g", "_gain", a, KEY, ORDER), "_l", "_loss", a, KEY, ORDER)
    return (df.withColumn(out, F.lit(100.0) - F.lit(100.0)
                          / (F.lit(1.0) + safe_div(F.col("_g"), F.col("_l"))))
            .drop("_gain", "_loss", "_g", "_l"))


def rsi_adjusted(df: DataFrame, period: int = 14, out: str = "rsi") -> DataFrame:
    """Live-path RSI: bias-adjusted weights ``Σ d^i·x[t-i] / Σ d^i`` over the
    gains and losses since row 1; defined from row ``period``.  The
    normalisers cancel in G/L, so two zero-seeded sums suffice."""
    a = 1.0 / period
    df = _prev_close(_indexed(df, a))
    diff = F.col("close") - F.col("_prev_close")
    df = add_zero_seeded(df, "_g", F.greatest(diff, F.lit(0.0)), a, KEY, ORDER)
    df = add_zero_seeded(df, "_l", F.greatest(-diff, F.lit(0.0)), a, KEY, ORDER)
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_div(F.col("_g"), F.col("_l")))
    return (df.withColumn(out, F.when(F.col(IDX) >= period, rsi))
            .drop("_g", "_l"))


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         line_only: bool = False) -> DataFrame:
    """MACD line (fast minus slow EMA of close), its signal EMA and the
    histogram, all from row 0."""
    af, as_, asg = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    df = _indexed(df, af, as_, asg)
    df = add_ewm(add_ewm(df, "_ef", "close", af, KEY, ORDER), "_es", "close", as_, KEY, ORDER)
    df = df.withColumn("macd", F.col("_ef") - F.col("_es")).drop("_ef", "_es")
    if line_only:
        return df
    df = add_ewm(df, "macd_signal", "macd", asg, KEY, ORDER)
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))


def bollinger(df: DataFrame, period: int = 20, k: float = 2.0,
              width: str = "relative") -> DataFrame:
    """``period``-row mean of close plus and minus ``k`` sample deviations,
    from row ``period - 1``.  Width is ``(upper - lower)/mid`` (NULL when mid
    is 0), or ``upper - lower`` with ``width="absolute"``."""
    df = _indexed(df)
    full = F.col(IDX) >= period - 1
    mid = F.avg("close").over(_last(period))
    sd = F.stddev_samp("close").over(_last(period))
    df = (df.withColumn("bb_mid", F.when(full, mid))
          .withColumn("_sd", F.when(full, sd))
          .withColumn("bb_upper", F.col("bb_mid") + F.lit(k) * F.col("_sd"))
          .withColumn("bb_lower", F.col("bb_mid") - F.lit(k) * F.col("_sd")))
    spread = F.col("bb_upper") - F.col("bb_lower")
    w = spread if width == "absolute" else safe_div(spread, F.col("bb_mid"))
    return df.withColumn("bb_width", w).drop("_sd")


def obv(df: DataFrame, start_with_volume: bool = False) -> DataFrame:
    """On-balance volume: running sum of ``sign(Δclose)·volume``; row 0 adds
    0, or its own volume with ``start_with_volume``."""
    df = _prev_close(_indexed(df))
    step = F.signum(F.col("close") - F.col("_prev_close")) * F.col("volume")
    first = F.col("volume").cast("double") if start_with_volume else F.lit(0.0)
    step = F.when(F.col(IDX) == 0, first).otherwise(step)
    return df.withColumn("obv", F.sum(step).over(
        _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double"))


def true_range(df: DataFrame) -> DataFrame:
    df = _prev_close(df)
    hl = F.col("high") - F.col("low")
    return df.withColumn("_tr", F.when(F.col("_prev_close").isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high") - F.col("_prev_close")),
                   F.abs(F.col("low") - F.col("_prev_close")))))


def atr(df: DataFrame, period: int = 14, sma_seed: bool = False) -> DataFrame:
    """Average true range: ``ewm(TR, 1/period)`` from row 0, where row 0's TR
    is ``high - low``."""
    a = 1.0 / period
    df = true_range(_indexed(df, a))
    if sma_seed:
        df = add_ewm_sma_seeded(df, "atr", "_tr", a, period, KEY, ORDER)
    else:
        df = add_ewm(df, "atr", "_tr", a, KEY, ORDER)
    return df.drop("_tr")


def price_change(df: DataFrame, lags=(1, 5, 10)) -> DataFrame:
    """``close/close[t-k] - 1``; NULL when ``t < k`` or the old close is 0."""
    df = _indexed(df)
    for k in lags:
        df = df.withColumn(f"price_change_{k}d",
                           safe_div(F.col("close"), F.lag("close", k).over(_w())) - 1)
    return df


def volatility(df: DataFrame, windows=(10, 20)) -> DataFrame:
    """Sample deviation of one-row returns over the last n rows when all n
    are defined (first at row n); not annualised."""
    df = _prev_close(_indexed(df))
    df = df.withColumn("_ret", safe_div(F.col("close"), F.col("_prev_close")) - 1)
    for n in windows:
        full = F.count("_ret").over(_last(n)) == n
        df = df.withColumn(f"volatility_{n}d",
                           F.when(full, F.stddev_samp("_ret").over(_last(n))))
    return df.drop("_ret")


def volume_ratio(df: DataFrame, window: int = 10) -> DataFrame:
    """Volume over its ``window``-row mean (current row included), from row
    ``window - 1``; NULL when the mean is 0."""
    df = _indexed(df)
    ma = F.when(F.col(IDX) >= window - 1,
                F.avg(F.col("volume").cast("double")).over(_last(window)))
    return (df.withColumn(f"volume_ma_{window}", ma)
            .withColumn("volume_ratio", safe_div(F.col("volume").cast("double"),
                                                 F.col(f"volume_ma_{window}"))))


def direction_label(df: DataFrame) -> DataFrame:
    """1 when the next close is strictly higher, else 0 (the last row too)."""
    df = _indexed(df)
    nxt = F.lead("close").over(_w())
    return df.withColumn("direction", F.when(nxt > F.col("close"), 1).otherwise(0)
                         .cast("int"))


PANEL_COLUMNS = ["rsi", "macd", "macd_signal", "macd_hist", "bb_upper", "bb_mid",
                 "bb_lower", "bb_width", "ema_9", "ema_21", "ema_50", "obv", "atr",
                 "price_change_1d", "price_change_5d", "price_change_10d",
                 "volatility_10d", "volatility_20d", "volume_ma_10", "volume_ratio",
                 "direction"]


def finish(df: DataFrame) -> DataFrame:
    """Drop the helper columns the indicators share."""
    return drop_index(df.drop("_prev_close"))


def _all_alphas(ema_periods, rsi_period):
    return ([2.0 / (n + 1) for n in (*ema_periods, 12, 26, 9)] + [1.0 / rsi_period])


def indicator_panel(bars: DataFrame, trim: bool = True) -> DataFrame:
    """Training features: every indicator per (ticker, date).

    With ``trim`` (the default), rows where any indicator is undefined are
    dropped: the 20-row warm-up, plus rows with a zero denominator or no
    RSI.  One shuffle on ticker and one sort serve the whole panel.
    """
    df = with_index(bars, KEY, ORDER, block_days_for(_all_alphas((9, 21, 50), 14)))
    df = ema(df)
    df = rsi_wilder(df)
    df = macd(df)
    df = bollinger(df)
    df = obv(df)
    df = atr(df)
    df = price_change(df)
    df = volatility(df)
    df = volume_ratio(df)
    df = direction_label(df)
    df = finish(df)
    if trim:
        df = df.dropna(subset=PANEL_COLUMNS)
    return df


def indicator_panel_sma_seeded(bars: DataFrame, trim: bool = True) -> DataFrame:
    """Charting-library dialect of the panel.

    EMAs (and MACD's, RSI's and ATR's averages) start from an n-row mean at
    row n-1 instead of the first value, so the 50-row EMA leaves 49 warm-up
    rows; band width is absolute (``upper - lower``); OBV starts at the first
    row's volume.  Other columns are as in :func:`indicator_panel`.
    """
    alphas = _all_alphas((9, 21, 50), 14)
    df = with_index(bars, KEY, ORDER, block_days_for(alphas))
    for n in (9, 21, 50):
        df = add_ewm_sma_seeded(df, f"ema_{n}", "close", 2.0 / (n + 1), n, KEY, ORDER)
    df = _prev_close(df)
    diff = F.col("close") - F.col("_prev_close")
    df = (df.withColumn("_gain", F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0))))
          .withColumn("_loss", F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))))
    df = add_ewm_sma_seeded(df, "_g", "_gain", 1.0 / 14, 14, KEY, ORDER)
    df = add_ewm_sma_seeded(df, "_l", "_loss", 1.0 / 14, 14, KEY, ORDER)
    df = df.withColumn("rsi", F.lit(100.0) - F.lit(100.0)
                       / (F.lit(1.0) + safe_div(F.col("_g"), F.col("_l"))))
    df = df.drop("_gain", "_loss", "_g", "_l")
    df = add_ewm_sma_seeded(df, "_ef", "close", 2.0 / 13, 12, KEY, ORDER)
    df = add_ewm_sma_seeded(df, "_es", "close", 2.0 / 27, 26, KEY, ORDER)
    df = df.withColumn("macd", F.col("_ef") - F.col("_es")).drop("_ef", "_es")
    df = add_ewm_sma_seeded(df, "macd_signal", "macd", 2.0 / 10, 9, KEY, ORDER)
    df = df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    df = bollinger(df, width="absolute")
    df = obv(df, start_with_volume=True)
    df = atr(df, sma_seed=True)
    df = price_change(df)
    df = volatility(df)
    df = volume_ratio(df)
    df = direction_label(df)
    df = finish(df)
    if trim:
        df = df.dropna(subset=PANEL_COLUMNS)
    return df


LIVE_COLUMNS = ["rsi", "macd", "bb_width", "price_change_1d", "volatility_10d"]


def latest_tick(bars: DataFrame, as_of: str, lookback_days: int = 90,
                min_bars: int = 46) -> DataFrame:
    """The live feature record per ticker.

    Bars dated in ``[as_of - lookback_days, as_of)`` are kept first, since
    the cut sets where the averages start.  Tickers with fewer than
    ``min_bars`` of them give nothing.  On the kept rows: bias-adjusted RSI,
    MACD line, 20-row relative band width, one-row return and 10-row
    volatility.  The last row where all five are defined is returned, prices
    rounded to 4 places and indicators to 6.
    """
    as_of_d = F.to_date(F.lit(as_of))
    kept = bars.filter((F.col(ORDER) >= F.date_sub(as_of_d, lookback_days))
                       & (F.col(ORDER) < as_of_d))
    kept = (kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
            .filter(F.col("_n") >= min_bars).drop("_n"))
    df = with_index(kept, KEY, ORDER, block_days_for([1.0 / 14, 2.0 / 13, 2.0 / 27]))
    df = rsi_adjusted(df)
    df = macd(df, line_only=True)
    df = bollinger(df)
    df = price_change(df, lags=(1,))
    df = volatility(df, windows=(10,))
    df = finish(df)
    complete = df.dropna(subset=LIVE_COLUMNS)
    row = F.struct(*[F.col(c) for c in ["date", "open", "high", "low", "close", "volume",
                                         *LIVE_COLUMNS]])
    last = complete.groupBy(KEY).agg(F.max_by(row, F.col(ORDER)).alias("r"))
    out = last.select(KEY, "r.*")
    for c in ["open", "high", "low", "close"]:
        out = out.withColumn(c, F.round(c, 4))
    for c in LIVE_COLUMNS:
        out = out.withColumn(c, F.round(c, 6))
    return out
