"""What was known at a past moment: prices and news as they stood then."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_code
from tidemark.sources.news import fetch_titles

PRICES = "bar_date date, close double, price_change_5d double"


def with_known_news(moments: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the time and the number of distinct titles of the latest fetch up to
    each moment (``ticker``, ``created_at``).

    Fetches are searched within the moment's day, and one fetch per earlier day
    stands for the rest, so a ticker with many fetches is spread over its days.
    """
    found = F.struct("fetched_at", "fetch_id", F.size(F.array_distinct("headlines")).alias("headlines"))
    news = fetch_titles(fetches).select(
        "ticker", F.unix_date(F.to_date("fetched_at")).alias("day"), F.col("fetched_at").alias("at"),
        found.alias("found"))
    asked = moments.select(
        "ticker", F.unix_date(F.to_date("created_at")).alias("day"), F.col("created_at").alias("at"),
        F.struct(*moments.columns).alias("moment"))
    so_far = Window.partitionBy("ticker", "day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = (asked.unionByName(news, allowMissingColumns=True)
                .withColumn("today", F.max("found").over(so_far)).filter("moment IS NOT NULL")
                .select("ticker", "day", "moment", "today"))
    last = news.groupBy("ticker", "day").agg(F.max("found").alias("found"))
    earlier = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (same_day.unionByName(last, allowMissingColumns=True)
            .withColumn("known", F.coalesce("today", F.max("found").over(earlier)))
            .filter("moment IS NOT NULL")
            .select("moment.*", F.col("known.fetched_at").alias("news_at"),
                    F.coalesce("known.headlines", F.lit(0)).alias("headlines")))


def replay_prices(moments: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Go through one ticker's moments in order of time, taking in each bar when it
    was fetched; a later fetch of a day replaces the one before.  Nothing is known
    at a moment without a time."""
    moments = moments.sort_values("created_at", kind="stable")
    fetched = fetched.sort_values(["fetched_at", "close"])
    bars = list(zip(fetched["fetched_at"], fetched["date"], fetched["close"]))
    days, closes, taken, rows = [], {}, 0, []
    for moment in moments["created_at"]:
        if pd.isna(moment):
            rows.append((None, None, None))
            continue
        while taken < len(bars) and bars[taken][0] <= moment:
            _, day, close = bars[taken]
            if day not in closes:
                insort(days, day)
            closes[day] = close
            taken += 1
        close = closes[days[-1]] if days else None
        before = closes[days[-6]] if len(days) > 5 else 0
        rows.append((days[-1] if days else None, close, close / before - 1 if before else None))
    known = pd.DataFrame(rows, columns=["bar_date", "close", "price_change_5d"], index=moments.index)
    return pd.concat([moments, known], axis=1)


def with_known_prices(moments: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Add the latest bar known at each moment and its change over five bars.

    ``raw_bars`` are complete rows as fetched, with ``date``.  A group holds one
    ticker's daily bars and their corrections, which the calendar bounds.
    """
    ship_code(moments.sparkSession)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moments.schema)
    bars = raw_bars.select("ticker", "date", "fetched_at", "close").distinct()
    return moments.groupBy("ticker").cogroup(bars.groupBy("ticker")).applyInPandas(
        replay_prices, f"{kinds}, {PRICES}")
