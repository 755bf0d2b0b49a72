"""News fetches: headline extraction and per-ticker daily headline lists.

A fetch holds an array of items ``{content: {title, pub_date, provider}}``.
All work is native: ``explode`` of the items, a regex trim, and hash
aggregation on ``(ticker, date)``; the same title repeated over many fetches
collapses in the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import blank_to_null


def news_items(fetches: DataFrame) -> DataFrame:
    """One row per usable news item: ``fetch_id, ticker, fetched_at, pos,
    title, pub_date, date``.

    The title is trimmed of white space; NULL items, NULL content and NULL
    or blank titles are dropped.  ``date`` is the UTC date of ``pub_date``,
    else of the fetch time.  ``pos`` keeps the item order of the fetch.
    """
    items = fetches.select("fetch_id", "ticker", "fetched_at",
                           F.posexplode("news").alias("pos", "item"))
    return (items
            .select("fetch_id", "ticker", "fetched_at", "pos",
                    blank_to_null(F.col("item.content.title")).alias("title"),
                    F.col("item.content.pub_date").alias("pub_date"))
            .filter(F.col("title").isNotNull())
            .withColumn("date", F.to_date(F.coalesce("pub_date", "fetched_at"))))


def daily_headlines(fetches: DataFrame) -> DataFrame:
    """Distinct headlines per (ticker, date), sorted by code point.

    Columns ``ticker, date, headlines array<string>, headline_count int``;
    only (ticker, date) pairs with at least one headline appear.
    """
    distinct = news_items(fetches).select("ticker", "date", "title").distinct()
    return (distinct.groupBy("ticker", "date")
            .agg(F.array_sort(F.collect_list("title")).alias("headlines"))
            .withColumn("headline_count", F.size("headlines").cast("int")))


def latest_fetch(fetches: DataFrame, before=None) -> DataFrame:
    """Each ticker's latest fetch by ``fetched_at``, then larger ``fetch_id``.

    ``before`` (a timestamp literal or column) keeps only earlier fetches.
    A per-key ``max_by`` aggregate: one small row of state per ticker.
    """
    df = fetches
    if before is not None:
        df = df.filter(F.col("fetched_at") < before)
    return (df.groupBy("ticker")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "news"),
                          F.struct("fetched_at", "fetch_id")).alias("f"))
            .select("ticker", "f.fetch_id", "f.fetched_at", "f.news"))


def fetch_titles(fetch: DataFrame) -> DataFrame:
    """Trimmed non-blank titles of each fetch row, item order and repeats kept.

    Adds ``headlines array<string>`` (empty for a NULL or empty news list).
    Runs per row with higher-order functions; nothing is exploded.
    """
    titles = F.transform(F.coalesce("news", F.array()),
                         lambda it: blank_to_null(it["content"]["title"]))
    return fetch.withColumn(
        "headlines", F.filter(titles, lambda t: t.isNotNull()))


def covered_tickers(fetches: DataFrame) -> DataFrame:
    """Tickers with at least one non-blank title in any fetch."""
    return news_items(fetches).select("ticker").distinct()


