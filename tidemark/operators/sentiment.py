"""Headline sentiment: lexicon scoring, daily means and calendar broadcasts.

Scoring works on *distinct* texts: the same headline fetched many times, or
repeated on every date of a calendar, is scored once and joined back.  The
lexicon is a fixed word list, so joining it to tokens is a broadcast join
that the planner chooses from its size; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_mean
from tidemark.sources.news import fetch_titles, latest_fetch, news_items

LETTER_RUN = r"\p{L}+"


def tokens(text) -> "F.Column":
    """Maximal runs of Unicode letters, each lower-cased, in text order."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0)),
                       lambda t: F.lower(t))


def dominant_polarity(pos, neg, neu) -> "F.Column":
    """``+pos`` if pos is the largest share, ``-neg`` if neg is, else 0.

    Ties go to pos, then neg, then neu.  NULL shares (nothing weighted)
    give 0.
    """
    return (F.when(pos.isNull(), F.lit(0.0))
            .when((pos >= neg) & (pos >= neu), pos)
            .when(neg >= neu, -neg)
            .otherwise(F.lit(0.0)))


def signed_confidence(label, p) -> "F.Column":
    """A class label of any case: positive gives ``+p``, negative ``-p``,
    anything else 0; rounded to 6 places."""
    lab = F.lower(F.trim(label))
    return F.round(F.when(lab == "positive", p).when(lab == "negative", -p)
                   .otherwise(F.lit(0.0)), 6)


def lexicon_scores(texts: DataFrame, lexicon: DataFrame, text_col: str = "headline"
                   ) -> DataFrame:
    """Score each distinct text with a word list.

    ``lexicon`` has ``term, valence, kind`` (``word`` or ``negator``).  A
    word right after a negator has its valence sign flipped.  Words weigh
    ``|v| + 1``, other non-negator tokens 1 (neutral), negators nothing.
    ``pos``, ``neg`` and ``neu`` are shares of the total weight (NULL when
    nothing is weighted) and ``score`` is their dominant polarity, rounded
    to 6 places.  Returns ``text_col, pos, neg, neu, score``.
    """
    terms = lexicon.select(
        F.col("term").alias("_tok"),
        F.when(F.col("kind") == "word", F.col("valence")).alias("_val"),
        (F.col("kind") == "negator").alias("_is_neg"))
    negators = terms.filter("_is_neg").select(F.col("_tok").alias("_ptok"),
                                              F.lit(True).alias("_after_neg"))
    distinct = texts.select(F.col(text_col).alias("_text")).distinct()
    toks = distinct.withColumn("_toks", tokens(F.col("_text")))
    prev = F.concat(F.array(F.lit(None).cast("string")),
                    F.slice("_toks", 1, F.greatest(F.size("_toks") - 1, F.lit(0))))
    exploded = toks.select(
        "_text", F.explode_outer(F.arrays_zip(F.col("_toks").alias("t"),
                                              prev.alias("p"))).alias("z"))
    exploded = exploded.select("_text", F.col("z.t").alias("_tok"), F.col("z.p").alias("_ptok"))
    j = exploded.join(terms, "_tok", "left").join(negators, "_ptok", "left")
    val = F.when(F.col("_after_neg"), -F.col("_val")).otherwise(F.col("_val"))
    weight = (F.when(F.col("_tok").isNull(), F.lit(0.0))
              .when(F.coalesce(F.col("_is_neg"), F.lit(False)), F.lit(0.0))
              .when(F.col("_val").isNotNull(), F.abs(val) + 1)
              .otherwise(F.lit(1.0)))
    j = j.withColumn("_w", weight).withColumn("_v", val)
    agg = j.groupBy("_text").agg(
        F.sum("_w").alias("_tot"),
        F.sum(F.when(F.col("_v") > 0, F.col("_w")).otherwise(0.0)).alias("_pw"),
        F.sum(F.when(F.col("_v") < 0, F.col("_w")).otherwise(0.0)).alias("_nw"))
    tot = F.when(F.col("_tot") > 0, F.col("_tot"))
    out = (agg.withColumn("pos", F.col("_pw") / tot)
           .withColumn("neg", F.col("_nw") / tot)
           .withColumn("neu", (F.col("_tot") - F.col("_pw") - F.col("_nw")) / tot))
    out = out.withColumn("score", F.round(dominant_polarity(F.col("pos"), F.col("neg"),
                                                            F.col("neu")), 6))
    return out.select(F.col("_text").alias(text_col), "pos", "neg", "neu", "score")


def headlines(fetches: DataFrame) -> DataFrame:
    """Distinct ``(ticker, date, headline)`` from the news fetches."""
    return (news_items(fetches).select("ticker", "date", F.col("title").alias("headline"))
            .distinct())


def daily_sentiment(fetches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean headline score per (ticker, date), 6 places, with the count of
    distinct headlines.  Neutral headlines count as 0."""
    h = headlines(fetches)
    scores = lexicon_scores(h.select("headline"), lexicon).select("headline", "score")
    return (h.join(scores, "headline")
            .groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).cast("int").alias("headline_count"),
                 exact_mean(F.col("score"), 6).alias("lexicon_score")))


def score_lists(df: DataFrame, list_col: str, lexicon: DataFrame, key_cols: list[str],
                out: str = "sentiment") -> DataFrame:
    """Mean score of the non-blank texts in an array column, per row.

    Repeats in the list count; an empty list gives 0.  Distinct texts are
    scored once.  ``key_cols`` must identify a row.
    """
    from tidemark.functions.columns import blank_to_null
    items = (df.select(*key_cols, F.explode(list_col).alias("_h"))
             .withColumn("_h", blank_to_null(F.col("_h")))
             .filter(F.col("_h").isNotNull()))
    scores = lexicon_scores(items.select(F.col("_h").alias("headline")), lexicon)
    per_row = (items.join(scores.select(F.col("headline").alias("_h"), "score"), "_h")
               .groupBy(*key_cols)
               .agg(F.count(F.lit(1)).cast("int").alias("_n"),
                    exact_mean(F.col("score"), 6).alias("_s")))
    return (df.join(per_row, key_cols, "left")
            .withColumn(out, F.coalesce("_s", F.lit(0.0)))
            .withColumn(f"n_{list_col}", F.coalesce("_n", F.lit(0)).cast("int"))
            .drop("_s", "_n"))


def weekdays(start: str, end: str) -> "F.Column":
    """Monday-to-Friday dates from ``start`` to ``end``, both included."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return F.filter(days, lambda d: F.weekday(d) < 5)


def headline_calendar(fetches: DataFrame, start: str, end: str) -> DataFrame:
    """Each ticker's latest fetched headlines repeated on every weekday.

    Holidays are included.  Each ticker row expands its own date list, so
    no join or cross product is needed.
    """
    latest = fetch_titles(latest_fetch(fetches))
    return (latest.select("ticker", "headlines",
                          F.explode(weekdays(start, end)).alias("date"))
            .withColumn("headline_count", F.size("headlines").cast("int"))
            .select("ticker", "date", "headlines", "headline_count"))


def ticker_sentiment(fetches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean score of each ticker's latest-fetch titles (repeats counted)."""
    latest = fetch_titles(latest_fetch(fetches)).select("ticker", "headlines")
    return score_lists(latest, "headlines", lexicon, ["ticker"], out="lexicon_score")


def sentiment_broadcast(bars: DataFrame, fetches: DataFrame, lexicon: DataFrame
                        ) -> DataFrame:
    """Copy each ticker's latest-headline score to all of its bar dates.

    The per-ticker score is computed once; tickers without a fetch get 0.
    """
    per_ticker = ticker_sentiment(fetches, lexicon).select("ticker", "lexicon_score")
    return (bars.select("ticker", "date").join(per_ticker, "ticker", "left")
            .withColumn("lexicon_score", F.coalesce("lexicon_score", F.lit(0.0))))


def sentiment_fallback(universe: DataFrame, fetches: DataFrame, start: str, end: str
                       ) -> DataFrame:
    """A weekday calendar of empty headlines and zero scores for every
    universe ticker without any usable news title."""
    from tidemark.sources.news import covered_tickers
    missing = universe.select("ticker").distinct().join(covered_tickers(fetches),
                                                        "ticker", "left_anti")
    return (missing.select("ticker", F.explode(weekdays(start, end)).alias("date"))
            .withColumn("headlines", F.array().cast("array<string>"))
            .withColumn("headline_count", F.lit(0))
            .withColumn("lexicon_score", F.lit(0.0)))
