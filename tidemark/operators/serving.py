"""Reads over the served predictions: lookups, history, latest rows, display.

These answer, as batch jobs over whole request tables, the questions a
prediction service answers one request at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import strip_ws
from tidemark.operators.ranking import top_k, top_k_per_key

STORE_VALUES = ["predicted_close", "actual_close", "sentiment_score", "model_used"]


def normalise_ticker(col) -> "F.Column":
    """A typed ticker trimmed of white space and upper-cased; a blank one
    becomes the empty string, which no instrument has."""
    return F.upper(strip_ws(col))


def prediction_lookup(requests: DataFrame, universe: DataFrame, store: DataFrame) -> DataFrame:
    """Answer each request with the stored prediction for (ticker, date).

    ``status`` is ``invalid`` for an empty or unknown ticker, ``not_found``
    for a NULL date or no stored row, else ``ok`` with the stored values.
    """
    req = requests.select("request_id", normalise_ticker(F.col("ticker")).alias("ticker"),
                          "date")
    known = universe.select("ticker").distinct().withColumn("_known", F.lit(True))
    rows = store.select("ticker", "date", *STORE_VALUES).withColumn("_found", F.lit(True))
    j = req.join(known, "ticker", "left").join(rows, ["ticker", "date"], "left")
    status = (F.when(F.col("_known").isNull(), "invalid")
              .when(F.col("_found").isNull(), "not_found").otherwise("ok"))
    j = j.withColumn("status", status)
    return j.select("request_id", "ticker", "status",
                    *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in STORE_VALUES])


def prediction_history(store: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` settled rows per ticker, newest first, with ``rank``."""
    settled = store.filter(F.col("actual_close").isNotNull())
    top = top_k_per_key(settled, ["ticker"], [F.col("date").desc()], n)
    return top.select("ticker", "date", "rank", "predicted_close", "actual_close",
                      "model_used")


def latest_predictions(store: DataFrame) -> DataFrame:
    """Per ticker, the row created last (ties: the later date)."""
    row = F.struct("date", "predicted_close", "actual_close", "sentiment_score",
                   "model_used", "created_at")
    return (store.groupBy("ticker")
            .agg(F.max_by(row, F.struct("created_at", "date")).alias("r"))
            .select("ticker", "r.*"))


def pending_actuals(store: DataFrame, as_of: str, limit: int = 50) -> DataFrame:
    """The newest ``limit`` (ticker, date) keys still waiting for an actual
    close, dated before ``as_of``; a distributed top-k."""
    cand = (store.filter(F.col("actual_close").isNull()
                         & (F.col("date") < F.to_date(F.lit(as_of))))
            .select("ticker", "date").distinct())
    return top_k(cand, [F.col("date").desc(), F.col("ticker").asc()], limit).select(
        "rank", "ticker", "date")


def _money(col) -> "F.Column":
    return F.when(col.isNull() | (col == 0), F.lit("—")).otherwise(
        F.concat(F.lit("$"), F.round(col, 2).cast("decimal(18,2)").cast("string")))


def _signed4(s: "F.Column") -> "F.Column":
    """A decimal with an explicit sign and 4 decimals (half-up), e.g. ``+0.1234``;
    a negative value that rounds to zero keeps its minus sign."""
    digits = F.abs(F.round(s, 4)).cast("decimal(12,4)").cast("string")
    return F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("+")), digits)


def signal_summary(store: DataFrame, band: float = 0.1) -> DataFrame:
    """A display row per ticker from its latest prediction.

    The signal is BULLISH above ``band``, BEARISH below ``-band``, else
    NEUTRAL (NULL sentiment counts as 0); prices as ``$1234.57`` or a dash
    when NULL or 0; sentiment with sign and 4 decimals.
    """
    latest = latest_predictions(store)
    s = F.coalesce(F.col("sentiment_score"), F.lit(0).cast("decimal(8,6)"))
    return latest.select(
        "ticker", "date",
        _money(F.col("actual_close")).alias("close_text"),
        _money(F.col("predicted_close")).alias("predicted_text"),
        _signed4(s).alias("sentiment_text"),
        F.when(s > band, "BULLISH").when(s < -band, "BEARISH").otherwise("NEUTRAL")
        .alias("signal"))


def cache_first_lookup(requests: DataFrame, latest: DataFrame, store: DataFrame,
                       universe: DataFrame) -> DataFrame:
    """Answer requests from the unexpired latest stream value, else the table.

    A request whose ticker has a latest value with ``requested_at`` before
    its ``expires_at`` is answered from it (``source = cache``), whatever
    date was asked, and has no actual close.  Otherwise the stored row for
    (ticker, date) answers (``database``); else ``not_found``, or
    ``invalid`` for an unknown ticker.
    """
    req = requests.select("request_id", normalise_ticker(F.col("ticker")).alias("ticker"),
                          "date", "requested_at")
    known = universe.select("ticker").distinct().withColumn("_known", F.lit(True))
    cache = latest.select("ticker", F.col("date").alias("_c_date"),
                          F.col("close").alias("_c_close"),
                          F.col("sentiment").alias("_c_sent"),
                          F.col("model").alias("_c_model"), "expires_at")
    rows = store.select("ticker", "date", *STORE_VALUES).withColumn("_found", F.lit(True))
    j = (req.join(known, "ticker", "left").join(cache, "ticker", "left")
         .join(rows, ["ticker", "date"], "left"))
    hit = F.col("expires_at").isNotNull() & (F.col("requested_at") < F.col("expires_at"))
    source = (F.when(F.col("_known").isNull(), "invalid").when(hit, "cache")
              .when(F.col("_found"), "database").otherwise("not_found"))
    j = j.withColumn("source", source)
    is_c, is_d = F.col("source") == "cache", F.col("source") == "database"
    return j.select(
        "request_id", "ticker", "source",
        F.when(is_c, F.col("_c_date")).when(is_d, F.col("date")).alias("date"),
        F.when(is_d, F.col("predicted_close").cast("double")).alias("predicted_close"),
        F.when(is_d, F.col("actual_close").cast("double")).alias("actual_close"),
        F.when(is_c, F.col("_c_close")).alias("close"),
        F.when(is_c, F.col("_c_sent")).when(is_d, F.col("sentiment_score").cast("double"))
        .alias("sentiment"),
        F.when(is_c, F.col("_c_model")).when(is_d, F.col("model_used")).alias("model"))


def retrain_gate(forecasts: DataFrame, store: DataFrame, min_rows: int = 30,
                 emergency: bool = False, default_date: str = "2020-01-01") -> DataFrame:
    """Whether enough predictions were settled since the last training.

    The last training date is the UTC date of the newest forecast's
    ``produced_at`` (``default_date`` without any); it reaches the count as
    a scalar subquery, so no join is needed.
    """
    last = forecasts.select(F.coalesce(F.to_date(F.max("produced_at")),
                                       F.to_date(F.lit(default_date)))).scalar()
    counted = store.filter(F.col("actual_close").isNotNull() & (F.col("date") > last))
    return counted.agg(F.count(F.lit(1)).alias("new_rows")).select(
        last.alias("last_training_date"), "new_rows",
        ((F.col("new_rows") >= min_rows) | F.lit(emergency)).alias("retrain"))
