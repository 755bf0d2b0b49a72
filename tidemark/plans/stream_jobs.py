"""Jobs over the live tick topic.

The stream jobs run :func:`tidemark.streaming.ticks.start_tick_stream` over
the landed ``tick_messages`` with ``availableNow`` and return the tables
their sinks maintain.  Each sink is a function of one micro-batch and its
batch id and writes one folder or table version per batch id, so a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import drift as dr
from tidemark.operators import indicators as ind
from tidemark.operators import metrics as met
from tidemark.operators import registry as reg
from tidemark.operators import sentiment as sen
from tidemark.operators import serving as srv
from tidemark.operators import ticks as tk
from tidemark.operators.merge import upsert
from tidemark.schemas import PREDICTION_STORE
from tidemark.session import ensure_utc, job_dir, table_dir
from tidemark.sources import bars as bars_src
from tidemark.sources import news as news_src
from tidemark.sources import dated, fs, store
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.ticks import valid_ticks
from tidemark.streaming.ticks import (WHOLE, read_landed_ticks, replay, start_reject_stream,
                                      start_tick_stream)

AS_OF = "2026-01-01"


def _stream(spark: SparkSession, data_dir: str, name: str, sinks=(), source=None):
    ensure_utc(spark)
    out = job_dir(spark, name)
    start_tick_stream(spark, source or table_path(data_dir, "tick_messages"), out,
                      list(sinks))
    return out


def _lexicon(spark, data_dir):
    return read_table(spark, data_dir, "sentiment_lexicon")


def _valid(spark, data_dir):
    ensure_utc(spark)
    return valid_ticks(read_table(spark, data_dir, "tick_messages"))


# Ingest, windows and restarts -----------------------------------------------

def tick_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic: valid, de-duplicated ticks land per batch; invalid
    messages go to a reject table."""
    out = _stream(spark, data_dir, "tick_ingest")
    start_reject_stream(spark, table_path(data_dir, "tick_messages"), out)
    return read_landed_ticks(spark, out).select(
        "msg_offset", "ticker", "date", "close", "volume", "ingested_at", "headlines")


def stream_resume(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Run the stream over the first segment of the topic, stop, land the next one
    and restart from the same checkpoint, to the end; the result equals one run."""
    ensure_utc(spark)
    out = job_dir(spark, "resume")
    topic = f"{out}/topic"
    replay(read_table(spark, data_dir, "tick_messages"), topic,
           lambda: start_tick_stream(spark, topic, out, [], max_bytes_per_trigger=WHOLE), segments)
    return read_landed_ticks(spark, out).select(
        "msg_offset", "ticker", "n_seen", F.col("window").alias("last10"))


def stream_tick_window(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream(spark, data_dir, "tick_window")
    return read_landed_ticks(spark, out).select("msg_offset", "ticker", "n_seen", "window",
                                                "ready")


def tick_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tk.tick_defaults(_valid(spark, data_dir))
    return t.select("msg_offset", "ticker", "close", "open", "high", "low", "volume",
                    *tk.ZERO_DEFAULTS)


# Sentiment, latest values and the predictions table -------------------------

def _scored(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    return sen.score_lists(batch, "headlines", lexicon, ["partition", "msg_offset"],
                           out="sentiment")


def sentiment_sink(lexicon: DataFrame):
    def sink(batch: DataFrame, batch_id: int, out_dir: str):
        scored = _scored(batch.select("partition", "msg_offset", "ticker", "headlines"), lexicon)
        store.append(scored.select("partition", "msg_offset", "ticker",
                                   F.col("n_headlines"), "sentiment",
                                   F.lit(0.0).alias("second_score")),
                     f"{out_dir}/sentiment", batch_id)
    return sink


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream(spark, data_dir, "tick_sentiment", [sentiment_sink(_lexicon(spark, data_dir))])
    return spark.read.parquet(f"{out}/sentiment").select(
        "msg_offset", "ticker", "n_headlines", "sentiment", "second_score")


LATEST_SCHEMA = ("ticker string, msg_offset long, date date, close double, sentiment double, "
                 "model string, expires_at timestamp")


def latest_sink(lexicon: DataFrame, ttl_hours: int = 24):
    """Keep the newest tick per ticker, valid for ``ttl_hours``."""
    def sink(batch: DataFrame, batch_id: int, out_dir: str):
        spark = batch.sparkSession
        root = f"{out_dir}/latest"
        # Only the newest tick of a ticker is kept, so only its headlines need a score.
        row = F.struct("partition", "msg_offset", "date", "close", "ingested_at", "headlines")
        last = batch.groupBy("ticker").agg(F.max_by(row, "msg_offset").alias("r"))
        newest = (_scored(last.select("ticker", "r.*"), lexicon)
                  .select("ticker", "msg_offset", "date", "close", "sentiment",
                          F.lit("none").alias("model"),
                          (F.col("ingested_at") + F.expr(f"INTERVAL {ttl_hours} HOURS"))
                          .alias("expires_at")))
        current = store.read_latest(spark, root, LATEST_SCHEMA)
        both = current.unionByName(newest)
        keep = (both.groupBy("ticker")
                .agg(F.max_by(F.struct(*[c for c in both.columns if c != "ticker"]),
                              "msg_offset").alias("r"))
                .select("ticker", "r.*"))
        store.commit(keep, root, batch_id + 1)
    return sink


def _latest_table(spark, data_dir):
    out = _stream(spark, data_dir, "tick_latest", [latest_sink(_lexicon(spark, data_dir))])
    return store.read_latest(spark, f"{out}/latest", LATEST_SCHEMA)


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_table(spark, data_dir).select("ticker", "date", "close", "sentiment",
                                                 "model", "expires_at")


def merge_ticks_into_predictions(table: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge one batch of scored ticks into the predictions table."""
    daily = tk.daily_tick_summary(ticks)
    upd = tk.prediction_updates(daily)
    ins = {"predicted_close": F.lit(None), "actual_close": F.lit(None),
           "model_used": F.lit("none"),
           "updated_at": F.when(F.col("_u_n_ticks") > 1, F.col("_u_updated_at"))}
    return upsert(table, upd, ["ticker", "date"],
                  ["predicted_close", "sentiment_score", "updated_at"], ins)


def predictions_sink(lexicon: DataFrame, initial: DataFrame):
    """Merge each micro-batch into the predictions table, of which only the dates
    of its ticks are read and written."""
    def sink(batch: DataFrame, batch_id: int, out_dir: str):
        spark, root = batch.sparkSession, f"{out_dir}/predictions"
        dated.write(initial, root, 0)
        current = dated.read(spark, root, PREDICTION_STORE, dated.touched(batch), before=batch_id + 1)
        scored = _scored(batch.select("partition", "msg_offset", "ticker", "date", "ingested_at",
                                      "headlines"), lexicon)
        dated.write(merge_ticks_into_predictions(current, scored), root, batch_id + 1)
    return sink


def _prediction_table(spark, data_dir):
    return read_table(spark, data_dir, "prediction_store").dropDuplicates()


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream(spark, data_dir, "tick_upsert",
                  [predictions_sink(_lexicon(spark, data_dir), _prediction_table(spark, data_dir))])
    t = dated.read(spark, f"{out}/predictions", PREDICTION_STORE)
    return t.select("ticker", "date", "predicted_close", "actual_close", "sentiment_score",
                    "model_used", F.col("created_at").cast("timestamp").alias("created_at"),
                    F.col("updated_at").cast("timestamp").alias("updated_at"))


def backfill_sink(bars: DataFrame):
    """On the first tick of a new day, settle pending rows dated before it."""
    def sink(batch: DataFrame, batch_id: int, out_dir: str):
        spark = batch.sparkSession
        root = f"{out_dir}/predictions"
        clock = f"{out_dir}/clock"
        prev = store.read_latest(spark, clock, "day date")
        day = batch.agg(F.max("date").alias("day"))
        both = prev.unionByName(day).agg(F.max("day").alias("day"))
        store.commit(both, clock, batch_id + 1)
        today = both.select("day").scalar()
        table = dated.read(spark, root, PREDICTION_STORE)
        pending = table.filter(F.col("actual_close").isNull() & (F.col("date") < today))
        closes = (bars.join(pending.select("ticker", "date"), ["ticker", "date"], "left_semi")
                  .select("ticker", "date",
                          F.round("close", 4).cast("decimal(12,4)").alias("actual_close")))
        settled = upsert(table, closes, ["ticker", "date"], ["actual_close"])
        store.commit(settled, f"{out_dir}/settled", batch_id + 1)
    return sink


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into the predictions table and settle past rows on the
    first tick of each new day; returns the settled table."""
    lex = _lexicon(spark, data_dir)
    bars = bars_src.read_clean_bars(spark, data_dir)
    initial = _prediction_table(spark, data_dir)

    def chain(batch, batch_id, out_dir):
        predictions_sink(lex, initial)(batch, batch_id, out_dir)
        backfill_sink(bars)(batch, batch_id, out_dir)

    out = _stream(spark, data_dir, "tick_backfill", [chain])
    return store.read_latest(spark, f"{out}/settled", PREDICTION_STORE)


# Models on the stream -------------------------------------------------------

def _champions(spark, data_dir, tickers):
    fc = met.clean_forecasts(read_table(spark, data_dir, "model_forecasts"))
    return reg.champion_lookup(tickers, fc)


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers = _valid(spark, data_dir).select("ticker").distinct()
    return _champions(spark, data_dir, tickers)


# Drift ------------------------------------------------------------------------

def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = ind.finish(ind.price_change(bars_src.read_clean_bars(spark, data_dir), lags=(1,)))
    long = dr.long_form(bars.select("ticker", "date", "close", "price_change_1d"),
                        ["close", "price_change_1d"])
    return long


def drift_current(spark: SparkSession, data_dir: str) -> DataFrame:
    out = tk.drift_blocks(_valid(spark, data_dir))
    return out


def tick_drift(reference: DataFrame, ticks: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Drift statistics of the tickers with at least ``min_ticks`` ticks.

    One feature at least has a value in every tick, so the ticks are counted in the
    statistics; a count of its own would parse the topic a second time.
    """
    stats = dr.drift_statistics(reference, ticks)
    return (stats.withColumn("_ticks", F.max("n_cur").over(Window.partitionBy("ticker")))
            .filter(F.col("_ticks") >= min_ticks).drop("_ticks"))


def _close_samples(spark, data_dir):
    def feat(df):
        return df.select("ticker", F.lit("close").alias("feature"), F.col("close").alias("value"))
    return feat(bars_src.read_clean_bars(spark, data_dir)), feat(_valid(spark, data_dir))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _close_samples(spark, data_dir)
    s = tick_drift(ref, cur)
    return s.select("ticker", "n_ref", "n_cur", "ks_stat", F.col("ks_drift").alias("drift"))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _close_samples(spark, data_dir)
    s = tick_drift(ref, cur)
    return s.select("ticker", "wasserstein",
                    F.col("w_score").alias("score"),
                    F.col("w_drift").alias("drift"))


def _candle_samples(spark, data_dir, feature: str):
    """A categorical feature of each bar and tick: the candle direction
    ``sign(close - open)`` (3 values) or the up flag ``close > open``."""
    def feat(df):
        if feature == "candle":
            v = F.signum(F.col("close") - F.col("open"))
        else:
            v = (F.col("close") > F.col("open")).cast("double")
        return df.select("ticker", F.lit(feature).alias("feature"), v.alias("value"))
    bars = bars_src.read_clean_bars(spark, data_dir)
    return feat(bars), feat(tk.tick_defaults(_valid(spark, data_dir)))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _candle_samples(spark, data_dir, "candle")
    s = tick_drift(ref, cur)
    return s.select("ticker", "feature", "n_ref", "n_cur", "n_values",
                    "chi2",
                    F.col("chi2_drift").alias("drift"))


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _candle_samples(spark, data_dir, "up")
    s = tick_drift(ref, cur)
    return s.select("ticker", "feature", "n_ref", "n_cur",
                    "z_stat",
                    F.col("z_drift").alias("drift"))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _candle_samples(spark, data_dir, "candle")
    s = tick_drift(ref, cur)
    return s.select("ticker", "feature", "n_ref", "n_cur",
                    F.col("js").alias("js_distance"),
                    F.col("js_drift").alias("drift"))


LIVE_DRIFT = ["close", "price_change_1d", "volatility_10d"]


def _live_feature_samples(spark, data_dir):
    bars = ind.finish(ind.volatility(ind.price_change(
        bars_src.read_clean_bars(spark, data_dir), lags=(1,)), windows=(10,)))
    ref = dr.long_form(bars, LIVE_DRIFT)
    return ref, dr.long_form(_valid(spark, data_dir), LIVE_DRIFT, key=("ticker", "msg_offset"))


def drift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _live_feature_samples(spark, data_dir)
    shares = dr.drift_share(tick_drift(ref, cur))
    return shares


def drift_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _live_feature_samples(spark, data_dir)
    d = dr.drift_decision(dr.drift_share(tick_drift(ref, cur)))
    return d.select("ticker", "n_columns", "n_drifted",
                    "drift_share",
                    "drift_detected", "emergency")


def drift_log(spark: SparkSession, data_dir: str, report_date: str = "2026-01-01",
              created_at: str = "2026-01-01 00:00:00",
              table_root: str | None = None) -> DataFrame:
    """Append one drift report row per checked ticker to the drift log."""
    ref, cur = _live_feature_samples(spark, data_dir)
    d = dr.drift_decision(dr.drift_share(tick_drift(ref, cur)))
    return store.add(dr.drift_log_rows(d, report_date, created_at),
                     table_dir(spark, "drift_reports", table_root))


CHECKED = ["close", "price_change_1d"]


def baseline_samples(bars: DataFrame) -> DataFrame:
    """One row per ticker with the values of its daily series to test against."""
    base = ind.finish(ind.price_change(bars, lags=(1,)))
    return base.groupBy("ticker").agg(*[
        F.collect_list(F.col(c).cast("double")).alias(f"base_{c}") for c in CHECKED])


def drift_check_sink(baseline: DataFrame, emergency_share: float = 0.3):
    """On every 100th tick of a ticker, test its buffered closes and their
    tick-to-tick returns against the ticker's row of ``baseline``."""
    def sink(batch: DataFrame, batch_id: int, out_dir: str):
        returns = F.transform("close", lambda c, i: F.when(i == 0, F.lit(0.0)).otherwise(
            F.coalesce(F.try_divide(c, F.when(F.col("close")[i - 1] != 0, F.col("close")[i - 1]))
                       - 1, F.lit(0.0))))
        checks = (batch.filter(F.col("drift_block").isNotNull())
                  .select("ticker", F.col("msg_offset").alias("check_offset"),
                          F.col("ingested_at").alias("checked_at"),
                          F.col("drift_block").alias("close"))
                  .withColumn("price_change_1d", returns))
        verdicts = F.array(*[dr.row_drifts(f"base_{c}", c) for c in CHECKED])
        shares = (checks.join(baseline, "ticker")
                  .select("ticker", "check_offset", "checked_at", verdicts.alias("verdicts"))
                  .select("ticker", "check_offset", "checked_at",
                          F.size(F.array_compact("verdicts")).cast("long").alias("n_columns"),
                          F.size(F.filter("verdicts", lambda v: v)).cast("long").alias("n_drifted"))
                  .filter("n_columns > 0")
                  .withColumn("drift_share", F.col("n_drifted") / F.col("n_columns")))
        store.append(dr.drift_decision(shares, emergency_share), f"{out_dir}/drift_checks", batch_id)
    return sink


def _drift_checks(spark, data_dir):
    stored = job_dir(spark, "drift_baseline")
    samples = baseline_samples(bars_src.read_clean_bars(spark, data_dir))
    samples.write.mode("overwrite").parquet(stored)
    baseline = spark.read.schema(samples.schema).parquet(stored)
    out = _stream(spark, data_dir, "tick_drift", [drift_check_sink(baseline)])
    path = f"{out}/drift_checks"
    if not fs.exists(path, spark):
        return spark.createDataFrame([], "ticker string, check_offset long, checked_at "
                                         "timestamp, n_columns long, n_drifted long, "
                                         "drift_share double, drift_detected boolean, "
                                         "emergency boolean")
    return spark.read.parquet(path)


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _drift_checks(spark, data_dir)
    return d


def stream_cooldown(spark: SparkSession, data_dir: str, cooldown_hours: float = 6.0
                    ) -> DataFrame:
    """Emergencies from the stream's drift checks, each passed only if
    ``cooldown_hours`` have gone by since the last passed one, across all
    tickers."""
    from tidemark.streaming.cooldown import apply_cooldown
    d = _drift_checks(spark, data_dir)
    return apply_cooldown(d.filter("emergency"), cooldown_hours)


def cache_first_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest_table(spark, data_dir)
    out = srv.cache_first_lookup(read_table(spark, data_dir, "lookup_requests"), latest,
                                 _prediction_table(spark, data_dir),
                                 read_table(spark, data_dir, "universe"))
    return out


def tick_publish(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 lookback_days: int = 90, min_bars: int = 46) -> DataFrame:
    """Publish each ticker's latest complete daily bar as a JSON message
    keyed by ticker (written to a message folder; Kafka takes the same
    ``key``/``value`` columns)."""
    bars = bars_src.read_clean_bars(spark, data_dir)
    as_of_d = F.to_date(F.lit(as_of))
    recent = bars.filter((F.col("date") >= F.date_sub(as_of_d, lookback_days))
                         & (F.col("date") < as_of_d))
    row = F.struct("date", "open", "high", "low", "close", "volume")
    last = (recent.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("_n"), F.max_by(row, "date").alias("b"))
            .filter(F.col("_n") >= min_bars))
    fetches = read_table(spark, data_dir, "news_fetches")
    titles = news_src.fetch_titles(news_src.latest_fetch(
        fetches, before=F.to_timestamp(F.lit(as_of)))).select("ticker", "headlines")
    j = last.join(titles, "ticker", "left")
    payload = F.struct(
        F.col("ticker"), F.date_format("b.date", "yyyy-MM-dd").alias("date"),
        *[F.round(F.col(f"b.{c}"), 4).alias(c) for c in ["open", "high", "low", "close"]],
        F.col("b.volume").alias("volume"),
        F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"))
    msgs = j.select(F.col("ticker").alias("key"), F.to_json(payload).alias("value"))
    path = f"{job_dir(spark, 'published')}/messages"
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tick_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject side of the tick source: every message that fails
    validation, with its offset and reason, landed by a checkpointed
    stream over the topic."""
    out = job_dir(spark, "tick_source")
    start_reject_stream(spark, table_path(data_dir, "tick_messages"), out)
    path = f"{out}/rejects"
    if not fs.exists(path, spark):
        return spark.createDataFrame([], "msg_offset long, reason string")
    return spark.read.parquet(path).select("msg_offset", "reason")


def tick_payload(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 lookback_days: int = 90) -> DataFrame:
    """The record a producer sends per ticker: the latest complete
    live-indicator row (prices and indicators from the last
    ``lookback_days`` days of bars), the titles of the newest fetch before
    ``as_of`` (``[]`` without one) and the ingestion time.  Tickers without
    a complete row send nothing."""
    latest = ind.latest_tick(bars_src.read_clean_bars(spark, data_dir), as_of, lookback_days)
    fetches = read_table(spark, data_dir, "news_fetches")
    titles = news_src.fetch_titles(news_src.latest_fetch(
        fetches, before=F.to_timestamp(F.lit(as_of)))).select("ticker", "headlines")
    return (latest.join(titles, "ticker", "left")
            .withColumn("headlines", F.coalesce("headlines", F.array().cast("array<string>")))
            .withColumn("ingested_at", F.to_timestamp(F.lit(as_of))))
