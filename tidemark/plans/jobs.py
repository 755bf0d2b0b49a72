"""Batch jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, reads the landed tables it needs with
their declared schemas and returns its result as a DataFrame; jobs that
maintain a table also write it, under ``table_root`` if that is given, where
later runs find it, or else under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as feat
from tidemark.operators import indicators as ind
from tidemark.operators import metrics as met
from tidemark.operators import registry as reg
from tidemark.operators import sentiment as sen
from tidemark.operators import serving as srv
from tidemark.operators.merge import replace_rows, upsert
from tidemark.operators.ranking import global_rank
from tidemark.schemas import BARS, MODEL_METRICS
from tidemark.session import ensure_utc, job_dir, table_dir
from tidemark.sources import bars as bars_src
from tidemark.sources import news as news_src
from tidemark.sources import dated, store
from tidemark.sources.tables import read_table

AS_OF = "2026-01-01"


def _bars(spark, data_dir):
    ensure_utc(spark)
    return bars_src.read_clean_bars(spark, data_dir)


def _forecasts(spark, data_dir):
    return met.clean_forecasts(read_table(spark, data_dir, "model_forecasts"))


# Landing and coverage -------------------------------------------------------

def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and de-duplicate landed bars, quarantine bad rows and write
    the clean bar table partitioned by ticker; returns the stored table."""
    raw = read_table(spark, data_dir, "price_bars")
    out = job_dir(spark, "bars")
    bars_src.bar_rejects(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    bars_src.write_bars(bars_src.clean_bars(raw), f"{out}/bars")
    stored = spark.read.schema(BARS).parquet(f"{out}/bars")
    return stored.select(*bars_src.BAR_COLUMNS)


def news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct headline lists per (ticker, date), written as a table."""
    daily = news_src.daily_headlines(read_table(spark, data_dir, "news_fetches"))
    path = f"{job_dir(spark, 'headlines')}/daily"
    daily.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("ticker", "date", "headlines", "headline_count")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.series_coverage(_bars(spark, data_dir))


def min_history(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return feat.min_history(_bars(spark, data_dir), n).select("ticker", "date", "close")


def universe_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar ticker: known to the universe, bar count, bars outside the
    listing period."""
    bars = _bars(spark, data_dir)
    uni = read_table(spark, data_dir, "universe").select(
        "ticker", "listed_on", "delisted_on", F.lit(True).alias("_known"))
    j = bars.select("ticker", "date").join(uni, "ticker", "left")
    outside = (F.col("_known") & ((F.col("date") < F.col("listed_on"))
                                  | (F.col("delisted_on").isNotNull()
                                     & (F.col("date") >= F.col("delisted_on")))))
    return j.groupBy("ticker").agg(
        F.coalesce(F.max("_known"), F.lit(False)).alias("known"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("n_outside"))


def feature_store_read(spark: SparkSession, data_dir: str, ticker: str = "^QXM"
                       ) -> DataFrame:
    """Write clean bars per ticker, then read back only ``ticker``."""
    path = f"{job_dir(spark, 'store')}/bars"
    bars_src.write_bars(_bars(spark, data_dir), path)
    got = bars_src.read_ticker(spark, path, ticker, BARS)
    return got.select("ticker", "date", "close")


# Indicators -----------------------------------------------------------------

def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.ema(_bars(spark, data_dir)))
    return out.select("ticker", "date", "ema_9", "ema_21", "ema_50")


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.rsi_wilder(_bars(spark, data_dir)))
    return out.select("ticker", "date", "rsi")


def rsi_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.rsi_adjusted(_bars(spark, data_dir)))
    return out.select("ticker", "date", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.macd(_bars(spark, data_dir)))
    cols = ["macd", "macd_signal", "macd_hist"]
    return out.select("ticker", "date", *cols)


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.bollinger(_bars(spark, data_dir)))
    cols = ["bb_upper", "bb_mid", "bb_lower", "bb_width"]
    return out.select("ticker", "date", *cols)


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.obv(_bars(spark, data_dir)))
    return out.select("ticker", "date", "obv")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.atr(_bars(spark, data_dir)))
    return out.select("ticker", "date", "atr")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.price_change(_bars(spark, data_dir)))
    cols = ["price_change_1d", "price_change_5d", "price_change_10d"]
    return out.select("ticker", "date", *cols)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.volatility(_bars(spark, data_dir)))
    cols = ["volatility_10d", "volatility_20d"]
    return out.select("ticker", "date", *cols)


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.volume_ratio(_bars(spark, data_dir)))
    cols = ["volume_ma_10", "volume_ratio"]
    return out.select("ticker", "date", *cols)


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.finish(ind.direction_label(_bars(spark, data_dir)))
    return out.select("ticker", "date", "direction")


def latest_tick(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                lookback_days: int = 90) -> DataFrame:
    return ind.latest_tick(_bars(spark, data_dir), as_of, lookback_days)


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.indicator_panel(_bars(spark, data_dir))
    return out


def indicator_panel_sma_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.indicator_panel_sma_seeded(_bars(spark, data_dir))
    return out


# Sentiment and features -----------------------------------------------------

def _news(spark, data_dir):
    return (read_table(spark, data_dir, "news_fetches"),
            read_table(spark, data_dir, "sentiment_lexicon"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches, lex = _news(spark, data_dir)
    out = sen.lexicon_scores(sen.headlines(fetches).select("headline"), lex)
    return out


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches, lex = _news(spark, data_dir)
    return sen.daily_sentiment(fetches, lex)


def merge_features(spark: SparkSession, data_dir: str, backfill: bool = False) -> DataFrame:
    fetches, lex = _news(spark, data_dir)
    bars = _bars(spark, data_dir)
    merged = feat.merge_features(bars, sen.daily_sentiment(fetches, lex), backfill=backfill)
    return merged.select("ticker", "date", "close", "lexicon_score")


def headline_calendar(spark: SparkSession, data_dir: str, start: str = "2025-07-01",
                      end: str = "2025-12-31") -> DataFrame:
    return sen.headline_calendar(read_table(spark, data_dir, "news_fetches"), start, end)


def sentiment_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches, lex = _news(spark, data_dir)
    return sen.sentiment_broadcast(_bars(spark, data_dir), fetches, lex)


def sentiment_fallback(spark: SparkSession, data_dir: str, start: str = "2025-12-01",
                       end: str = "2025-12-31") -> DataFrame:
    return sen.sentiment_fallback(read_table(spark, data_dir, "universe"),
                                  read_table(spark, data_dir, "news_fetches"), start, end)


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.minmax_fit(_bars(spark, data_dir))


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.minmax_transform(_bars(spark, data_dir))
    cols = [f"{c}_s" for c in feat.SCALED_BAR_COLUMNS]
    return out.select("ticker", "date", *cols)


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale forecast closes by each ticker's bar range and map them back."""
    bars = _bars(spark, data_dir)
    fit = feat.minmax_fit(bars, ["close"])
    lo, hi = F.col("close_min"), F.col("close_max")
    rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    fc = (_forecasts(spark, data_dir).filter(F.col("task") == "regression")
          .select("model", "ticker", "target_date", "predicted").distinct())
    scaled = (fc.join(fit, "ticker").withColumn("y", (F.col("predicted") - lo) / rng)
              .select("model", "ticker", "target_date", "y"))
    back = feat.minmax_inverse(scaled, fit, "close", "y", "price")
    return back.select("model", "ticker", "target_date", "price")


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = feat.minmax_transform(_bars(spark, data_dir))
    return feat.sequences(scaled, ["open_s", "high_s", "low_s", "volume_s"], "close_s")


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.chrono_split(_bars(spark, data_dir)).select("ticker", "date", "split")


# Metrics, selection and reports ---------------------------------------------

def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.regression_metrics(_forecasts(spark, data_dir))


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.directional_accuracy(_forecasts(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.classification_metrics(_forecasts(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = met.class_report(_forecasts(spark, data_dir))
    return out


def model_metrics_refresh(spark: SparkSession, data_dir: str,
                          table_root: str | None = None) -> DataFrame:
    """Compute regression metrics and upsert them into the metrics table."""
    fc = _forecasts(spark, data_dir)
    m = met.regression_metrics(fc).join(met.directional_accuracy(fc), ["model", "ticker"], "left")
    trained = (fc.filter(F.col("task") == "regression").groupBy("model", "ticker")
               .agg(F.max("produced_at").alias("trained_at")))
    rows = m.join(trained, ["model", "ticker"]).select(
        F.col("model").alias("model_name"), "ticker",
        F.col("mae").cast("decimal(12,4)").alias("mae"),
        F.expr("try_cast(mape AS decimal(10,8))").alias("mape"),
        F.col("rmse").cast("decimal(12,4)").alias("rmse"),
        F.col("dir_accuracy").cast("decimal(6,4)").alias("dir_accuracy"),
        "trained_at")
    root = table_dir(spark, "model_metrics", table_root)
    current = store.read_latest(spark, root, MODEL_METRICS)
    merged = replace_rows(current, rows, ["model_name", "ticker"])
    return store.replace(merged, root)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    res = met.results(_forecasts(spark, data_dir))
    ranked = global_rank(res, [F.col("mae").asc_nulls_last(), F.col("model").asc(),
                               F.col("ticker").asc()])
    return ranked.select("rank", "type", "model", "ticker", "mae", "rmse", "mape_pct",
                         "accuracy")


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = met.direction_accuracy(_forecasts(spark, data_dir))
    ranked = global_rank(acc, [F.col("accuracy").desc(), F.col("model").asc(),
                               F.col("ticker").asc()])
    return ranked.select("rank", "model", "ticker", "accuracy")


def metrics_filtered(spark: SparkSession, data_dir: str, filter_by: str = "ALL",
                     value: str | None = None) -> DataFrame:
    m = met.regression_metrics(_forecasts(spark, data_dir))
    if filter_by in ("ticker", "model"):
        m = m.filter(F.col(filter_by) == F.lit(value))
    ranked = global_rank(m, [F.col("mape").asc(), F.col("model").asc(), F.col("ticker").asc()])
    return ranked.select("rank", "model", "ticker", "mae", "mape", "rmse")


def best_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    m = met.regression_metrics(_forecasts(spark, data_dir))
    return (m.orderBy(F.col("mae").asc_nulls_last(), "model", "ticker").limit(1)
            .select("model", "ticker", "mae"))


def store_champions(champs: DataFrame, table_root: str | None) -> DataFrame:
    """Upsert champions into the production models table."""
    root = table_dir(champs.sparkSession, "production_models", table_root)
    current = store.read_latest(champs.sparkSession, root, champs.schema)
    return store.replace(replace_rows(current, champs, ["ticker"]), root)


def register_champions(forecasts: DataFrame, champs: DataFrame, table_root: str | None
                       ) -> DataFrame:
    """Add each champion's best run to the registry as the next version."""
    runs = reg.best_run(forecasts, champs).join(champs.select("ticker", "promoted_at"), "ticker")
    root = table_dir(champs.sparkSession, "model_registry", table_root)
    history = store.read_latest(champs.sparkSession, root,
                                "name string, ticker string, version int, model string, "
                                "run_id string, promoted_at timestamp, stage string, "
                                "valid_to timestamp")
    return store.replace(reg.registry_promote(history, runs), root)


def champion_select(spark: SparkSession, data_dir: str,
                    run_time: str = "2026-01-01 00:00:00",
                    table_root: str | None = None) -> DataFrame:
    """Choose champions and upsert them into the production models table."""
    m = met.regression_metrics(_forecasts(spark, data_dir))
    champs = reg.champion_select(m, run_time)
    return store_champions(champs, table_root)


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecasts(spark, data_dir)
    champs = reg.champion_select(met.regression_metrics(fc), "2026-01-01 00:00:00")
    return reg.best_run(fc, champs)


def run_log(spark: SparkSession, data_dir: str,
            table_root: str | None = None) -> DataFrame:
    """Append one tracked run per run id to the runs table."""
    runs = reg.run_log(_forecasts(spark, data_dir))
    return store.add(runs, table_dir(spark, "runs", table_root)).select(
        "run_id", "run_name", "model", "ticker", "metrics")


def forecast_align(spark: SparkSession, data_dir: str) -> DataFrame:
    out = met.forecast_align(_forecasts(spark, data_dir), _bars(spark, data_dir))
    return out


def results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all results as CSV with a header, split by type and ticker."""
    res = met.results(_forecasts(spark, data_dir))
    path = f"{job_dir(spark, 'results')}/csv"
    (res.repartition("type", "ticker").write.mode("overwrite").option("header", True)
     .partitionBy("type", "ticker").csv(path))
    return res


def mae_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression MAE with one row per ticker and one column per model."""
    m = met.regression_metrics(_forecasts(spark, data_dir))
    return met.mae_matrix(m)


def registry_promote(spark: SparkSession, data_dir: str,
                     run_time: str = "2026-01-01 00:00:00",
                     table_root: str | None = None) -> DataFrame:
    """Register each ticker's champion run as a new production version."""
    fc = _forecasts(spark, data_dir)
    champs = reg.champion_select(met.regression_metrics(fc), run_time)
    return register_champions(fc, champs, table_root)


def regression_report(spark: SparkSession, data_dir: str,
                      split_date: str = "2025-07-01") -> DataFrame:
    fc = read_table(spark, data_dir, "model_forecasts").dropDuplicates().filter(
        F.col("predicted").isNotNull())
    out = met.regression_report(fc, split_date)
    return out


def retrain_log(spark: SparkSession, data_dir: str,
                run_time: str = "2026-01-01 00:00:00",
                table_root: str | None = None) -> DataFrame:
    """Append a retraining record: best MAE before and after the run.

    The old value is the best MAE among forecasts produced before the
    newest production time, the new one over the newest run; promotion
    happens when the new best beats the old one.
    """
    fc = _forecasts(spark, data_dir)
    newest = fc.select(F.max("produced_at")).scalar()
    m_new = met.regression_metrics(fc.filter(F.col("produced_at") == newest))
    old = (met.regression_metrics(fc.filter(F.col("produced_at") < newest))
           .select(F.min("mae")).scalar())
    row = m_new.agg(F.min("mae").alias("new_mae")).withColumn("old_mae", old)
    log = row.select(
        F.sha2(F.concat_ws("|", F.lit("retrain"), F.lit(run_time)), 256).substr(1, 32)
        .alias("run_id"),
        F.lit("schedule").alias("triggered_by"),
        F.col("old_mae").cast("decimal(12,4)").alias("old_mae"),
        F.col("new_mae").cast("decimal(12,4)").alias("new_mae"),
        (F.col("old_mae").isNull() | (F.col("new_mae") < F.col("old_mae"))).alias("promoted"),
        F.to_timestamp(F.lit(run_time)).alias("trained_at"))
    return store.add(log, table_dir(spark, "retraining_log", table_root))


# Served predictions ---------------------------------------------------------

def _store_table(spark, data_dir):
    return read_table(spark, data_dir, "prediction_store").dropDuplicates()


def prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return srv.prediction_lookup(read_table(spark, data_dir, "lookup_requests"),
                                 read_table(spark, data_dir, "universe"),
                                 _store_table(spark, data_dir))


def prediction_history(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return srv.prediction_history(_store_table(spark, data_dir), n)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = srv.latest_predictions(_store_table(spark, data_dir))
    return out.withColumn("created_at", F.col("created_at").cast("timestamp"))


def pending_actuals(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    limit: int = 50) -> DataFrame:
    return srv.pending_actuals(_store_table(spark, data_dir), as_of, limit)


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return srv.signal_summary(_store_table(spark, data_dir))


def retrain_gate(spark: SparkSession, data_dir: str, min_rows: int = 30,
                 emergency: bool = False) -> DataFrame:
    return srv.retrain_gate(read_table(spark, data_dir, "model_forecasts"),
                            _store_table(spark, data_dir), min_rows, emergency)


def backfill_actuals(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                     table_root: str | None = None) -> DataFrame:
    """Settle pending stored predictions from the bar of exactly that date.

    The predictions table lives under ``table_root`` and starts from the landed
    rows.  Only the dates that get a close are read again and rewritten, so a
    second run over the same bars writes nothing."""
    landed = _store_table(spark, data_dir)
    root = table_dir(spark, "predictions", table_root)
    dated.write(landed, root, 0)
    pending = dated.read(spark, root, landed.schema).filter(
        F.col("actual_close").isNull() & (F.col("date") < F.to_date(F.lit(as_of))))
    closes = (_bars(spark, data_dir).join(pending, ["ticker", "date"], "left_semi")
              .select("ticker", "date",
                      F.round("close", 4).cast("decimal(12,4)").alias("actual_close")))
    days = dated.touched(closes)
    if days:
        merged = upsert(dated.read(spark, root, landed.schema, days), closes, ["ticker", "date"],
                        ["actual_close"])
        dated.write(merged, root, dated.merge_version(root, spark))
    return dated.read(spark, root, landed.schema).select(
        "ticker", "date", "predicted_close", "actual_close", "model_used")


def champion_lookup_table(spark: SparkSession, data_dir: str, tickers: DataFrame) -> DataFrame:
    return reg.champion_lookup(tickers, _forecasts(spark, data_dir))


# Building blocks as jobs -----------------------------------------------------

def bars_scan(spark: SparkSession, data_dir: str, tickers: list[str] | None = None,
              start: str | None = None, end: str | None = None) -> DataFrame:
    """Landed daily OHLCV rows for some tickers and a date range, end
    excluded; all tickers and all dates by default.  The ticker list and the
    time bounds are plain column predicates, so they reach the Parquet scan
    as pushed filters; a range without data gives an empty frame."""
    raw = read_table(spark, data_dir, "price_bars")
    if tickers:
        raw = raw.filter(F.col("ticker").isin(list(tickers)))
    if start:
        raw = raw.filter(F.col("bar_time") >= F.to_timestamp(F.lit(start)))
    if end:
        raw = raw.filter(F.col("bar_time") < F.to_timestamp(F.lit(end)))
    return raw.select("ticker", F.to_date("bar_time").alias("date"), "open", "high", "low",
                      "close", "volume", "fetched_at")


def bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar series: complete rows, one per (ticker, date), the
    latest revision kept."""
    return _bars(spark, data_dir).select(*bars_src.BAR_COLUMNS)


def news_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news fetch, its trimmed non-blank titles in item order (an empty
    list for an empty or NULL news list)."""
    fetches = read_table(spark, data_dir, "news_fetches")
    return news_src.fetch_titles(fetches).select("fetch_id", "ticker", "fetched_at",
                                                 "headlines")


def warmup_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: bars, panel rows kept after dropping undefined
    indicators, rows trimmed and the first kept date."""
    full = ind.indicator_panel(_bars(spark, data_dir), trim=False)
    defined = F.lit(True)
    for c in ind.PANEL_COLUMNS:
        defined = defined & F.col(c).isNotNull()
    return (full.withColumn("_ok", defined).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.count_if("_ok").alias("n_kept"),
                 F.min(F.when(F.col("_ok"), F.col("date"))).alias("first_kept"))
            .withColumn("n_trimmed", F.col("n_bars") - F.col("n_kept")))


def last_training_date(spark: SparkSession, data_dir: str,
                       default_date: str = "2020-01-01") -> DataFrame:
    """UTC date of the newest forecast's production time, else a default."""
    fc = read_table(spark, data_dir, "model_forecasts")
    return fc.agg(F.coalesce(F.to_date(F.max("produced_at")),
                             F.to_date(F.lit(default_date))).alias("last_training_date"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment on every bar filled forward per ticker, then
    backward before the first score, then 0."""
    return merge_features(spark, data_dir, backfill=True)


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression and classification results stacked; absent columns NULL."""
    return met.results(_forecasts(spark, data_dir))


def union_keep_first(spark: SparkSession, data_dir: str, start: str = "2025-07-01",
                     end: str = "2025-12-31") -> DataFrame:
    """Past daily sentiment stacked over the forward calendar of each
    ticker's latest headlines; per (ticker, date) the first source wins.

    Past rows come from dated headlines; the calendar repeats the latest
    fetch's score on every weekday of ``start..end``.  Both are keyed on
    (ticker, date), so keeping the first is a ``min_by`` on the source
    rank, not a sort."""
    fetches, lex = _news(spark, data_dir)
    past = sen.daily_sentiment(fetches, lex).select(
        "ticker", "date", "lexicon_score", F.lit(0).alias("_src"))
    scores = sen.ticker_sentiment(fetches, lex).select("ticker", "lexicon_score")
    cal = (scores.select("ticker", "lexicon_score",
                         F.explode(sen.weekdays(start, end)).alias("date"))
           .select("ticker", "date", "lexicon_score", F.lit(1).alias("_src")))
    both = past.unionByName(cal)
    return (both.groupBy("ticker", "date")
            .agg(F.min_by(F.struct("lexicon_score", "_src"), "_src").alias("k"))
            .select("ticker", "date", "k.lexicon_score",
                    F.when(F.col("k._src") == 0, "past").otherwise("calendar").alias("source")))


def dominant_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct headline: its polarity shares, the dominant class
    (ties go to pos, then neg, then neu) and the signed share."""
    fetches, lex = _news(spark, data_dir)
    out = sen.lexicon_scores(sen.headlines(fetches).select("headline"), lex)
    cls = (F.when(F.col("pos").isNull(), "none")
           .when((F.col("pos") >= F.col("neg")) & (F.col("pos") >= F.col("neu")), "pos")
           .when(F.col("neg") >= F.col("neu"), "neg").otherwise("neu"))
    return out.withColumn("polarity", cls).select(
        "headline", "pos", "neg", "neu", "polarity", "score")


def _upsert_in_two_runs(spark, name, first: DataFrame, second: DataFrame, keys):
    """Commit ``first`` as the table, then merge ``second`` into it."""
    root = job_dir(spark, name)
    store.commit(first, root, 1)
    current = store.read_latest(spark, root, first.schema)
    store.commit(replace_rows(current, second.select(*first.columns), keys), root, 2)
    return store.read_latest(spark, root, first.schema)


def _metrics_rows(fc: DataFrame) -> DataFrame:
    m = met.regression_metrics(fc).join(met.directional_accuracy(fc), ["model", "ticker"],
                                        "left")
    trained = (fc.filter(F.col("task") == "regression").groupBy("model", "ticker")
               .agg(F.max("produced_at").alias("trained_at")))
    return m.join(trained, ["model", "ticker"]).select(
        F.col("model").alias("model_name"), "ticker",
        F.col("mae").cast("decimal(12,4)").alias("mae"),
        F.expr("try_cast(mape AS decimal(10,8))").alias("mape"),
        F.col("rmse").cast("decimal(12,4)").alias("rmse"),
        F.col("dir_accuracy").cast("decimal(6,4)").alias("dir_accuracy"), "trained_at")


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table after two training runs: metrics of the forecasts
    produced before the newest production time are stored first, then the
    metrics of all forecasts replace rows of the same (model, ticker)."""
    fc = _forecasts(spark, data_dir)
    newest = fc.select(F.max("produced_at")).scalar()
    return _upsert_in_two_runs(spark, "metrics_upsert",
                               _metrics_rows(fc.filter(F.col("produced_at") < newest)),
                               _metrics_rows(fc), ["model_name", "ticker"])


def champion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production table after two promotions: champions of the older
    forecasts first, then champions of all forecasts replace a ticker's
    row; a ticker without a new champion keeps its old one."""
    fc = _forecasts(spark, data_dir)
    newest = fc.select(F.max("produced_at")).scalar()
    old = reg.champion_select(met.regression_metrics(fc.filter(F.col("produced_at") < newest)),
                              "2025-12-31 00:00:00")
    new = reg.champion_select(met.regression_metrics(fc), "2026-01-01 00:00:00")
    return _upsert_in_two_runs(spark, "champion_upsert", old, new, ["ticker"])
