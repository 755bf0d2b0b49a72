"""Model jobs: feature store build, fitting, sweeps and the retrain cycle."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import blank_to_null
from tidemark.operators import features as feat
from tidemark.operators import indicators as ind
from tidemark.operators import metrics as met
from tidemark.operators import models as mdl
from tidemark.operators import registry as reg
from tidemark.operators import sentiment as sen
from tidemark.operators import serving as srv
from tidemark.plans.jobs import register_champions, store_champions
from tidemark.session import ensure_utc, job_dir, table_dir
from tidemark.sources import bars as bars_src
from tidemark.sources import news as news_src
from tidemark.sources import store
from tidemark.sources.tables import read_table



def _bars(spark, data_dir):
    ensure_utc(spark)
    return bars_src.read_clean_bars(spark, data_dir)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later fits read
    a short plan, and a lost executor re-reads files instead of
    recomputing the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars -> training indicators -> daily lexicon sentiment ->
    merge with a per-ticker forward fill: one lazy plan."""
    bars = _bars(spark, data_dir)
    panel = ind.indicator_panel(bars)
    daily = sen.daily_sentiment(read_table(spark, data_dir, "news_fetches"),
                                read_table(spark, data_dir, "sentiment_lexicon"))
    return feat.merge_features(panel, daily)


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and write it partitioned by ticker."""
    path = f"{job_dir(spark, 'features')}/features"
    features = build_features(spark, data_dir)
    bars_src.write_bars(features, path)
    stored = spark.read.schema(features.schema).parquet(path)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume",
            *ind.PANEL_COLUMNS, "lexicon_score"]
    return stored.select(*cols)


def classifier_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-class headline classifier on labelled titles, report
    held-out accuracy, save the model and score every distinct title."""
    data = mdl.labelled_titles(read_table(spark, data_dir, "headline_labels"))
    train, held = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    model = mdl.fit_headline_classifier(train)
    out = job_dir(spark, "headline_classifier")
    model.write().overwrite().save(f"{out}/model")
    acc = (model.transform(held)
           .agg(F.avg((F.col("prediction") == F.col("label_idx")).cast("double"))
                .alias("holdout_accuracy"), F.count(F.lit(1)).alias("holdout_rows")))
    acc.write.mode("overwrite").parquet(f"{out}/quality")
    titles = news_src.news_items(read_table(spark, data_dir, "news_fetches")).select(
        F.col("title").alias("headline"))
    return mdl.score_headlines(model, titles)


def sequence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker window ridge: fit on train windows, choose the penalty on
    validation, forecast test windows; parameters are stored per ticker."""
    samples = mdl.window_samples(_bars(spark, data_dir))
    fitted = mdl.window_ridge(samples)
    path = job_dir(spark, "sequence_models")
    fitted.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    (stored.groupBy("ticker").agg(F.first("penalty").alias("penalty"),
                                  F.first("coef").alias("coef"))
     .withColumn("model", F.lit("WindowRidge"))
     .write.mode("overwrite").parquet(f"{path}-params"))
    return stored.select("ticker", "date", "actual", "predicted")


def _frame(spark, data_dir):
    """The tree-model frame, written once: the fit and the scoring of the
    test rows both read it instead of recomputing its windows."""
    return _materialise(mdl.tabular_frame(_bars(spark, data_dir)),
                        f"{job_dir(spark, 'tabular')}/frame")


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.boosted_regression(_frame(spark, data_dir))


def boosted_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.boosted_direction(_frame(spark, data_dir))


def forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.forest_direction(_frame(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = mdl.fit_forest(_frame(spark, data_dir))
    return mdl.feature_importance(model, spark)


def ar_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.ar_walk_forward(_bars(spark, data_dir))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.stationarity_test(_bars(spark, data_dir))


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _bars(spark, data_dir)
    daily = sen.daily_sentiment(read_table(spark, data_dir, "news_fetches"),
                                read_table(spark, data_dir, "sentiment_lexicon"))
    merged = feat.merge_features(bars, daily)
    return mdl.additive_forecast(merged)


SWEEP_STATUS = "model string, task string, ticker string, status string, error string"


def sweep_forecasts(spark: SparkSession, data_dir: str, run_time: str,
                    parallel: int = 3, features: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Every model on every ticker with enough rows, as one forecast table
    in the shape of the landed ``model_forecasts``, plus a status row per
    model and one per ticker that a model could not fit.  A failure is
    skipped and reported; all other tickers and models keep their results.

    ``features`` is a stored feature table to train on; without it bars and
    daily sentiment are read from the landed tables.  The clean bars, the tree-model frame and the merged sentiment are
    written once and shared by all fits.  The fits are independent Spark
    jobs submitted from ``parallel`` threads, so a fit whose work is mostly
    driver-side (tree growth) overlaps with the grouped per-ticker solves.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = job_dir(spark, "sweep")
    if features is None:
        bars = _materialise(_bars(spark, data_dir), f"{root}/_bars")
        daily = sen.daily_sentiment(read_table(spark, data_dir, "news_fetches"),
                                    read_table(spark, data_dir, "sentiment_lexicon"))
        merged = _materialise(feat.merge_features(bars, daily), f"{root}/_merged")
    else:
        bars, merged = features.select(*bars_src.BAR_COLUMNS), features
    frame = _materialise(mdl.tabular_frame(bars), f"{root}/_frame")

    def tag(df, model, task):
        error = F.col("error") if "error" in df.columns else F.lit(None).cast("string")
        return df.select(F.lit(model).alias("model"), F.lit(task).alias("task"), "ticker",
                         F.col("date").alias("target_date"),
                         F.col("actual").cast("double").alias("actual"),
                         F.col("predicted").cast("double").alias("predicted"),
                         F.substring(F.sha2(F.concat_ws("_", F.lit(model), "ticker",
                                                        F.lit(run_time)), 256), 1, 32)
                         .alias("run_id"),
                         F.to_timestamp(F.lit(run_time)).alias("produced_at"), error.alias("error"))
    builders = [
        ("WindowRidge", "regression",
         lambda: mdl.window_ridge(mdl.window_samples(bars), failures=True)),
        ("GBTRegressor", "regression", lambda: mdl.boosted_regression(frame)),
        ("AR5", "regression", lambda: mdl.ar_walk_forward(bars)),
        ("Additive", "regression", lambda: mdl.additive_forecast(merged, failures=True)),
        ("GBTClassifier", "direction",
         lambda: mdl.boosted_direction(frame).select("ticker", "date", "actual", "predicted")),
        ("RandomForest", "direction", lambda: mdl.forest_direction(frame)),
    ]

    def run(spec):
        name, task, build = spec
        try:
            tag(build(), name, task).write.mode("overwrite").parquet(f"{root}/model={name}")
            return (name, task, None, "ok", None)
        except Exception as exc:
            return (name, task, None, "failed", f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        status = list(pool.map(run, builders))
    status_df = spark.createDataFrame(status, SWEEP_STATUS)
    done = [row[0] for row in status if row[3] == "ok"]
    if not done:
        empty = spark.createDataFrame([], read_table(spark, data_dir, "model_forecasts").schema)
        return empty, status_df
    rows = spark.read.parquet(*[f"{root}/model={n}" for n in done])
    fc = rows.filter("error IS NULL").select(
        "model", "task", "ticker", "target_date", "actual", "predicted", "run_id",
        "produced_at")
    unfitted = rows.filter("error IS NOT NULL").select(
        "model", "task", "ticker", F.lit("failed").alias("status"), "error")
    return fc, status_df.unionByName(unfitted)


def model_sweep(spark: SparkSession, data_dir: str,
                run_time: str = "2026-01-01 00:00:00") -> DataFrame:
    """All metrics of all fitted models, regression and classification;
    a model that failed, or a ticker that it could not fit, gives one row with
    its status and error."""
    raw, status = sweep_forecasts(spark, data_dir, run_time)
    fc = met.clean_forecasts(raw)
    reg_m = met.regression_metrics(fc).select(
        F.lit("regression").alias("type"), "model", "ticker", "n", "mae", "rmse", "mape_pct")
    cls_m = met.classification_metrics(fc).select(
        F.lit("classification").alias("type"), "model", "ticker", "accuracy", "f1")
    ok = reg_m.unionByName(cls_m, allowMissingColumns=True).withColumn("status", F.lit("ok"))
    failed = (status.filter(F.col("status") != "ok")
              .select(F.when(F.col("task") == "regression", "regression")
                      .otherwise("classification").alias("type"), "model", "ticker", "status",
                      "error"))
    return (ok.unionByName(failed, allowMissingColumns=True)
            .select("type", "model", "ticker", "n", "mae", "rmse", "mape_pct", "accuracy", "f1",
                    "status", "error"))


def retrain_cycle(spark: SparkSession, data_dir: str, run_time: str = "2026-01-01 00:00:00",
                  emergency: bool = False, min_rows: int = 30,
                  table_root: str | None = None) -> DataFrame:
    """Gate on newly settled predictions; when due, rebuild features, sweep
    all models over them and log the run.  Only a run that beats the best error so far
    changes the production table and the registry.  Returns the log row."""
    landed = read_table(spark, data_dir, "model_forecasts")
    table = read_table(spark, data_dir, "prediction_store").dropDuplicates()
    gate = srv.retrain_gate(landed, table, min_rows, emergency)
    root = job_dir(spark, "retrain")
    gate.write.mode("overwrite").parquet(f"{root}/gate")
    due = spark.read.parquet(f"{root}/gate").first()["retrain"]
    old = met.regression_metrics(met.clean_forecasts(landed))
    old_best = old.select(F.min("mae")).scalar()
    if due:
        features = feature_store_build(spark, data_dir)
        fc = met.clean_forecasts(sweep_forecasts(spark, data_dir, run_time, features=features)[0])
        new = met.regression_metrics(fc)
    else:
        new = old.limit(0)
    log = (new.agg(F.min("mae").alias("new_mae")).withColumn("old_mae", old_best)
           .select(F.substring(F.sha2(F.lit(f"retrain|{run_time}"), 256), 1, 32).alias("run_id"),
                   F.lit("emergency" if emergency else "schedule").alias("triggered_by"),
                   F.col("old_mae").cast("decimal(12,4)").alias("old_mae"),
                   F.col("new_mae").cast("decimal(12,4)").alias("new_mae"),
                   (F.col("new_mae").isNotNull() & (F.col("old_mae").isNull()
                                                    | (F.col("new_mae") < F.col("old_mae"))))
                   .alias("promoted"),
                   F.to_timestamp(F.lit(run_time)).alias("trained_at")))
    logged = store.add(log, table_dir(spark, "retraining_log", table_root))
    if logged.first()["promoted"]:
        champs = reg.champion_select(new, run_time,
                                     eligible=["WindowRidge", "AR5", "Additive", "GBTRegressor"])
        store_champions(champs, table_root)
        register_champions(fc, champs, table_root)
    return logged


# Building blocks as jobs -----------------------------------------------------

def feature_pipeline(spark: SparkSession, data_dir: str, with_sentiment: bool = False
                     ) -> DataFrame:
    """Bars -> indicators -> optional daily sentiment -> merge -> store.

    Without sentiment the stored table carries only prices and indicators;
    with it, this is the feature store build.
    """
    if with_sentiment:
        return feature_store_build(spark, data_dir)
    path = f"{job_dir(spark, 'technical_features')}/features"
    panel = ind.indicator_panel(_bars(spark, data_dir))
    bars_src.write_bars(panel, path)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", *ind.PANEL_COLUMNS]
    return spark.read.schema(panel.schema).parquet(path).select(*cols)


def feature_store_write(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Write the feature table as one folder per ticker (CSV with a header
    by default; dynamic overwrite replaces only the tickers written) and
    read it back with the declared types."""
    feats = build_features(spark, data_dir)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume",
            *ind.PANEL_COLUMNS, "lexicon_score"]
    feats = feats.select(*cols)
    path = f"{job_dir(spark, 'feature_csv')}/features"
    (feats.repartition("ticker").sortWithinPartitions("ticker", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("ticker").format(fmt).save(path))
    back = spark.read.schema(feats.schema).option("header", True).format(fmt).load(path)
    return back.select(*cols)


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-ticker bar folders of the store read back as one table: the
    union of every non-empty ticker series (a ticker without rows has no
    folder and contributes nothing)."""
    path = f"{job_dir(spark, 'series')}/bars"
    bars = _bars(spark, data_dir)
    bars_src.write_bars(bars, path)
    return spark.read.schema(bars.schema).parquet(path).select("ticker", "date", "close", "volume")


def tabular_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-model rows: scale-free features, next close and up-move
    targets and the time split; incomplete rows dropped, nothing scaled."""
    frame = mdl.tabular_frame(_bars(spark, data_dir))
    return frame.select("ticker", "date", *mdl.TREE_FEATURES, "next_close",
                        "direction", "split")


def sequence_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test windows from stored per-ticker window-ridge parameters.

    The fit stores each ticker's coefficients; scoring joins them to the
    test windows and takes the dot product with array functions, so it
    runs in the JVM and maps the scaled value back to a price."""
    samples = mdl.window_samples(_bars(spark, data_dir))
    fitted = mdl.window_ridge(samples)
    path = job_dir(spark, "sequence_params")
    (fitted.groupBy("ticker").agg(F.first("coef").alias("coef"),
                                  F.first("penalty").alias("penalty"))
     .write.mode("overwrite").parquet(path))
    params = spark.read.parquet(path)
    test = samples.filter(F.col("split") == "test").join(params, "ticker")
    n = F.size("x")
    dot = F.aggregate(F.zip_with("x", F.slice("coef", 1, n), lambda a, b: a * b),
                      F.lit(0.0), lambda acc, v: acc + v) + F.element_at("coef", -1)
    rng = F.when(F.col("close_max") - F.col("close_min") == 0, F.lit(1.0)).otherwise(
        F.col("close_max") - F.col("close_min"))
    out = test.select("ticker", "date", F.col("close").alias("actual"),
                      (dot * rng + F.col("close_min")).alias("predicted"))
    return out


def signed_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the headline classifier is of each human label: the
    predicted probability of the given label, signed positive (+p),
    negative (-p) or 0 for anything else, whatever the label's case or
    padding."""
    labels = read_table(spark, data_dir, "headline_labels")
    data = mdl.labelled_titles(labels)
    model = mdl.fit_headline_classifier(data.filter(~F.col("holdout")))
    scorable = labels.withColumn("text", F.substring(
        blank_to_null(F.col("title")), 1, 512)).filter(F.col("text").isNotNull())
    pred = model.transform(scorable)
    lab = F.lower(F.trim("label"))
    idx = F.array_position(F.array(*[F.lit(x) for x in mdl.LABELS]), lab).cast("int")
    p = F.when(idx > 0, F.element_at(vector_to_array("probability"), F.greatest(idx, F.lit(1))))
    return pred.select("label_id", "label",
                       sen.signed_confidence(F.col("label"), F.coalesce(p, F.lit(0.0)))
                       .alias("score"))
