"""Forecasting and classification models as Spark jobs.

* Linear models per ticker (window ridge, autoregression, additive trend and
  seasons, unit-root test) reduce to small normal equations per ticker.
  The equations are built with window functions or per-ticker numpy over
  one ticker's daily series, which the calendar bounds.
* Tree models and the headline classifier are MLlib estimators: one pooled
  model over scale-free features, so one distributed fit serves every
  ticker, scored back per ticker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tidemark.functions.columns import blank_to_null, safe_div
from tidemark.operators import features as feat
from tidemark.operators import indicators as ind
from tidemark.session import ship_code

KEY, ORDER = "ticker", "date"

# ---------------------------------------------------------------- headlines

LABELS = ["negative", "neutral", "positive"]


def labelled_titles(labels: DataFrame, max_chars: int = 512) -> DataFrame:
    """Training rows: known labels trimmed and lower-cased, text cut to
    ``max_chars`` characters; ``holdout`` marks every fifth label id."""
    lab = F.lower(F.trim("label"))
    return (labels.withColumn("label_name", lab)
            .filter(F.col("label_name").isin(LABELS))
            .withColumn("text", F.substring(blank_to_null(F.col("title")), 1, max_chars))
            .filter(F.col("text").isNotNull())
            .withColumn("label_idx", F.array_position(
                F.array(*[F.lit(x) for x in LABELS]), F.col("label_name")).cast("double") - 1)
            .withColumn("holdout", (F.col("label_id") % 5) == 0))


def fit_headline_classifier(train: DataFrame, reg_param: float = 0.01):
    """Letters-only tokens, hashed term frequencies, IDF weights and a
    multinomial logistic regression."""
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tok", pattern=r"\p{L}+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=1 << 18),
        IDF(inputCol="_tf", outputCol="_feat"),
        LogisticRegression(featuresCol="_feat", labelCol="label_idx", regParam=reg_param,
                           elasticNetParam=0.0, maxIter=200, family="multinomial"),
    ])
    return pipe.fit(train)


def score_headlines(model, texts: DataFrame, text_col: str = "headline",
                    max_chars: int = 512) -> DataFrame:
    """Predicted class and signed confidence (``+p``, ``-p`` or 0, 6 places)
    for each distinct text; a blank text scores 0 with label neutral."""
    distinct = texts.select(F.col(text_col).alias("headline")).distinct()
    ready = distinct.withColumn("text", F.substring(blank_to_null(F.col("headline")), 1,
                                                    max_chars))
    scorable = ready.filter(F.col("text").isNotNull())
    pred = model.transform(scorable)
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    name = F.element_at(F.array(*[F.lit(x) for x in LABELS]), idx + 1)
    p = F.element_at(probs, idx + 1)
    scored = pred.select("headline", name.alias("label"),
                         F.round(F.when(name == "positive", p).when(name == "negative", -p)
                                 .otherwise(F.lit(0.0)), 6).alias("score"))
    blank = (ready.filter(F.col("text").isNull())
             .select("headline", F.lit("neutral").alias("label"), F.lit(0.0).alias("score")))
    return scored.unionByName(blank)


# ------------------------------------------------------- window ridge model

def window_samples(bars: DataFrame, features=("open_s", "high_s", "low_s", "volume_s"),
                   length: int = 10, min_bars: int = 100) -> DataFrame:
    """Scaled windows of tickers with at least ``min_bars`` bars, split in
    time order, with the close range for mapping predictions back."""
    b = feat.min_history(bars, min_bars)
    scaled = feat.minmax_transform(b)
    part = Window.partitionBy(KEY)
    scaled = (scaled.withColumn("close_min", F.min("close").over(part))
              .withColumn("close_max", F.max("close").over(part)))
    frame = Window.partitionBy(KEY).orderBy(ORDER).rowsBetween(-length, -1)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    win = (scaled.withColumn("x", F.flatten(F.collect_list(vec).over(frame)))
           .withColumn("_prev", F.lag("close").over(Window.partitionBy(KEY).orderBy(ORDER)))
           .filter(F.size("x") == length * len(features)))
    win = win.select(KEY, ORDER, "x", F.col("close_s").alias("y"), "close", "_prev",
                     "close_min", "close_max")
    return feat.chrono_split(win)


def fit_each(rows: DataFrame, fit, schema: str, failures: bool = False) -> DataFrame:
    """Forecasts of a fit made on each ticker's rows alone.

    With ``failures`` there is a column ``error`` more: a ticker whose numbers
    cannot be fitted, or whose rows are too few, gives one row with the reason and
    leaves the other tickers as they are.  Without it, the first such error ends
    the job and short series have no row.
    """
    ship_code(rows.sparkSession)
    if not failures:
        return rows.groupBy(KEY).applyInPandas(fit, schema)
    columns = [field.split()[0] for field in schema.split(", ")] + ["error"]
    absent = dict.fromkeys(columns)

    def guarded(pdf: pd.DataFrame) -> pd.DataFrame:
        error = "too few rows"
        try:
            found = fit(pdf)
            if not np.isfinite(found["predicted"].astype(float)).all():
                raise ValueError("a forecast is not a finite number")
        except (ArithmeticError, ValueError) as exc:
            found, error = pd.DataFrame(), f"{type(exc).__name__}: {exc}"
        if found.empty:
            return pd.DataFrame([absent | {KEY: pdf[KEY].iloc[0], "error": error}])
        return found.assign(error=None)

    return rows.groupBy(KEY).applyInPandas(guarded, f"{schema}, error string")


def _ridge_fit_predict(penalties):
    out_cols = ["ticker", "date", "actual", "predicted", "penalty", "coef"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        X = np.vstack(pdf["x"].to_numpy()).astype(float)
        X = np.hstack([X, np.ones((len(X), 1))])
        y = pdf["y"].to_numpy(float)
        split = pdf["split"].to_numpy()
        tr, va, te = split == "train", split == "validation", split == "test"
        if tr.sum() < 2 or te.sum() == 0:
            return pd.DataFrame(columns=out_cols)
        gram, rhs = X[tr].T @ X[tr], X[tr].T @ y[tr]
        eye = np.eye(X.shape[1])
        eye[-1, -1] = 0.0
        best, best_err = None, np.inf
        for lam in penalties:
            w = np.linalg.lstsq(gram + lam * eye, rhs, rcond=None)[0]
            err = np.mean((X[va] @ w - y[va]) ** 2) if va.any() else lam
            if err < best_err:
                best, best_err = (lam, w), err
        lam, w = best
        lo, hi = pdf["close_min"].iloc[0], pdf["close_max"].iloc[0]
        rng = hi - lo if hi - lo != 0 else 1.0
        pred = (X[te] @ w) * rng + lo
        return pd.DataFrame({"ticker": pdf["ticker"].iloc[0], "date": pdf["date"][te].values,
                             "actual": pdf["close"][te].values, "predicted": pred,
                             "penalty": float(lam), "coef": [list(map(float, w))] * int(te.sum())})
    return run


def window_ridge(samples: DataFrame, penalties=(1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0),
                 failures: bool = False) -> DataFrame:
    """Per ticker: ridge regression of the next scaled close on the
    flattened window, fitted on train windows, penalty chosen on
    validation windows, predicting test windows mapped back to prices.

    One group is one ticker's windows (bounded by its trading days); the
    solve is a 41 x 41 system.  ``failures`` as for :func:`fit_each`."""
    schema = ("ticker string, date date, actual double, predicted double, penalty double, "
              "coef array<double>")
    rows = samples.select(KEY, ORDER, "x", "y", "close", "close_min", "close_max", "split")
    return fit_each(rows, _ridge_fit_predict(list(penalties)), schema, failures)


# --------------------------------------------------------------- tree models

TREE_FEATURES = ["open_rel", "high_rel", "low_rel", "price_change_1d", "price_change_5d",
                 "price_change_10d", "volatility_10d", "volatility_20d", "log_volume_rel"]


def tabular_frame(bars: DataFrame, min_rows: int = 100) -> DataFrame:
    """Scale-free features per row, next-row targets and the time split.

    Features: open, high and low relative to close, 1/5/10-row returns,
    10/20-row volatility and log volume over the ticker's median-free mean
    volume.  Targets: ``next_close`` and ``direction``.  Rows with a missing
    feature or no next row are dropped, then tickers with fewer than
    ``min_rows`` usable rows.
    """
    df = ind.finish(ind.direction_label(ind.volatility(ind.price_change(bars))))
    w = Window.partitionBy(KEY).orderBy(ORDER)
    mean_vol = F.avg(F.col("volume").cast("double")).over(Window.partitionBy(KEY))
    df = (df.withColumn("next_close", F.lead("close").over(w))
          .withColumn("open_rel", safe_div(F.col("open"), F.col("close")) - 1)
          .withColumn("high_rel", safe_div(F.col("high"), F.col("close")) - 1)
          .withColumn("low_rel", safe_div(F.col("low"), F.col("close")) - 1)
          .withColumn("log_volume_rel", F.log1p(safe_div(F.col("volume").cast("double"),
                                                         mean_vol)))
          .withColumn("target_ret", safe_div(F.col("next_close"), F.col("close")) - 1))
    # A close of 0 has no ratios; such rows stay, with neutral values.
    relative = ["open_rel", "high_rel", "low_rel"]
    df = df.withColumns({c: F.when(F.col("close") == 0, 0.0).otherwise(F.col(c)) for c in relative})
    df = df.dropna(subset=TREE_FEATURES + ["next_close"])
    df = feat.min_history(df, min_rows)
    return feat.chrono_split(df)


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=TREE_FEATURES, outputCol="features").transform(df)


TASK_ROWS = 100_000  # a forest of 300 trees keeps about 4 KB for each of them


def _spread(df: DataFrame) -> DataFrame:
    """Training rows dealt out over all cores by a hash of their key, in more
    parts than cores if a part would hold more than ``TASK_ROWS``.

    Tree learners pass over the rows once per level or boosting round, and
    sample them by partition, so the same rows must always fall together.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-df.count() // TASK_ROWS)), KEY, ORDER)


def _boosted(learner, rows: DataFrame, trees: int, idle: int = 20, **loss):
    """Fit boosted trees and keep those up to the best validation round.

    Rounds are added until the validation error has not improved for ``idle``
    rounds, in fits of growing length; the same seed gives the same first trees,
    so the final fit repeats the rounds up to the best one.
    """
    train = _spread(rows.filter(F.col("split") == "train")).cache()
    validation = rows.filter(F.col("split") == "validation").cache()
    rounds = min(trees, 2 * idle)
    while True:
        model = learner.setMaxIter(rounds).fit(train)
        errors = model.evaluateEachIteration(validation, **loss)
        best, waited = 0, 0
        for k, error in enumerate(errors):
            best, waited = (k, 0) if error < errors[best] or k == 0 else (best, waited + 1)
            if waited == idle:
                break
        if waited == idle or rounds == trees:
            break
        rounds = min(trees, 2 * rounds)
    if best + 1 < rounds:
        model = learner.setMaxIter(best + 1).fit(train)
    train.unpersist()
    validation.unpersist()
    return model


def boosted_regression(frame: DataFrame, trees: int = 500, depth: int = 6, rate: float = 0.05,
                       sample: float = 0.8) -> DataFrame:
    """Gradient-boosted trees on the next-row return, with the validation
    rows as the early-stopping set; the predicted close is
    ``close·(1 + predicted return)``."""
    data = _assembled(frame)
    gbt = GBTRegressor(featuresCol="features", labelCol="target_ret", maxDepth=depth,
                       stepSize=rate, subsamplingRate=sample, featureSubsetStrategy=str(sample),
                       seed=42)
    model = _boosted(gbt, data.filter(F.col("target_ret").isNotNull()), trees, loss="squared")
    test = model.transform(data.filter(F.col("split") == "test"))
    return test.select(KEY, ORDER, F.col("next_close").alias("actual"),
                       (F.col("close") * (1 + F.col("prediction"))).alias("predicted"))


def boosted_direction(frame: DataFrame, trees: int = 500, depth: int = 6, rate: float = 0.05,
                      sample: float = 0.8) -> DataFrame:
    """Gradient-boosted trees with log loss on the next-row up move;
    ``predicted = 1`` exactly when ``p_up >= 0.5``."""
    data = _assembled(frame).withColumn("label", F.col("direction").cast("double"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=depth, stepSize=rate,
                        subsamplingRate=sample, featureSubsetStrategy=str(sample),
                        lossType="logistic", seed=42)
    model = _boosted(gbt, data, trees)
    test = model.transform(data.filter(F.col("split") == "test"))
    p_up = F.element_at(vector_to_array("probability"), 2)
    return test.select(KEY, ORDER, F.col("direction").cast("int").alias("actual"),
                       F.when(p_up >= 0.5, 1).otherwise(0).alias("predicted"),
                       p_up.alias("p_up"))


def fit_forest(frame: DataFrame, trees: int = 300, depth: int = 10, leaf: int = 3):
    """Random forest on the up move with balanced class weights
    ``n / (2·n_class)`` over the fitted rows.  Leaves of three rows or more
    also keep nodes of fewer than five rows from being split."""
    fit_rows = _assembled(frame.filter(F.col("split") != "test")).withColumn(
        "label", F.col("direction").cast("double"))
    counts = fit_rows.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = fit_rows.select(F.count(F.lit(1))).scalar()
    weighted = _spread(fit_rows.join(counts, "label")
                       .withColumn("w", total / (2.0 * F.col("_nc"))))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="w",
                                numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf,
                                featureSubsetStrategy="sqrt", maxMemoryInMB=256,
                                cacheNodeIds=True, seed=42)
    return rf.fit(weighted)


def forest_direction(frame: DataFrame, model=None) -> DataFrame:
    model = model or fit_forest(frame)
    test = model.transform(_assembled(frame.filter(F.col("split") == "test")))
    return test.select(KEY, ORDER, F.col("direction").cast("int").alias("actual"),
                       F.col("prediction").cast("int").alias("predicted"))


def feature_importance(model, spark) -> DataFrame:
    """Forest importances with their feature names, descending."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(TREE_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")))


# ------------------------------------------------------------ autoregression

AR_LAGS = 5


@pandas_udf(DoubleType())
def _ar_solve(sums: pd.Series, lags: pd.Series, n_eq: pd.Series, prev: pd.Series) -> pd.Series:
    out = np.empty(len(sums))
    k = AR_LAGS
    for r, (s, lg, n, p) in enumerate(zip(sums, lags, n_eq, prev)):
        if s is None or lg is None or n is None or n < 10:
            out[r] = p
            continue
        s = np.asarray(s, float)
        a = s[: k * k].reshape(k, k)
        b = s[k * k:]
        if np.linalg.matrix_rank(a) < k:
            out[r] = p
            continue
        phi = np.linalg.solve(a, b)
        out[r] = p + float(np.dot(phi, np.asarray(lg, float)))
    return pd.Series(out)


def ar_walk_forward(bars: DataFrame, fit_share: float = 0.85, min_bars: int = 100
                    ) -> DataFrame:
    """One-step AR(5) forecasts of the close difference, refitted on the
    whole history before each test row (no constant, least squares).

    The refits are running sums: the 25 cross products of the lags and the
    5 lag-target products over all earlier rows come from window sums, so
    every test row's system is built in one ordered pass; a vectorised
    pandas UDF solves the 5 x 5 systems.  Fewer than 10 equations or a
    singular system gives the previous close.
    """
    ship_code(bars.sparkSession)
    b = feat.min_history(bars, min_bars)
    w = Window.partitionBy(KEY).orderBy(ORDER)
    df = b.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
    df = df.withColumn("_d", F.col("close") - F.lag("close").over(w))
    for i in range(1, AR_LAGS + 1):
        df = df.withColumn(f"_l{i}", F.lag("_d", i).over(w))
    lag_cols = [f"_l{i}" for i in range(1, AR_LAGS + 1)]
    complete = F.col("_d").isNotNull()
    for c in lag_cols:
        complete = complete & F.col(c).isNotNull()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prods = [F.when(complete, F.col(a) * F.col(c)) for a in lag_cols for c in lag_cols]
    prods += [F.when(complete, F.col(a) * F.col("_d")) for a in lag_cols]
    sums = F.array(*[F.coalesce(F.sum(p).over(before), F.lit(0.0)) for p in prods])
    n_eq = F.coalesce(F.sum(complete.cast("int")).over(before), F.lit(0))
    # The lags used to forecast row t are d(t-1) .. d(t-5).
    cur_lags = F.array(F.lag("_d", 1).over(w), *[F.lag("_d", i + 1).over(w)
                                                   for i in range(1, AR_LAGS)])
    df = (df.withColumn("_sums", sums).withColumn("_neq", n_eq)
          .withColumn("_cl", cur_lags).withColumn("_prev", F.lag("close").over(w)))
    test = df.filter(F.col("_i") >= F.floor(F.lit(fit_share) * F.col("_n")))
    has_lags = F.aggregate(F.col("_cl"), F.lit(True), lambda acc, x: acc & x.isNotNull())
    return test.select(KEY, ORDER, F.col("close").alias("actual"),
                       _ar_solve(F.col("_sums"), F.when(has_lags, F.col("_cl")),
                                 F.col("_neq"), F.col("_prev")).alias("predicted"))


# ---------------------------------------------------------- unit-root test

def _adf(max_lag_rule: bool = True):
    cols = ["ticker", "n", "lag", "adf_stat", "crit_5pct", "stationary"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("date")["close"].to_numpy(float)
        n = len(y)
        untested = pd.DataFrame([[pdf["ticker"].iloc[0], n, None, None, None, None]], columns=cols)
        if n < 20 or y.min() == y.max():
            return untested
        maxlag = int(np.ceil(12 * (n / 100.0) ** 0.25)) if max_lag_rule else 1
        dy = np.diff(y)
        best = None
        for p in range(0, maxlag + 1):
            # Same sample for every p, so the AIC values compare.
            rows = range(maxlag, len(dy))
            X = np.array([[1.0, y[t]] + [dy[t - i] for i in range(1, p + 1)] for t in rows])
            z = np.array([dy[t] for t in rows])
            if len(z) <= X.shape[1] + 1:
                continue
            coef, *_ = np.linalg.lstsq(X, z, rcond=None)
            resid = z - X @ coef
            sse = float(resid @ resid)
            m = len(z)
            aic = m * np.log(sse / m) + 2 * X.shape[1]
            if best is None or aic < best[0]:
                sigma2 = sse / (m - X.shape[1])
                cov = sigma2 * np.linalg.pinv(X.T @ X)
                t_stat = coef[1] / np.sqrt(cov[1, 1])
                best = (aic, p, t_stat, m)
        if best is None:
            return untested
        _, p, t_stat, m = best
        # MacKinnon (2010) 5% critical value, constant, no trend.
        crit = -2.86154 - 2.8903 / m - 4.234 / m ** 2 - 40.040 / m ** 3
        return pd.DataFrame([{"ticker": pdf["ticker"].iloc[0], "n": n, "lag": p,
                              "adf_stat": float(t_stat), "crit_5pct": crit,
                              "stationary": bool(t_stat < crit)}], columns=cols)
    return run


def stationarity_test(bars: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test of each ticker's closes with a constant
    and the lag order chosen by AIC; stationary when the statistic is below
    the 5% critical value.  Series of fewer than 20 bars or of one single
    close cannot be tested; their rows have no statistic."""
    ship_code(bars.sparkSession)
    schema = ("ticker string, n long, lag long, adf_stat double, crit_5pct double, "
              "stationary boolean")
    return bars.select(KEY, ORDER, "close").groupBy(KEY).applyInPandas(_adf(), schema)


# ---------------------------------------------------------- additive model

def _additive(fit_share: float, changepoints: int, yearly: int, weekly: int, penalty: float):
    cols = ["ticker", "date", "actual", "predicted"]

    def design(t, days, sent, cps):
        parts = [np.ones_like(t), t]
        parts += [np.maximum(0.0, t - c) for c in cps]
        for k in range(1, yearly + 1):
            parts += [np.sin(2 * np.pi * k * days / 365.25), np.cos(2 * np.pi * k * days / 365.25)]
        for k in range(1, weekly + 1):
            parts += [np.sin(2 * np.pi * k * days / 7.0), np.cos(2 * np.pi * k * days / 7.0)]
        parts.append(sent)
        return np.column_stack(parts)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        n = len(pdf)
        k = int(np.floor(fit_share * n))
        if k < 30 or k >= n:
            return pd.DataFrame(columns=cols)
        days = (pd.to_datetime(pdf["date"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
        t = (days - days[0]) / max(days[k - 1] - days[0], 1.0)
        sent = pdf["lexicon_score"].fillna(0.0).to_numpy(float)
        cps = np.quantile(t[: int(0.8 * k)], np.linspace(0, 1, changepoints + 2)[1:-1])
        X = design(t, days, sent, cps)
        y = pdf["close"].to_numpy(float)
        reg = np.eye(X.shape[1]) * penalty
        reg[0, 0] = reg[1, 1] = 0.0
        w = np.linalg.lstsq(X[:k].T @ X[:k] + reg, X[:k].T @ y[:k], rcond=None)[0]
        pred = X[k:] @ w
        return pd.DataFrame({"ticker": pdf["ticker"].iloc[0], "date": pdf["date"].values[k:],
                             "actual": y[k:], "predicted": pred})
    return run


def additive_forecast(merged: DataFrame, fit_share: float = 0.85, changepoints: int = 25,
                      yearly: int = 10, weekly: int = 3, penalty: float = 10.0,
                      failures: bool = False) -> DataFrame:
    """Piecewise-linear trend with changepoints in the first 80% of the fit
    period, yearly and weekly Fourier terms and a sentiment regressor,
    fitted by ridge on the first 85% of each ticker's bars and forecast on
    the bar dates that follow (aligned by date).  ``failures`` as for
    :func:`fit_each`."""
    schema = "ticker string, date date, actual double, predicted double"
    return fit_each(merged.select(KEY, ORDER, "close", "lexicon_score"),
                    _additive(fit_share, changepoints, yearly, weekly, penalty), schema, failures)
