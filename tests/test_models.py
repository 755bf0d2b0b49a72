"""Quality laws of the fitted models on the mid-size tables.

Prices are synthetic noise, so the laws compare each forecaster with the
naive forecast (the previous close) rather than with fixed error levels.
"""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import models as mdl
from tidemark.plans import model_jobs
from tidemark.sources.bars import read_clean_bars
from tidemark.sources.tables import read_table


def median_mape_ratio(spark, data_dir, forecasts):
    """Median per-ticker MAPE of ``forecasts`` over that of the previous close."""
    bars = read_clean_bars(spark, data_dir)
    prev = bars.withColumn("prev", F.lag("close").over(
        Window.partitionBy("ticker").orderBy("date"))).select("ticker", "date", "prev")
    j = forecasts.join(prev, ["ticker", "date"]).filter(F.col("actual") != 0)
    per = (j.groupBy("ticker")
           .agg(F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.abs("actual")).alias("m"),
                F.avg(F.abs(F.col("actual") - F.col("prev")) / F.abs("actual")).alias("naive"))
           .collect())
    assert per
    return (statistics.median(r["m"] for r in per)
            / statistics.median(r["naive"] for r in per))


def test_headline_classifier_holdout_accuracy(spark, mid_dir):
    data = mdl.labelled_titles(read_table(spark, mid_dir, "headline_labels"))
    model = mdl.fit_headline_classifier(data.filter(~F.col("holdout")))
    held = model.transform(data.filter(F.col("holdout")))
    acc = held.select(F.avg((F.col("prediction") == F.col("label_idx")).cast("double"))).first()[0]
    assert acc >= 0.80


def test_classifier_scores_every_distinct_title(spark, small_dir):
    out = model_jobs.classifier_sentiment(spark, small_dir)
    rows = out.collect()
    assert len({r["headline"] for r in rows}) == len(rows)
    for r in rows:
        assert r["label"] in ("positive", "negative", "neutral")
        if r["label"] == "neutral":
            assert r["score"] == 0.0
        elif r["label"] == "positive":
            assert 0 < r["score"] <= 1
        else:
            assert -1 <= r["score"] < 0


def test_sequence_fit_beats_naive_bound(spark, mid_dir):
    out = model_jobs.sequence_fit(spark, mid_dir)
    assert median_mape_ratio(spark, mid_dir, out) <= 1.25


def test_boosted_regression_beats_naive_bound(spark, mid_dir):
    out = model_jobs.boosted_regression(spark, mid_dir)
    assert median_mape_ratio(spark, mid_dir, out) <= 1.5


def test_boosted_direction_laws(spark, mid_dir):
    rows = model_jobs.boosted_direction(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r["predicted"] in (0, 1) and r["actual"] in (0, 1)
        assert 0.0 <= r["p_up"] <= 1.0
        assert (r["predicted"] == 1) == (r["p_up"] >= 0.5)


@pytest.mark.parametrize("job", ["forest_direction"])
def test_forest_is_not_one_class(spark, mid_dir, job):
    rows = getattr(model_jobs, job)(spark, mid_dir).collect()
    assert rows
    assert {r["predicted"] for r in rows} <= {0, 1}
    assert len({r["predicted"] for r in rows}) == 2


def test_test_rows_follow_the_time_split(spark, mid_dir):
    """Model test rows are exactly each ticker's last 15% of windows or rows."""
    out = model_jobs.ar_walk_forward(spark, mid_dir)
    bars = read_clean_bars(spark, mid_dir)
    n = bars.groupBy("ticker").count().filter(F.col("count") >= 100)
    got = out.groupBy("ticker").count().withColumnRenamed("count", "k")
    for r in n.join(got, "ticker").collect():
        assert r["k"] == r["count"] - int(0.85 * r["count"])


def brute_force_ar(closes, lags=5, fit_share=0.85):
    """Refit AR(lags) on the differences by least squares before each test row."""
    import numpy as np
    n = len(closes)
    d = [None] + [closes[i] - closes[i - 1] for i in range(1, n)]
    out = []
    for t in range(int(fit_share * n), n):
        rows, ys = [], []
        for s in range(1, t):
            lagged = [d[s - i] if s - i >= 1 else None for i in range(1, lags + 1)]
            if d[s] is not None and all(v is not None for v in lagged):
                rows.append(lagged)
                ys.append(d[s])
        cur = [d[t - i] if t - i >= 1 else None for i in range(1, lags + 1)]
        pred = closes[t - 1]
        if len(rows) >= 10 and all(v is not None for v in cur):
            X = np.array(rows)
            if np.linalg.matrix_rank(X.T @ X) == lags:
                phi = np.linalg.solve(X.T @ X, X.T @ np.array(ys))
                pred = closes[t - 1] + float(np.dot(phi, cur))
        out.append(pred)
    return out


def test_ar_walk_forward_equals_brute_force(spark, small_dir):
    bars = read_clean_bars(spark, small_dir)
    series = {}
    for r in bars.select("ticker", "date", "close").orderBy("ticker", "date").collect():
        series.setdefault(r["ticker"], []).append(r["close"])
    got = {}
    for r in model_jobs.ar_walk_forward(spark, small_dir).orderBy("ticker", "date").collect():
        got.setdefault(r["ticker"], []).append(r["predicted"])
    want = {t: brute_force_ar(c) for t, c in series.items() if len(c) >= 100}
    assert set(got) == set(want) and want
    for t, preds in want.items():
        assert len(got[t]) == len(preds)
        for g, w in zip(got[t], preds):
            assert abs(g - w) <= 1e-6 * max(1.0, abs(w)), (t, g, w)


def test_stored_sequence_parameters_reproduce_the_fit(spark, small_dir):
    """Scoring from stored coefficients gives the fitted predictions back."""
    fit = {(r["ticker"], r["date"]): r["predicted"]
           for r in model_jobs.sequence_fit(spark, small_dir).collect()}
    back = {(r["ticker"], r["date"]): r["predicted"]
            for r in model_jobs.sequence_predict(spark, small_dir).collect()}
    assert fit and set(fit) == set(back)
    for k, v in fit.items():
        assert abs(back[k] - v) <= 1e-6 * max(1.0, abs(v)), (k, back[k], v)


def test_series_without_a_unit_root_test_keep_a_row(spark):
    bars = spark.range(40).selectExpr(
        "explode(array('FLAT', 'LONG', 'SHORT')) AS ticker", "date_add(date'2025-01-01', int(id)) AS date",
        "id").selectExpr("ticker", "date", "if(ticker = 'FLAT', 5.0D, 10 + sin(id * id)) AS close", "id")
    rows = mdl.stationarity_test(bars.filter("ticker != 'SHORT' OR id < 8")).collect()
    assert {r["ticker"]: (r["n"], r["adf_stat"] is None) for r in rows} == {
        "FLAT": (40, True), "LONG": (40, False), "SHORT": (8, True)}
