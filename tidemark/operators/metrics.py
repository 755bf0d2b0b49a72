"""Forecast evaluation: error metrics, direction scores, reports and ranks.

Forecasts are keyed by ``(model, ticker, target_date)``.  Metrics are hash
aggregates by ``(model, ticker)`` with map-side partial sums; the only
ordered work is the per-series ``lag`` of directional accuracy, whose
partitions are one model's test period for one ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null

EPS = 2.220446049250313e-16  # smallest denominator in percentage errors


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast rows with a defined (non-NULL, non-NaN) prediction."""
    return (forecasts.dropDuplicates()
            .filter(nan_to_null(F.col("predicted")).isNotNull()))


def regression_metrics(forecasts: DataFrame, by=("model", "ticker")) -> DataFrame:
    """MAE, RMSE, MAPE and accuracy per group over regression rows.

    ``e = actual - predicted``; ``mae`` and ``rmse`` to 4 places; ``mape`` =
    mean ``|e|/max(|actual|, eps)`` to 6; ``mape_pct`` = 100·mape to 4;
    ``accuracy = 1 - mape`` to 6; ``n`` rows used.
    """
    reg = forecasts.filter(F.col("task") == "regression")
    e = F.col("actual") - F.col("predicted")
    ape = F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(EPS))
    # Absolute errors of prices carry few decimals; averaging them as
    # decimals keeps an exact half-way mean from rounding the wrong way.
    abs_dec = F.abs(e).cast("decimal(38,12)")
    agg = reg.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.round(F.avg(abs_dec), 4).cast("double").alias("_mae_d"),
                               F.avg(F.abs(e)).alias("_mae"),
                               F.avg(e * e).alias("_mse"),
                               F.avg(ape).alias("_mape"))
    return (agg.select(*by, "n",
                       F.coalesce("_mae_d", F.round("_mae", 4)).alias("mae"),
                       F.round(F.sqrt("_mse"), 4).alias("rmse"),
                       F.round("_mape", 6).alias("mape"),
                       F.round(F.col("_mape") * 100, 4).alias("mape_pct"),
                       F.round(1 - F.col("_mape"), 6).alias("accuracy")))


def directional_accuracy(forecasts: DataFrame) -> DataFrame:
    """Share of consecutive steps where the actual and the predicted change
    have the same sign; the predicted change is against the previous
    prediction.  4 places; NULL with fewer than two rows."""
    reg = forecasts.filter(F.col("task") == "regression")
    w = Window.partitionBy("model", "ticker").orderBy("target_date")
    da = F.signum(F.col("actual") - F.lag("actual").over(w))
    dp = F.signum(F.col("predicted") - F.lag("predicted").over(w))
    steps = reg.withColumn("_agree", F.when(da.isNotNull(), (da == dp).cast("int")))
    return (steps.groupBy("model", "ticker")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_agree").alias("_a"))
            .select("model", "ticker",
                    F.when(F.col("_n") >= 2, F.round(F.col("_a") / (F.col("_n") - 1), 4))
                    .alias("dir_accuracy")))


def _confusion(forecasts: DataFrame) -> DataFrame:
    d = forecasts.filter(F.col("task") == "direction")
    a, p = F.col("actual"), F.col("predicted")
    return d.groupBy("model", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("correct"),
        *[F.count_if((a == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pred{c}") for c in (0, 1)],
        *[F.count_if(a == c).alias(f"act{c}") for c in (0, 1)])


def _zdiv(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def _class_scores(c: int):
    p = _zdiv(F.col(f"tp{c}"), F.col(f"pred{c}"))
    r = _zdiv(F.col(f"tp{c}"), F.col(f"act{c}"))
    f1 = _zdiv(2 * p * r, p + r)
    return p, r, f1


def classification_metrics(forecasts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted F1 per (model, ticker), 4 places.

    Precision and recall with 0/0 = 0; F1 = 2PR/(P+R), or 0.
    """
    cm = _confusion(forecasts)
    _, _, f0 = _class_scores(0)
    _, _, f1 = _class_scores(1)
    weighted = (f0 * F.col("act0") + f1 * F.col("act1")) / F.col("n")
    return cm.select("model", "ticker",
                     F.round(F.col("correct") / F.col("n"), 4).alias("accuracy"),
                     F.round(weighted, 4).alias("f1"))


def class_report(forecasts: DataFrame) -> DataFrame:
    """Per class (Down = 0, Up = 1) precision, recall, F1 and support, plus
    the macro (plain) and weighted (by support) means; support of the means
    is all rows."""
    cm = _confusion(forecasts)
    p0, r0, f0 = _class_scores(0)
    p1, r1, f1 = _class_scores(1)
    n, s0, s1 = F.col("n"), F.col("act0"), F.col("act1")

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(row("Down", p0, r0, f0, s0), row("Up", p1, r1, f1, s1),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                   row("weighted avg", (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                       (f0 * s0 + f1 * s1) / n, n))
    return cm.select("model", "ticker", F.inline(rows))


def direction_accuracy(forecasts: DataFrame) -> DataFrame:
    """Share of direction rows predicted right, 4 places, per (model, ticker)."""
    d = forecasts.filter(F.col("task") == "direction")
    return (d.groupBy("model", "ticker")
            .agg(F.round(F.avg((F.col("actual") == F.col("predicted")).cast("double")), 4)
                 .alias("accuracy")))


def results(forecasts: DataFrame) -> DataFrame:
    """Regression and classification results stacked, absent columns NULL:
    ``type, model, ticker, mae, rmse, mape_pct, accuracy``."""
    reg = (regression_metrics(forecasts)
           .select(F.lit("regression").alias("type"), "model", "ticker", "mae", "rmse",
                   "mape_pct"))
    cls = direction_accuracy(forecasts).select(F.lit("classification").alias("type"),
                                               "model", "ticker", "accuracy")
    return reg.unionByName(cls, allowMissingColumns=True).select(
        "type", "model", "ticker", "mae", "rmse", "mape_pct", "accuracy")


def regression_report(forecasts: DataFrame, split_date: str) -> DataFrame:
    """Error profile per (model, ticker, period): ``reference`` before
    ``split_date``, ``current`` from it on.

    n, mean error, MAE, MAPE (rows with a zero actual left out), sample
    deviation of the error (NULL below 2 rows) and the 5% and 95%
    percentiles of the error with linear interpolation.  A group is one
    model's forecasts for one ticker in one period.
    """
    reg = (forecasts.filter(F.col("task") == "regression")
           .withColumn("period", F.when(F.col("target_date") < F.to_date(F.lit(split_date)),
                                        "reference").otherwise("current"))
           .withColumn("_e", F.col("actual") - F.col("predicted")))
    ape = F.abs(F.col("_e")) / F.abs(F.when(F.col("actual") != 0, F.col("actual")))
    return reg.groupBy("model", "ticker", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_e").alias("mean_error"),
        F.avg(F.abs("_e")).alias("mae"),
        F.avg(ape).alias("mape"),
        F.stddev_samp("_e").alias("error_std"),
        F.percentile("_e", 0.05).alias("p05"),
        F.percentile("_e", 0.95).alias("p95"))


def forecast_align(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Regression forecasts joined by date to the bar close of their target
    date; forecasts on dates without a bar are dropped."""
    reg = forecasts.filter(F.col("task") == "regression").select(
        "model", "ticker", F.col("target_date").alias("date"), "predicted")
    closes = bars.select("ticker", "date", F.col("close").alias("bar_close"))
    return (reg.join(closes, ["ticker", "date"])
            .select("model", "ticker", "date", "bar_close", "predicted",
                    (F.col("bar_close") - F.col("predicted")).alias("error")))


def mae_matrix(metrics: DataFrame) -> DataFrame:
    """MAE as a matrix: one row per ticker, one column per model.

    Every model with a result gets a column, in order of name.
    """
    return (metrics.groupBy("ticker").pivot("model")
            .agg(F.first("mae")))
