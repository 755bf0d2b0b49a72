"""Model selection and tracking: champions, runs, registry versions, stores.

Per-ticker choices are ``min_by`` aggregates over a struct of the ranking
values, so a tie-break is part of the key and no sort of all results is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.metrics import regression_metrics

# Sequence models eligible to serve live predictions, in tie-break order.
SEQUENCE_MODELS = ["LSTM-Baseline", "FinBERT-LSTM", "GRU", "BiLSTM", "CNN-LSTM"]
DEFAULT_CHAMPION = "GRU"


def _order_of(models):
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(models))):
        expr = F.when(F.col("model") == m, F.lit(i)).otherwise(expr)
    return expr


def champion_select(metrics: DataFrame, run_time: str, eligible=SEQUENCE_MODELS,
                    score: str = "mape_pct", min_improvement: float | None = None,
                    current: DataFrame | None = None) -> DataFrame:
    """Per ticker, the eligible model with the lowest ``score``; ties go to
    the earlier model in ``eligible``.  Tickers without an eligible result
    get no row (an existing champion stays).

    With ``min_improvement`` and the ``current`` production table, a
    challenger replaces a champion only if it beats the champion's score
    by that relative margin.
    """
    cand = (metrics.filter(F.col("model").isin(list(eligible)) & F.col(score).isNotNull())
            .withColumn("_o", _order_of(list(eligible))))
    best = (cand.groupBy("ticker")
            .agg(F.min_by(F.struct("model", score), F.struct(score, "_o")).alias("b"))
            .select("ticker", F.col("b.model").alias("model_name"),
                    F.col(f"b.{score}").alias(score),
                    F.to_timestamp(F.lit(run_time)).alias("promoted_at")))
    if min_improvement is not None and current is not None:
        cur = current.select("ticker", F.col(score).alias("_cur"))
        best = (best.join(cur, "ticker", "left")
                .filter(F.col("_cur").isNull()
                        | (F.col(score) < F.col("_cur") * (1 - min_improvement)))
                .drop("_cur"))
    return best


def best_run(forecasts: DataFrame, champions: DataFrame) -> DataFrame:
    """The run of each ticker's champion model with the lowest ``mape_pct``."""
    runs = regression_metrics(forecasts, by=("model", "ticker", "run_id"))
    chosen = runs.join(champions.select("ticker", F.col("model_name").alias("model")),
                       ["ticker", "model"], "left_semi")
    return (chosen.groupBy("ticker")
            .agg(F.min_by(F.struct("model", "run_id", "mape_pct"),
                          F.struct("mape_pct", "run_id")).alias("r"))
            .select("ticker", "r.model", "r.run_id", "r.mape_pct"))


def run_log(forecasts: DataFrame) -> DataFrame:
    """One tracked run per ``run_id``: ``run_name = model_ticker`` and a map
    of its numeric metrics (regression errors, or direction accuracy)."""
    reg = regression_metrics(forecasts, by=("run_id", "model", "ticker"))
    reg = reg.select("run_id", "model", "ticker", F.create_map(
        F.lit("mae"), F.col("mae"), F.lit("rmse"), F.col("rmse"),
        F.lit("mape"), F.col("mape"), F.lit("mape_pct"), F.col("mape_pct")).alias("metrics"))
    cls = (forecasts.filter(F.col("task") == "direction")
           .groupBy("run_id", "model", "ticker")
           .agg(F.round(F.avg((F.col("actual") == F.col("predicted")).cast("double")), 4)
                .alias("accuracy"))
           .select("run_id", "model", "ticker",
                   F.create_map(F.lit("accuracy"), F.col("accuracy")).alias("metrics")))
    runs = reg.unionByName(cls)
    runs = runs.withColumn("metrics", F.map_filter("metrics", lambda k, v: v.isNotNull()))
    return runs.select("run_id", F.concat_ws("_", "model", "ticker").alias("run_name"),
                       "model", "ticker", "metrics")


def registry_promote(history: DataFrame, promotions: DataFrame) -> DataFrame:
    """Register each promoted run as the next version of
    ``Production-<ticker>``.

    ``history`` and the result have ``name, ticker, version, model, run_id,
    promoted_at, stage, valid_to``.  The newest version of a name is
    ``Production``; older ones are ``Archived`` with ``valid_to`` set to the
    next version's promotion time.
    """
    new = promotions.select(F.concat(F.lit("Production-"), F.col("ticker")).alias("name"),
                            "ticker", "model", "run_id", "promoted_at")
    prev = history.select("name", "ticker", "version", "model", "run_id", "promoted_at")
    base = prev.groupBy("name").agg(F.max("version").alias("_base"))
    w_new = Window.partitionBy("name").orderBy("promoted_at", "run_id")
    new = (new.join(base, "name", "left")
           .withColumn("version", (F.coalesce("_base", F.lit(0))
                                   + F.row_number().over(w_new)).cast("int"))
           .drop("_base"))
    allv = prev.unionByName(new.select(*prev.columns))
    w = Window.partitionBy("name").orderBy("version")
    nxt = F.lead("promoted_at").over(w)
    return (allv.withColumn("valid_to", nxt)
            .withColumn("stage", F.when(F.col("valid_to").isNull(), "Production")
                        .otherwise("Archived"))
            .select("name", "ticker", "version", "model", "run_id", "promoted_at",
                    "stage", "valid_to"))


def champion_lookup(tickers: DataFrame, forecasts: DataFrame, eligible=SEQUENCE_MODELS,
                    default: str = DEFAULT_CHAMPION) -> DataFrame:
    """The production model of each ticker in ``tickers``: the eligible
    model with the lowest mean ``|actual - predicted|/|actual|`` (ties by
    the eligible order), or ``default`` without one."""
    reg = forecasts.filter((F.col("task") == "regression") & F.col("model").isin(list(eligible)))
    ape = F.try_divide(F.abs(F.col("actual") - F.col("predicted")),
                       F.when(F.col("actual") != 0, F.abs(F.col("actual"))))
    scores = (reg.groupBy("model", "ticker").agg(F.avg(ape).alias("_s"))
              .filter(F.col("_s").isNotNull())
              .withColumn("_o", _order_of(list(eligible))))
    best = (scores.groupBy("ticker")
            .agg(F.min_by("model", F.struct("_s", "_o")).alias("model_name")))
    return (tickers.select("ticker").distinct().join(best, "ticker", "left")
            .withColumn("model_name", F.coalesce("model_name", F.lit(default))))
