"""Feature drift between a reference sample and a current sample.

Samples are long tables ``(ticker, feature, value)``.  Both are reduced to
counts per distinct value, so copies and repeated prices collapse in a
partial aggregate; the cumulative curves behind the Kolmogorov-Smirnov and
Wasserstein statistics are running sums over the distinct values of one
(ticker, feature), computed over a range-partitioned sort so that a hot
ticker's values never sit in one task.  The test for each column follows the sample size and
the number of distinct values:

* reference rows ``n <= 1000``: more than 5 values -> KS at 5%; 3 to 5 ->
  chi-square at 5%; at most 2 -> two-proportion z-test at 5%;
* ``n > 1000``: more than 5 values -> Wasserstein distance over the
  reference deviation, drift at 0.1; at most 5 -> Jensen-Shannon distance,
  drift at 0.1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.operators.ranking import sorted_parts

KEY = ["ticker", "feature"]

# Upper 5% points of the chi-square distribution for 1 to 4 degrees of
# freedom (published tables).
CHI2_CRITICAL_5PCT = {1: 3.841459, 2: 5.991465, 3: 7.814728, 4: 9.487729}
# Two-sided 5% point of the standard normal distribution.
Z_CRITICAL_5PCT = 1.959964
# Asymptotic 5% coefficient of the two-sample Kolmogorov-Smirnov statistic.
KS_COEFF_5PCT = 1.358
# Reference rows up to which significance tests are used instead of distances.
SMALL_REFERENCE = 1000


def value_counts(reference: DataFrame, current: DataFrame) -> DataFrame:
    """``ticker, feature, value, r, c``: counts of each value in each sample."""
    r = reference.select(*KEY, "value", F.lit(1).alias("_r"), F.lit(0).alias("_c"))
    c = current.select(*KEY, "value", F.lit(0).alias("_r"), F.lit(1).alias("_c"))
    return (r.unionByName(c).filter(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*KEY, "value").agg(F.sum("_r").alias("r"), F.sum("_c").alias("c")))




def cumulative_counts(vc: DataFrame) -> DataFrame:
    """Adds the cumulative shares ``_fr``, ``_fc`` (counts up to and including
    each value over the totals ``n``, ``m``), ``u`` (distinct values),
    ``_next`` (the next larger value) and ``_rank`` (1 for the smallest
    value) within each (ticker, feature).

    A window partitioned by (ticker, feature) would sort a hot ticker's
    values in one task.  Instead rows are range-partitioned on
    ``(ticker, feature, value)``, so a hot key spreads over many sorted
    partitions; each partition runs its sums locally and adds, per key,
    the totals of the earlier partitions, taken from a table with one row
    per (partition, key).
    """
    ids = sorted_parts(vc, [*KEY, "value"])
    chunks = ids.groupBy("_pid", *KEY).agg(F.sum("r").alias("_cr"), F.sum("c").alias("_cc"),
                                           F.count(F.lit(1)).alias("_cu"),
                                           F.min("value").alias("_cmin"))
    by_key = Window.partitionBy(*KEY)
    earlier = Window.partitionBy(*KEY).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.partitionBy(*KEY).orderBy("_pid")
    chunks = chunks.select(
        "_pid", *KEY,
        F.sum("_cr").over(by_key).alias("n"), F.sum("_cc").over(by_key).alias("m"),
        F.sum("_cu").over(by_key).alias("u"),
        F.coalesce(F.sum("_cr").over(earlier), F.lit(0)).alias("_or"),
        F.coalesce(F.sum("_cc").over(earlier), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_cu").over(earlier), F.lit(0)).alias("_ou"),
        F.lead("_cmin").over(later).alias("_after"))
    local = Window.partitionBy("_pid", *KEY).orderBy("value")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = ids.join(chunks, ["_pid", *KEY])
    return (j.withColumn("_fr", F.try_divide(F.col("_or") + F.sum("r").over(upto), F.col("n")))
            .withColumn("_fc", F.try_divide(F.col("_oc") + F.sum("c").over(upto), F.col("m")))
            .withColumn("_next", F.coalesce(F.lead("value").over(local), F.col("_after")))
            .withColumn("_rank", F.col("_ou") + F.row_number().over(local))
            .drop("_local", "_pid", "_or", "_oc", "_ou", "_after"))


def drift_statistics(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Every statistic for every (ticker, feature) present in both samples.

    Columns: ``n_ref, n_cur, n_values, ks_stat, ks_drift, wasserstein,
    ref_std, w_score, w_drift, chi2, chi2_drift, z_stat, z_drift, js,
    js_drift``, the chosen ``test`` and its ``drift`` verdict.
    """
    vc = cumulative_counts(value_counts(reference, current))
    pr, pc = F.try_divide(F.col("r"), F.col("n")), F.try_divide(F.col("c"), F.col("m"))
    mid = (pr + pc) / 2
    expected = F.col("m") * pr

    def kl(p):
        return F.when(p > 0, p * F.log(F.try_divide(p, mid))).otherwise(F.lit(0.0))

    stats = vc.groupBy(*KEY).agg(
        F.first("n").alias("n_ref"), F.first("m").alias("n_cur"),
        F.first("u").alias("n_values"),
        F.max(F.abs(F.col("_fr") - F.col("_fc"))).alias("ks_stat"),
        F.sum(F.abs(F.col("_fr") - F.col("_fc"))
              * F.coalesce(F.col("_next") - F.col("value"), F.lit(0.0))).alias("wasserstein"),
        F.sum(F.when(expected > 0, F.try_divide((F.col("c") - expected) ** 2, expected)))
        .alias("chi2"),
        F.sum(F.when(F.col("r") > 0, 1).otherwise(0)).alias("_k_ref"),
        F.first(F.when(F.col("_rank") == 1, F.col("r"))).alias("_r1"),
        F.first(F.when(F.col("_rank") == 1, F.col("c"))).alias("_c1"),
        F.sum(0.5 * kl(pr) + 0.5 * kl(pc)).alias("_jsd"))
    ref_std = (reference.filter(F.col("value").isNotNull() & ~F.isnan("value"))
               .groupBy(*KEY).agg(F.stddev_pop("value").alias("ref_std")))
    s = stats.join(ref_std, KEY, "left").filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    n, m = F.col("n_ref"), F.col("n_cur")
    ks_crit = F.lit(KS_COEFF_5PCT) * F.sqrt(F.try_divide(n + m, n * m))
    p1, p2 = F.try_divide(F.col("_r1"), n), F.try_divide(F.col("_c1"), m)
    pool = F.try_divide(F.col("_r1") + F.col("_c1"), n + m)
    se = F.sqrt(pool * (1 - pool) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m)))
    z = F.when(se > 0, F.try_divide(p1 - p2, se)).otherwise(F.lit(0.0))
    dof = F.col("n_values") - 1
    crit = F.lit(None).cast("double")
    for k, v in sorted(CHI2_CRITICAL_5PCT.items(), reverse=True):
        crit = F.when(dof == k, F.lit(v)).otherwise(crit)
    s = (s.withColumn("ks_drift", F.col("ks_stat") > ks_crit)
         .withColumn("w_score", F.col("wasserstein")
                     / F.greatest(F.coalesce(F.col("ref_std"), F.lit(0.0)), F.lit(0.001)))
         .withColumn("w_drift", F.col("w_score") >= 0.1)
         .withColumn("chi2_drift", F.coalesce(F.col("chi2") > crit, F.lit(False)))
         .withColumn("z_stat", z)
         .withColumn("z_drift", F.abs(z) > Z_CRITICAL_5PCT)
         .withColumn("js", F.sqrt(F.greatest(F.col("_jsd"), F.lit(0.0))))
         .withColumn("js_drift", F.col("js") >= 0.1))
    small = F.col("n_ref") <= SMALL_REFERENCE
    u = F.col("n_values")
    test = (F.when(small & (u > 5), "ks").when(small & (u > 2), "chi_square")
            .when(small, "z_test").when(u > 5, "wasserstein").otherwise("jensen_shannon"))
    verdict = (F.when(F.col("test") == "ks", F.col("ks_drift"))
               .when(F.col("test") == "chi_square", F.col("chi2_drift"))
               .when(F.col("test") == "z_test", F.col("z_drift"))
               .when(F.col("test") == "wasserstein", F.col("w_drift"))
               .otherwise(F.col("js_drift")))
    s = s.withColumn("test", test).withColumn("drift", verdict)
    return s.drop("_k_ref", "_r1", "_c1", "_jsd")


def sample_drifts(reference, current) -> bool | None:
    """The verdict of :func:`drift_statistics` for two samples that fit in a
    row, such as a ticker's buffered ticks and its daily series.  None when
    either has no values."""
    reference, current = (x[~np.isnan(x)] for x in (np.asarray(reference, float),
                                                    np.asarray(current, float)))
    n, m = len(reference), len(current)
    if not n or not m:
        return None
    values, place = np.unique(np.concatenate([reference, current]), return_inverse=True)
    u = len(values)
    r, c = np.bincount(place[:n], minlength=u), np.bincount(place[n:], minlength=u)
    gaps = np.abs(np.cumsum(r) / n - np.cumsum(c) / m)
    if n <= SMALL_REFERENCE and u > 5:
        return bool(gaps.max() > KS_COEFF_5PCT * np.sqrt((n + m) / (n * m)))
    if n <= SMALL_REFERENCE and u > 2:
        expected = r[r > 0] * m / n
        return bool(((c[r > 0] - expected) ** 2 / expected).sum() > CHI2_CRITICAL_5PCT[u - 1])
    if n <= SMALL_REFERENCE:
        pool = (r[0] + c[0]) / (n + m)
        error = np.sqrt(pool * (1 - pool) * (1 / n + 1 / m))
        return bool(error > 0 and abs(r[0] / n - c[0] / m) > Z_CRITICAL_5PCT * error)
    if u > 5:
        distance = (gaps[:-1] * np.diff(values)).sum()
        return bool(distance / max(reference.std(), 0.001) >= 0.1)
    shares = r / n, c / m
    mid = sum(shares) / 2
    divergence = sum((p[p > 0] * np.log(p[p > 0] / mid[p > 0])).sum() for p in shares) / 2
    return bool(np.sqrt(max(divergence, 0.0)) >= 0.1)


@F.pandas_udf(BooleanType())
def row_drifts(reference: pd.Series, current: pd.Series) -> pd.Series:
    return pd.Series([sample_drifts(r, c) for r, c in zip(reference, current)], dtype=object)


def drift_share(stats: DataFrame) -> DataFrame:
    """Per ticker: the verdict per column and ``drifted / max(columns, 1)``."""
    return (stats.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "drift"))).alias("verdicts"),
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.col("drift")).alias("n_drifted"))
        .withColumn("drift_share",
                    F.col("n_drifted") / F.greatest(F.col("n_columns"), F.lit(1))))


def drift_decision(shares: DataFrame, emergency_share: float = 0.3) -> DataFrame:
    """Detected when any column drifted; an emergency from ``emergency_share``."""
    return (shares.withColumn("drift_detected", F.col("drift_share") > 0)
            .withColumn("emergency", F.col("drift_share") >= emergency_share))


def drift_log_rows(decisions: DataFrame, report_date: str, created_at: str) -> DataFrame:
    """Rows for the append-only drift report log."""
    return decisions.select(
        "ticker", F.to_date(F.lit(report_date)).alias("report_date"),
        F.col("drift_detected"),
        F.round(F.col("drift_share"), 4).cast("decimal(6,4)").alias("drift_fraction"),
        F.col("emergency").alias("emergency_retrain_triggered"),
        F.lit(None).cast("string").alias("report_url"),
        F.to_timestamp(F.lit(created_at)).alias("created_at"))


def long_form(df: DataFrame, columns, key=("ticker", "date")) -> DataFrame:
    """Unpivot feature columns into ``(*key, feature, value)``; NULL values
    are dropped."""
    cast = df.select(*key, *[F.col(c).cast("double").alias(c) for c in columns])
    return (cast.unpivot(list(key), list(columns), "feature", "value")
            .filter(F.col("value").isNotNull()))
