"""Operators without a reference statement, against brute-force versions
on small rows built here (with NULLs, NaN, ties and repeated keys)."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import drift as dr
from tidemark.operators import registry as reg
from tidemark.operators.ranking import global_rank, positions


def test_global_rank_equals_sorted_position(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20), rnd.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int, s string")
    got = {r["id"]: r["rank"] for r in
           global_rank(df, [F.col("v").asc(), F.col("s").asc_nulls_last(), F.col("id")]).collect()}
    want = sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_positions_split_a_hot_key(spark):
    # One key holds most rows; a tiny bucket width forces many buckets.
    rows = [("HOT", o) for o in range(0, 3000, 3)] + [("x", o) for o in (5, 1, 9)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r["k"], r["o"]): r["n"] for r in positions(df, "k", "o", bucket_width=16).collect()}
    want = {}
    for k in ("HOT", "x"):
        for i, o in enumerate(sorted(o for kk, o in rows if kk == k)):
            want[(k, o)] = i + 1
    assert got == want


def brute_drift(ref, cur):
    ref = [x for x in ref if x is not None and not math.isnan(x)]
    cur = [x for x in cur if x is not None and not math.isnan(x)]
    vals = sorted(set(ref) | set(cur))
    n, m = len(ref), len(cur)
    fr = [sum(1 for x in ref if x <= v) / n for v in vals]
    fc = [sum(1 for x in cur if x <= v) / m for v in vals]
    ks = max(abs(a - b) for a, b in zip(fr, fc))
    w = sum(abs(fr[i] - fc[i]) * (vals[i + 1] - vals[i]) for i in range(len(vals) - 1))
    pr = [ref.count(v) / n for v in vals]
    pc = [cur.count(v) / m for v in vals]
    chi2 = sum((cur.count(v) - m * p) ** 2 / (m * p) for v, p in zip(vals, pr) if p > 0)
    mid = [(a + b) / 2 for a, b in zip(pr, pc)]
    js = math.sqrt(max(0.0, sum(0.5 * a * math.log(a / c) for a, c in zip(pr, mid) if a > 0)
                       + sum(0.5 * b * math.log(b / c) for b, c in zip(pc, mid) if b > 0)))
    return {"ks_stat": ks, "wasserstein": w, "chi2": chi2, "js": js, "n_ref": n, "n_cur": m,
            "n_values": len(vals)}


def test_drift_statistics_against_brute_force(spark):
    rnd = random.Random(11)
    ref = [rnd.choice([1.0, 2.0, 3.0, 4.0]) for _ in range(200)] + [None, float("nan")]
    cur = [rnd.choice([1.0, 2.0, 3.0, 3.0, 4.0]) for _ in range(60)] + [None]
    cont_ref = [round(rnd.gauss(100, 5), 2) for _ in range(300)]
    cont_cur = [round(rnd.gauss(103, 5), 2) for _ in range(80)] + [float("nan")]

    def long(values, feature):
        return [("T", feature, v) for v in values]
    schema = "ticker string, feature string, value double"
    r = spark.createDataFrame(long(ref, "cat") + long(cont_ref, "cont"), schema)
    c = spark.createDataFrame(long(cur, "cat") + long(cont_cur, "cont"), schema)
    got = {row["feature"]: row for row in dr.drift_statistics(r, c).collect()}
    for feature, (a, b) in {"cat": (ref, cur), "cont": (cont_ref, cont_cur)}.items():
        want = brute_drift(a, b)
        row = got[feature]
        for k, v in want.items():
            assert abs(row[k] - v) <= 1e-9 * max(1.0, abs(v)), (feature, k, row[k], v)
    assert got["cat"]["test"] == "chi_square" and got["cont"]["test"] == "ks"


def test_small_samples_get_the_same_verdicts(spark):
    """Both forms of the drift tests agree, for each of the five tests."""
    rnd = random.Random(5)
    samples = {}
    for n in (300, 1500):
        for u in (2, 4, 50):
            for shift in (0, 0, 1):
                samples[f"{n}-{u}-{len(samples)}"] = (
                    [float(rnd.randrange(u)) for _ in range(n)],
                    [float(max(shift, rnd.randrange(u))) for _ in range(100)])
    schema = "ticker string, feature string, value double"
    ref, cur = (spark.createDataFrame([("T", f, v) for f, pair in samples.items() for v in pair[k]],
                                      schema) for k in (0, 1))
    rows = dr.drift_statistics(ref, cur).select("feature", "test", "drift").collect()
    assert {r["test"] for r in rows} == {"ks", "chi_square", "z_test", "wasserstein",
                                         "jensen_shannon"}
    assert {r["feature"]: r["drift"] for r in rows} == {
        f: dr.sample_drifts(*pair) for f, pair in samples.items()}
    assert dr.sample_drifts([], [1.0]) is None and dr.sample_drifts([1.0], [math.nan]) is None


def test_registry_versions_and_archive(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    history = spark.createDataFrame(
        [("Production-A", "A", 1, "GRU", "r1", t1, "Production", None)],
        "name string, ticker string, version int, model string, run_id string, "
        "promoted_at timestamp, stage string, valid_to timestamp")
    promos = spark.createDataFrame([("A", "BiLSTM", "r2", t2), ("B", "GRU", "r3", t2)],
                                   "ticker string, model string, run_id string, "
                                   "promoted_at timestamp")
    out = {(r["name"], r["version"]): r for r in reg.registry_promote(history, promos).collect()}
    assert out[("Production-A", 1)]["stage"] == "Archived"
    assert out[("Production-A", 1)]["valid_to"] == t2
    assert out[("Production-A", 2)]["stage"] == "Production"
    assert out[("Production-A", 2)]["model"] == "BiLSTM"
    assert out[("Production-B", 1)]["stage"] == "Production"
    assert len(out) == 3


def test_bars_scan_pushes_ticker_and_time_bounds(spark, small_dir):
    from tidemark.plans import jobs
    df = jobs.bars_scan(spark, small_dir, tickers=["^QXM"], start="2025-01-01",
                        end="2025-07-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bar_time" in plan and "ticker" in plan
    rows = df.collect()
    assert rows
    for r in rows:
        assert r["ticker"] == "^QXM"
        assert dt.date(2025, 1, 1) <= r["date"] < dt.date(2025, 7, 1)
    empty = jobs.bars_scan(spark, small_dir, tickers=["NO-SUCH"], start="2025-01-01")
    assert empty.count() == 0


def test_ranks_and_cooldown_on_many_rows(spark):
    """Ranks must fit the rows when columns outside the order are read too."""
    rows = (spark.range(0, 20000, numPartitions=7)
            .select(F.xxhash64("id").alias("v"), "id", F.repeat(F.lit("x"), F.pmod("id", F.lit(50)).cast("int"))
                    .alias("other")))
    found = sorted((r["v"], r["rank"]) for r in global_rank(rows, [F.col("v")]).collect())
    assert [rank for _, rank in found] == list(range(1, 20001))


def test_maintained_tables_last_between_runs(spark, small_dir, tmp_path):
    from tidemark.plans import jobs

    root = str(tmp_path)
    first = jobs.registry_promote(spark, small_dir, table_root=root).count()
    second = jobs.registry_promote(spark, small_dir, "2026-02-01 00:00:00", table_root=root)
    assert second.count() == 2 * first and second.agg(F.max("version")).first()[0] == 2
    champions = [jobs.champion_select(spark, small_dir, day, table_root=root)
                 for day in ("2026-01-01 00:00:00", "2026-02-01 00:00:00")]
    assert champions[1].count() == champions[0].count()
    assert champions[1].select("promoted_at").distinct().count() == 1
    jobs.run_log(spark, small_dir, table_root=root)
    runs = jobs.run_log(spark, small_dir, table_root=root)
    assert spark.read.parquet(f"{root}/runs").count() == 2 * runs.count()


@pytest.mark.parametrize("emergency", [False, True])
def test_retraining_changes_champions_only_when_promoted(spark, small_dir, tmp_path, emergency):
    from tidemark.plans import model_jobs

    log = model_jobs.retrain_cycle(spark, small_dir, emergency=emergency, min_rows=10**9,
                                   table_root=str(tmp_path)).first()
    assert (log["new_mae"] is not None) == emergency
    assert log["promoted"] == (emergency and log["new_mae"] < log["old_mae"])
    changed = {"production_models", "model_registry"} if log["promoted"] else set()
    assert {p.name for p in tmp_path.iterdir()} == {"retraining_log"} | changed
