"""One ticker's bad or missing values leave the results of the others alone."""

import datetime as dt
import math

import pandas as pd

from tidemark.operators.known_then import replay_prices
from tidemark.operators.models import additive_forecast
from tidemark.plans.jobs import backfill_actuals

BARS = "ticker string, date date, close double, lexicon_score double"


def series(ticker, n, close):
    return [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), close(i), 0.0) for i in range(n)]


def test_a_ticker_that_cannot_be_fitted_gives_one_row_with_the_reason(spark):
    good = series("GOOD", 100, lambda i: 100.0 + i)
    alone = additive_forecast(spark.createDataFrame(good, BARS)).collect()
    rows = good + series("BAD", 100, lambda i: math.inf if i == 7 else 1.0) + series("NEW", 9, float)
    found = additive_forecast(spark.createDataFrame(rows, BARS), failures=True).collect()
    assert sorted(r[:4] for r in found if r.ticker == "GOOD") == sorted(tuple(r) for r in alone)
    assert len(alone) == 15 and all(r.error is None for r in found if r.ticker == "GOOD")
    failed = {r.ticker: r.error for r in found if r.ticker != "GOOD"}
    assert len(found) == 17 and failed["NEW"] == "too few rows" and "Error" in failed["BAD"]


def test_nothing_is_known_at_a_moment_without_a_time():
    day = pd.Timestamp("2025-01-01")
    moments = pd.DataFrame({"created_at": [pd.NaT, day + pd.Timedelta(days=2)]})
    fetched = pd.DataFrame({"fetched_at": [day], "date": [day.date()], "close": [5.0]})
    known = replay_prices(moments, fetched).sort_index()
    assert known["close"].isna().tolist() == [True, False]


def test_settled_predictions_stay_and_a_second_run_writes_nothing(spark, small_dir, tmp_path):
    first = backfill_actuals(spark, small_dir, table_root=str(tmp_path)).collect()
    versions = sorted(p.name for p in (tmp_path / "predictions").iterdir())
    again = backfill_actuals(spark, small_dir, table_root=str(tmp_path)).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert versions == ["v=0", "v=1"] == sorted(p.name for p in (tmp_path / "predictions").iterdir())
