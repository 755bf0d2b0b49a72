"""Indicators against hand-worked values and against plain recursions."""

import datetime as dt
import math
import random

import pytest

from tidemark.operators import indicators as ind


def bars_frame(spark, closes, volumes=None, ticker="T", start=dt.date(2024, 1, 1),
               step_days=1):
    volumes = volumes or [100] * len(closes)
    rows = [(ticker, start + dt.timedelta(days=i * step_days), c + 0.0, c + 0.5, c - 0.5,
             float(c), int(v)) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, "
              "close double, volume bigint")


GOLDEN_CLOSE = [10, 11, 10.5, 12, 12, 11]
GOLDEN_VOLUME = [100, 200, 150, 300, 250, 100]


def col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def close_to(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) < tol, (got, want)


def test_golden_period_three(spark):
    b = bars_frame(spark, GOLDEN_CLOSE, GOLDEN_VOLUME)
    close_to(col(ind.finish(ind.ema(b, periods=(3,))), "ema_3"),
             [10, 10.5, 10.5, 11.25, 11.625, 11.3125])
    close_to(col(ind.finish(ind.rsi_wilder(b, 3)), "rsi"),
             [None, None, 80, 89.473684, 89.473684, 52.307692])
    close_to(col(ind.finish(ind.rsi_adjusted(b, 3)), "rsi"),
             [None, None, None, 85.365854, 85.365854, 42.944785])
    close_to(col(ind.finish(ind.bollinger(b, 3)), "bb_width"),
             [None, None, 0.190476, 0.273587, 0.301226, 0.197949])
    close_to(col(ind.finish(ind.obv(b)), "obv"), [0, 200, 50, 350, 350, 250])
    close_to(col(ind.finish(ind.atr(b, 3)), "atr"),
             [1, 1.166667, 1.111111, 1.407407, 1.271605, 1.347737])
    assert col(ind.finish(ind.direction_label(b)), "direction") == [1, 0, 1, 0, 0, 0]


def plain_ewm(xs, a, seed_index=0):
    out, y = [], None
    for i, x in enumerate(xs):
        if i < seed_index or x is None:
            out.append(y)
            continue
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


@pytest.mark.parametrize("n_rows,step", [(700, 1), (3000, 1), (1200, 3)])
def test_blocked_scan_equals_recursion(spark, n_rows, step):
    rnd = random.Random(n_rows)
    closes = [100.0]
    for _ in range(n_rows - 1):
        closes.append(max(1.0, closes[-1] * (1 + rnd.gauss(0, 0.02))))
    b = bars_frame(spark, closes, step_days=step)
    out = ind.finish(ind.macd(ind.ema(b)))
    got = out.orderBy("date").collect()
    for n in (9, 21, 50):
        want = plain_ewm(closes, 2 / (n + 1))
        for r, w in zip(got, want):
            assert math.isclose(r[f"ema_{n}"], w, rel_tol=1e-11)
    line = [a - b for a, b in zip(plain_ewm(closes, 2 / 13), plain_ewm(closes, 2 / 27))]
    sig = plain_ewm(line, 0.2)
    for r, w in zip(got, sig):
        assert abs(r["macd_signal"] - w) < 1e-9


def test_rsi_never_falling_is_null(spark):
    b = bars_frame(spark, list(range(1, 40)))
    assert all(v is None for v in col(ind.finish(ind.rsi_wilder(b)), "rsi"))
    panel = ind.indicator_panel(b)
    assert panel.count() == 0


def test_zero_volumes_give_null_ratio(spark):
    vols = [100] * 5 + [0] * 10 + [100] * 5
    b = bars_frame(spark, [10 + (i % 3) for i in range(20)], vols)
    r = col(ind.finish(ind.volume_ratio(b)), "volume_ratio")
    assert r[14] is None and r[13] is not None


def test_sixty_bars_give_forty_panel_rows(spark):
    closes = [10 + math.sin(i) for i in range(60)]
    assert ind.indicator_panel(bars_frame(spark, closes)).count() == 40


def test_tickers_do_not_affect_each_other(spark):
    a = bars_frame(spark, [10 + math.sin(i) for i in range(80)], ticker="A")
    b = bars_frame(spark, [50 + math.cos(i) for i in range(80)], ticker="B")
    alone = {r["date"]: r["ema_9"] for r in ind.finish(ind.ema(a)).collect()}
    both = ind.finish(ind.ema(a.unionByName(b))).filter("ticker = 'A'").collect()
    for r in both:
        assert abs(alone[r["date"]] - r["ema_9"]) < 1e-12


def test_latest_tick_needs_enough_bars(spark):
    start = dt.date(2025, 10, 1)
    b45 = bars_frame(spark, [10 + math.sin(i) for i in range(45)], ticker="A", start=start)
    b46 = bars_frame(spark, [10 + math.sin(i) for i in range(46)], ticker="B", start=start)
    out = ind.latest_tick(b45.unionByName(b46), as_of="2025-11-20").collect()
    assert [r["ticker"] for r in out] == ["B"]
