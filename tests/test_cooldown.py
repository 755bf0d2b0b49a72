"""The distributed cooldown equals a sequential greedy scan."""

import datetime as dt
import random

from tidemark.streaming.cooldown import apply_cooldown

SCHEMA = "ticker string, check_offset long, checked_at timestamp, drift_share double"


def greedy(events, hours):
    last, out = None, {}
    for ticker, off, t, _ in sorted(events, key=lambda e: (e[2], e[1], e[0])):
        ok = last is None or t - last >= dt.timedelta(hours=hours)
        out[(ticker, off)] = ok
        if ok:
            last = t
    return out


def run(spark, events, hours=6.0):
    df = spark.createDataFrame(events, SCHEMA)
    return {(r["ticker"], r["check_offset"]): r["passed"]
            for r in apply_cooldown(df, hours).collect()}


def test_edges(spark):
    t0 = dt.datetime(2025, 7, 1, 9, 0)
    h = dt.timedelta(hours=1)
    events = [
        ("A", 100, t0, 0.5),
        ("B", 101, t0, 0.4),             # same instant: ordered by offset, blocked
        ("A", 200, t0 + 5 * h, 0.3),     # inside the cooldown
        ("C", 300, t0 + 6 * h, 0.9),     # exactly one cooldown later: passes
        ("A", 400, t0 + 11 * h, 0.3),    # 5 h after the last pass: blocked
        ("B", 500, t0 + 12 * h, 0.3),    # 6 h after the last pass: passes
    ]
    assert run(spark, events) == greedy(events, 6.0)
    assert run(spark, events)[("C", 300)] is True


def test_random_against_scan(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 7, 1)
    events = []
    for i in range(300):
        t = t0 + dt.timedelta(minutes=rnd.choice([0, 30, 90, 360, 720]) * rnd.randint(0, 40))
        events.append((rnd.choice("ABCDE"), i, t, rnd.random()))
    assert run(spark, events) == greedy(events, 6.0)


def test_empty(spark):
    assert run(spark, []) == {}
