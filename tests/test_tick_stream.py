"""The state of the tick stream over partitions, restarts and silence."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.plans import stream_jobs
from tidemark.plans.stream_jobs import latest_sink, sentiment_sink, tick_drift
from tidemark.sources.ticks import parse_ticks

NOON = dt.datetime(2025, 3, 3, 12)
TOPIC = "partition int, msg_offset long, msg_key string, payload string, arrived_at timestamp_ntz"


def tick(partition, offset, ticker, close, headlines=()):
    """A message made up for the test."""
    payload = {"ticker": ticker, "date": "2025-03-03", "close": close, "headlines": list(headlines),
               "ingested_at": f"2025-03-03T12:00:{offset % 60:02d}"}
    return partition, offset, ticker, json.dumps(payload), NOON + dt.timedelta(seconds=offset)


class TickerState:
    """Stands in for the state that Spark hands to one ticker's step."""

    def __init__(self):
        self.kept, self.hasTimedOut = None, False

    exists = property(lambda self: self.kept is not None)
    get = property(lambda self: self.kept)

    def update(self, new):
        self.kept = new

    def remove(self):
        self.kept = None

    def setTimeoutDuration(self, ms):
        self.timer = ms


def test_equal_offsets_of_two_partitions_are_two_ticks(spark, tmp_path):
    lexicon = spark.createDataFrame([("good", 1.0, "word"), ("bad", -1.0, "word")],
                                    "term string, valence double, kind string")
    messages = spark.createDataFrame(
        [tick(0, 1, "A", 1.0, ["good day"]), tick(1, 1, "B", 2.0, ["bad day", "day"]),
         tick(1, 2, "B", 3.0)], TOPIC)
    sentiment_sink(lexicon)(parse_ticks(messages), 0, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/sentiment").collect()
    assert sorted((r.partition, r.msg_offset, r.ticker, r.n_headlines) for r in rows) == [
        (0, 1, "A", 1), (1, 1, "B", 2), (1, 2, "B", 0)]
    assert {r.ticker: r.sentiment > 0 for r in rows if r.n_headlines} == {"A": True, "B": False}


def test_a_filter_on_the_reason_does_not_parse_again(spark, tmp_path):
    spark.createDataFrame([tick(0, 1, "A", 1.0)], TOPIC).write.parquet(str(tmp_path / "topic"))
    valid = parse_ticks(spark.read.parquet(str(tmp_path / "topic"))).filter("reason IS NULL")
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(payload") == 1 and valid.count() == 1


def test_numbers_read_together_take_no_text_and_are_read_once(spark, tmp_path):
    # Payloads made up for the test.
    sent = [{"rsi": "NaN", "macd": "1.5", "high": True, "low": [2.0], "bb_width": 3, "volatility_10d": -0.5},
            {"rsi": 1e300, "macd": 0.1 + 0.2, "high": 2**70, "low": None, "bb_width": "", "volatility_10d": {}}]
    base = {"ticker": "A", "date": "2025-03-03", "close": 1.0, "ingested_at": "2025-03-03T12:00:00"}
    rows = [(0, i, "A", json.dumps(base | fields), NOON) for i, fields in enumerate(sent)]
    spark.createDataFrame(rows, TOPIC).write.parquet(f"{tmp_path}/topic")
    ticks = parse_ticks(spark.read.parquet(f"{tmp_path}/topic")).filter("reason IS NULL")
    assert [[r[c] for c in sent[0]] for r in ticks.orderBy("msg_offset").collect()] == [
        [None, None, None, None, 3.0, -0.5], [1e300, 0.1 + 0.2, float(2**70), None, None, None]]
    plan = ticks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_the_latest_table_scores_only_the_newest_tick_of_each_ticker(spark, tmp_path, monkeypatch):
    lexicon = spark.createDataFrame([("good", 1.0, "word")], "term string, valence double, kind string")
    messages = [tick(0, i, "AB"[i % 2], float(i), ["good"] if i > 7 else ["day"]) for i in range(10)]
    score, scored = stream_jobs.sen.score_lists, []
    monkeypatch.setattr(stream_jobs.sen, "score_lists",
                        lambda df, *rest, **named: scored.append(df.count()) or score(df, *rest, **named))
    latest_sink(lexicon)(parse_ticks(spark.createDataFrame(messages, TOPIC)), 0, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/latest/v=1").collect()
    assert sorted((r.ticker, r.msg_offset, r.close, r.sentiment) for r in rows) == [
        ("A", 8, 8.0, 1.0), ("B", 9, 9.0, 1.0)]
    assert scored == [2]


def test_drift_statistics_read_the_ticks_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(i):
        read.add(1)
        return float(i % 7)

    value = F.udf(count, "double").asNondeterministic()  # else a filter on it would call it again

    def sample(ticker, n):
        return spark.range(n).select(F.lit(ticker).alias("ticker"), F.lit("close").alias("feature"), "id")

    ticks = sample("A", 20).union(sample("B", 19)).select("ticker", "feature", value("id").alias("value"))
    bars = sample("A", 30).union(sample("B", 30)).withColumn("value", F.col("id").cast("double")).drop("id")
    assert [(r.ticker, r.n_ref, r.n_cur) for r in tick_drift(bars, ticks).collect()] == [("A", 30, 20)]
    assert read.value == 39
