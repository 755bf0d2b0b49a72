"""Costly steps run once per message or row, and parts stay of bounded size."""

from pyspark.sql import functions as F

from tidemark.operators import models as mdl
from tidemark.sources.tables import read_table
from tidemark.streaming.minute_bars import priced_ticks


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_minute_bars_parse_each_payload_once(spark, small_dir, capsys):
    bars = priced_ticks(read_table(spark, small_dir, "tick_messages"))
    assert plan(bars, capsys).count("parseJson") == 1


def test_training_rows_come_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(mdl, "TASK_ROWS", 10)
    rows = spark.range(1000).select(F.lit("T").alias("ticker"), F.col("id").alias("date"))
    assert mdl._spread(rows).rdd.getNumPartitions() == 100
