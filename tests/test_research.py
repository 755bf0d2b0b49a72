"""Laws of the streamed minute bars and the monthly promotion rounds."""

from pyspark.sql import functions as F
from tidemark.sources.tables import read_table
from tidemark.streaming.minute_bars import minute_bars, priced_ticks, stream_minute_bars


def test_late_ticks_and_copies_after_a_restart_correct_written_bars(spark, small_dir, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    messages = read_table(spark, small_dir, "tick_messages").filter("msg_offset % 7 = 0")
    late = F.pmod(F.xxhash64("msg_offset"), F.lit(3)) == 0
    messages.filter(~late).write.parquet(f"{topic}/1")
    first = stream_minute_bars(spark, f"{topic}/*", out).collect()
    again = messages.filter(~late).withColumn("msg_offset", F.col("msg_offset") + 10**9)
    messages.filter(late).unionByName(again).write.parquet(f"{topic}/2")
    second = stream_minute_bars(spark, f"{topic}/*", out).collect()
    whole = minute_bars(priced_ticks(messages)).drop("day").collect()
    assert sorted(second) == sorted(whole)
    assert sorted(first) != sorted(second)
