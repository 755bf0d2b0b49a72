"""Minute bars per ticker, kept up to date by the live tick stream.

Each micro-batch lands its priced ticks by day and then rebuilds the bars of the
days it touched from all ticks landed for them.  A tick that comes days late thus
corrects its own minute, and a copy of a message, which carries the same time, is
found among the ticks of that minute.  A batch that runs again after a failure
writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import fs, store
from tidemark.sources.ticks import parse_ticks
from tidemark.streaming.ticks import read_tick_source

TICKS = ("msg_offset long, ticker string, ingested_at timestamp, close double, whole_volume long, "
         "copy long, batch int, day date")
BARS = ("ticker string, minute timestamp, open double, high double, low double, close double, "
        "ticks long, day_volume long, day date")


def priced_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks with a close above 0; a volume that is no JSON integer is NULL."""
    whole = F.expr("CASE WHEN schema_of_variant(sent_volume) = 'BIGINT' "
                   "THEN try_variant_get(sent_volume, '$', 'bigint') END")
    return (parse_ticks(messages, as_sent=("volume",)).filter("reason IS NULL AND close > 0")
            .select("msg_offset", "ticker", "ingested_at", "close", whole.alias("whole_volume"),
                    F.xxhash64("payload").alias("copy"), F.to_date("ingested_at").alias("day")))


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Bars from priced ticks; of copies the one with the smallest offset counts."""
    minute = F.date_trunc("minute", "ingested_at").alias("minute")
    once = ticks.groupBy("day", "ticker", minute, "ingested_at", "copy").agg(
        F.min("msg_offset").alias("msg_offset"), F.first("close").alias("close"),
        F.first("whole_volume").alias("whole_volume"))
    order = F.struct("ingested_at", "msg_offset")
    return once.groupBy("day", "ticker", "minute").agg(
        F.min_by("close", order).alias("open"), F.max("close").alias("high"),
        F.min("close").alias("low"), F.max_by("close", order).alias("last"),
        F.count("*").alias("ticks"), F.max_by("whole_volume", order).alias("day_volume")
    ).select("ticker", "minute", "open", "high", "low", F.col("last").alias("close"), "ticks",
             "day_volume", "day")


def stream_minute_bars(spark: SparkSession, source: str, out_dir: str, max_bytes_per_trigger: int = 16 << 30
                       ) -> DataFrame:
    """Bring the bars under ``out_dir`` up to date with the topic and return them."""
    landed, bars = f"{out_dir}/priced", f"{out_dir}/bars"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        store.append(priced_ticks(batch).repartition("day", F.pmod("msg_offset", F.lit(8))), landed,
                     batch_id, by="day")
        ticks = session.read.schema(TICKS).parquet(landed)
        days = [row.day for row in ticks.filter(F.col("batch") == batch_id).select("day").distinct()
                .collect()]  # calendar days of one batch
        (minute_bars(ticks.filter(F.col("day").isin(days))).repartition("day", "ticker")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(bars))

    query = (read_tick_source(spark, source, max_bytes_per_trigger).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint/minute_bars")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not fs.exists(bars, spark):
        return spark.createDataFrame([], BARS).drop("day")
    return spark.read.schema(BARS).parquet(bars).drop("day")
