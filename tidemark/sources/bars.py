"""Daily price bars: validate, de-duplicate revisions, store per ticker.

The market-data feed lands one row per fetch of a bar.  A bar can arrive
twice as an exact copy or again later with a revised close; the latest fetch
is the correct one.  Cleaning is one hash aggregation on ``(ticker, date)``
with a partial (map-side) ``max_by``, so repeated copies collapse before the
shuffle and no key needs more than one row of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import nan_to_null
from tidemark.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def _with_reason(raw: DataFrame) -> DataFrame:
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
              for c in PRICE_COLUMNS + ["volume"]]
    checks += [F.when(F.isnan(c), F.lit(f"nan_{c}")) for c in PRICE_COLUMNS]
    return raw.withColumn("reason", F.coalesce(*checks))


def bar_rejects(raw: DataFrame) -> DataFrame:
    """Fetched rows with a missing or NaN price or volume, with the reason."""
    return (_with_reason(raw).filter(F.col("reason").isNotNull())
            .withColumn("date", F.to_date("bar_time")))


def complete_fetches(raw: DataFrame) -> DataFrame:
    """Fetched rows without a NULL or NaN price or volume, with their ``date``."""
    return raw.where(" AND ".join(
        [f"{c} IS NOT NULL AND NOT isnan({c})" for c in PRICE_COLUMNS]
        + ["volume IS NOT NULL"])).withColumn("date", F.to_date("bar_time"))


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest complete fetch of each bar.

    ``date`` is the UTC date of ``bar_time``.  Rows with a NULL or NaN price
    or volume are left out (see :func:`bar_rejects`).  Among the remaining
    fetches of a bar the latest ``fetched_at`` wins, then the larger close;
    remaining ties (same fetch time and close) go to the larger volume, open,
    high and low, so the choice is deterministic.
    Zero closes and volumes are kept; the ticker is kept as stored.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume"]]),
                      F.struct("fetched_at", "close", "volume", "open", "high", "low"))
    return (complete_fetches(raw)
            .groupBy("ticker", "date").agg(latest.alias("b"))
            .select("ticker", "date", *[F.col(f"b.{c}").alias(c)
                                         for c in PRICE_COLUMNS + ["volume"]]))


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars straight from the landed ``price_bars`` table."""
    return clean_bars(read_table(spark, data_dir, "price_bars"))


def write_bars(bars: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a bar or feature table partitioned by ticker.

    Dynamic partition overwrite replaces only the tickers present in
    ``bars``, so per-ticker refreshes do not rewrite the whole store.  Rows
    are clustered by ticker before the write, so each ticker's folder gets
    files from as few tasks as possible.
    """
    (bars.repartition("ticker").sortWithinPartitions("ticker", "date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ticker").format(fmt).save(path))


def read_ticker(spark: SparkSession, path: str, ticker: str,
                schema: StructType) -> DataFrame:
    """One ticker's rows from a store written by :func:`write_bars`.

    ``schema`` declares every column, the ``ticker`` partition column
    included, so partition values are never type-inferred (a ticker such as
    ``0700`` stays a string).  The equality filter on the partition column
    prunes every other folder.  A ticker that was never written, or a store
    that does not exist yet, gives an empty result rather than an error.
    """
    from tidemark.sources import fs

    if not fs.exists(path, spark):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col("ticker") == F.lit(ticker))
