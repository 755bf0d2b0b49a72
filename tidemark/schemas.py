"""Declared schemas of the landed tables and of the tables the jobs write.

Every reader passes one of these, so a changed feed fails loudly instead of
drifting through schema inference.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


UNIVERSE = _s(("ticker", StringType()), ("company", StringType()),
              ("asset_class", StringType()), ("exchange", StringType()),
              ("currency", StringType()), ("listed_on", DateType()),
              ("delisted_on", DateType()))

PRICE_BARS = _s(("ticker", StringType()), ("bar_time", TimestampNTZType()),
                ("open", DoubleType()), ("high", DoubleType()),
                ("low", DoubleType()), ("close", DoubleType()),
                ("volume", LongType()), ("fetched_at", TimestampNTZType()))

NEWS_CONTENT = _s(("title", StringType()), ("pub_date", TimestampNTZType()),
                  ("provider", StringType()))

NEWS_FETCHES = _s(("fetch_id", LongType()), ("ticker", StringType()),
                  ("fetched_at", TimestampNTZType()),
                  ("news", ArrayType(_s(("content", NEWS_CONTENT)))))

TICK_MESSAGES = _s(("msg_offset", LongType()), ("msg_key", StringType()),
                   ("payload", StringType()),
                   ("arrived_at", TimestampNTZType()))

SENTIMENT_LEXICON = _s(("term", StringType()), ("valence", DoubleType()),
                       ("kind", StringType()))

HEADLINE_LABELS = _s(("label_id", LongType()), ("title", StringType()),
                     ("label", StringType()))

MODEL_FORECASTS = _s(("model", StringType()), ("task", StringType()),
                     ("ticker", StringType()), ("target_date", DateType()),
                     ("actual", DoubleType()), ("predicted", DoubleType()),
                     ("run_id", StringType()),
                     ("produced_at", TimestampNTZType()))

PREDICTION_STORE = _s(("ticker", StringType()), ("date", DateType()),
                      ("predicted_close", DecimalType(12, 4)),
                      ("actual_close", DecimalType(12, 4)),
                      ("sentiment_score", DecimalType(8, 6)),
                      ("model_used", StringType()),
                      ("created_at", TimestampNTZType()),
                      ("updated_at", TimestampNTZType()))

LOOKUP_REQUESTS = _s(("request_id", LongType()), ("ticker", StringType()),
                     ("date", DateType()),
                     ("requested_at", TimestampNTZType()))

WIRE_HEADLINES = _s(("item_id", LongType()), ("ticker", StringType()),
                    ("published_at", TimestampNTZType()), ("outlet", StringType()),
                    ("title", StringType()))

TABLES = {
    "universe": UNIVERSE,
    "price_bars": PRICE_BARS,
    "news_fetches": NEWS_FETCHES,
    "tick_messages": TICK_MESSAGES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "headline_labels": HEADLINE_LABELS,
    "model_forecasts": MODEL_FORECASTS,
    "prediction_store": PREDICTION_STORE,
    "lookup_requests": LOOKUP_REQUESTS,
    "wire_headlines": WIRE_HEADLINES,
}

# Clean daily bars, the key (ticker, date).
BARS = _s(("ticker", StringType()), ("date", DateType()),
          ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
          ("close", DoubleType()), ("volume", LongType()))

# Parsed tick payload fields; numbers are checked for their JSON type.
TICK_FIELDS_NUMERIC = ["open", "high", "low", "close", "volume", "rsi", "macd",
                       "bb_width", "price_change_1d", "volatility_10d"]

PREDICTIONS = PREDICTION_STORE

MODEL_METRICS = _s(("model_name", StringType()), ("ticker", StringType()),
                   ("mae", DecimalType(12, 4)), ("mape", DecimalType(10, 8)),
                   ("rmse", DecimalType(12, 4)),
                   ("dir_accuracy", DecimalType(6, 4)),
                   ("trained_at", TimestampNTZType()))

DRIFT_REPORTS = _s(("ticker", StringType()), ("report_date", DateType()),
                   ("drift_detected", BooleanType()),
                   ("drift_fraction", DecimalType(6, 4)),
                   ("emergency_retrain_triggered", BooleanType()),
                   ("report_url", StringType()),
                   ("created_at", TimestampNTZType()))

SEQUENCE_ROW = _s(("ticker", StringType()), ("date", DateType()),
                  ("x", ArrayType(ArrayType(DoubleType()))), ("y", DoubleType()))
