"""tidemark: market time-series and news analytics as Spark DataFrame jobs.

Daily price bars, news fetches and a live tick feed become technical
indicators, sentiment scores, model-ready features, forecasts, metrics and
drift reports.  Every operator is a ``DataFrame -> DataFrame`` function built
from the public PySpark API, so Catalyst plans it and the work spreads over
the cluster by ticker, date or message key.

Subpackages
-----------
sources    readers and writers for landed tables (bars, news, ticks, stores)
functions  column expressions shared by the operators (text, rounding, JSON)
operators  indicators, sentiment, features, metrics, serving, drift, models
streaming  Structured Streaming jobs over the tick topic
plans      whole jobs that wire sources, operators and sinks together
"""

__version__ = "0.1.0"
