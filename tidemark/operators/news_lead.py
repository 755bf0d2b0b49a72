"""Does news sentiment move with a day's return, or ahead of later ones?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div


def sentiment_lead(bars: DataFrame, daily: DataFrame, lags: int = 5, min_pairs: int = 30) -> DataFrame:
    """Correlation per ticker of a session's score with the return ``lag`` bars on.

    ``daily`` has ``ticker, date, lexicon_score``.  A score counts for the first bar
    on or after its date, together with others that fall there; scores after the
    last bar have none.
    """
    ordered = Window.partitionBy("ticker").orderBy("date")
    change = safe_div(F.col("close"), F.lag("close").over(ordered)) - 1
    rows = (bars.select("ticker", "date", F.col("date").alias("bar"), change.alias("change"))
            .unionByName(daily.select("ticker", "date", F.col("lexicon_score").alias("score")),
                         allowMissingColumns=True))
    from_here_on = Window.partitionBy("ticker").orderBy(F.desc("date")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    sessions = (rows.withColumn("session", F.min("bar").over(from_here_on))
                .filter("session IS NOT NULL").groupBy("ticker", "session")
                .agg(F.avg("score").alias("score"), F.max("change").alias("change")))
    later = Window.partitionBy("ticker").orderBy("session")
    pairs = (sessions.withColumn("changes", F.array(*[F.lead("change", k).over(later)
                                                      for k in range(lags + 1)]))
             .filter("score IS NOT NULL")
             .select("ticker", "score", F.posexplode("changes").alias("lag", "change"))
             .filter("change IS NOT NULL"))
    varies = (F.min("score") < F.max("score")) & (F.min("change") < F.max("change"))
    spread = F.stddev_pop("score") * F.stddev_pop("change")
    return (pairs.groupBy("ticker", "lag")
            .agg(F.count("*").alias("pairs"),
                 F.when(varies, safe_div(F.covar_pop("score", "change"), spread)).alias("correlation"))
            .filter(F.col("pairs") >= min_pairs))
