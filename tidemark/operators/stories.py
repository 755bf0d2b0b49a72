"""Near-duplicate headlines grouped into stories.

Wire services repeat and edit each other's headlines.  Two headlines of one
ticker tell the same story if they share at least seven tenths of the words in
their union; a story is everything that a chain of such pairs links.

Headlines with the same words are one node from the start, so word-for-word
copies are only counted.  Different ones are compared only if they share two of
their rarest words: the pairs found are exactly the similar ones, without
comparing a ticker's headlines with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import job_dir

WORD = r"[\p{L}\p{Nd}]+"


def word_set(title: Column) -> Column:
    """The different words of a title, lower-cased and in order; empty for NULL."""
    words = F.transform(F.regexp_extract_all(title, F.lit(WORD), F.lit(0)), F.lower)
    return F.coalesce(F.array_sort(F.array_distinct(words)), F.array().cast("array<string>"))


def _tenths(n: Column, tenths: int) -> Column:
    """The smallest whole number that is at least ``tenths`` tenths of ``n``."""
    return F.floor((n * tenths + 9) / 10).cast("int")


def _rare_pairs(texts: DataFrame, length: Column) -> DataFrame:
    """A row for each two of the first ``length`` words of every text."""
    first = texts.withColumn("first", F.slice("words", 1, F.least(length, "n")))
    one = first.select("*", F.posexplode("first").alias("at", "word_a"))
    return (one.withColumn("word_b", F.explode(F.expr("slice(first, at + 2, size(first))")))
            .drop("first", "at"))


def similar_texts(texts: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of texts with different word sets of one ``ticker``
    that share at least 0.7 of the words in their union.

    ``texts`` has ``id``, ``ticker`` and ``words``, no word set twice in a ticker.
    Words are put in order of rarity within the ticker.  Sets of n and m <= n
    words are similar if they share 7/17 of n + m words or more, which is at
    least 7/10 of n and 14/17 of m, and never fewer than two.  So the second
    word they share, in order of rarity, is among the first n - 7n/10 + 2 words
    of the longer and the first m - 14m/17 + 2 of the shorter.  A pair is
    reported by the first two words it shares, hence once.
    """
    each = texts.select("id", "ticker", F.explode("words").alias("word"))
    often = each.groupBy("ticker", "word").agg(F.count(F.lit(1)).alias("texts"))
    ordered = (each.join(often, ["ticker", "word"]).groupBy("id", "ticker")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "word"))).alias("words"))
               .select("id", "ticker", F.col("words.word").alias("words"), F.size("words").alias("n")))
    n = F.col("n")
    longer = _rare_pairs(ordered, n - _tenths(n, 7) + 2).alias("x")
    shorter = _rare_pairs(ordered, n - F.ceil(n * 14 / 17).cast("int") + 2).alias("y")
    common = F.array_intersect("x.words", "y.words")
    lengths = F.col("x.n") + F.col("y.n")
    return (longer.join(shorter, (F.col("x.ticker") == F.col("y.ticker"))
                        & (F.col("x.word_a") == F.col("y.word_a")) & (F.col("x.word_b") == F.col("y.word_b"))
                        & (F.col("y.n") >= _tenths(F.col("x.n"), 7))
                        & ((F.col("y.n") < F.col("x.n"))
                           | ((F.col("y.n") == F.col("x.n")) & (F.col("y.id") < F.col("x.id"))))
                        & (F.size(common) * 17 >= lengths * 7)
                        & (F.get(common, F.lit(0)) == F.col("x.word_a"))
                        & (F.get(common, F.lit(1)) == F.col("x.word_b")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def chained(links: DataFrame) -> DataFrame:
    """``node, class``: every linked node with the smallest node it is linked to
    by any chain of the links ``a, b``.

    In each round a node takes the smallest class among its neighbours' and then
    the class which that one has taken, so long chains shrink by half.  Rounds are
    written to the shared folder, which also cuts their lineage.
    """
    spark, root = links.sparkSession, job_dir(links.sparkSession, "chains")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.schema(table.schema).parquet(f"{root}/{name}")

    both = kept(links.select("a", "b").union(links.select("b", "a")), "links")
    classes = kept(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least("node", F.min("b")).alias("class")), "round=0")
    moved, step = True, 0
    while moved:
        step += 1
        near = (both.join(classes, both["b"] == classes["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("class").alias("near")))
        lower = classes.join(near, "node").select("node", F.col("class").alias("was"),
                                                  F.least("class", "near").alias("class"))
        beyond = classes.select(F.col("node").alias("class"), F.col("class").alias("beyond"))
        taken = kept(lower.join(beyond, "class", "left")
                     .select("node", "was", F.least("class", "beyond").alias("class")), f"round={step}")
        moved = not taken.filter("class <> was").isEmpty()
        classes = taken.select("node", "class")
    return classes


def group_stories(headlines: DataFrame) -> DataFrame:
    """Each headline with a word, its story and its weight in the ticker's day.

    ``headlines`` has ``item_id`` (unique), ``ticker``, ``published_at`` and
    ``title``.  A story is named by its smallest item; the headlines of a story
    on one date share a weight of 1.  Titles without a word are left out.
    """
    items = headlines.select(
        "item_id", "ticker", F.to_date("published_at").alias("date"),
        word_set(F.col("title")).alias("words")).filter(F.size("words") > 0)
    days = items.groupBy("ticker", "words", "date").agg(F.count(F.lit(1)).alias("items"),
                                                       F.min("item_id").alias("first"))
    path = f"{job_dir(headlines.sparkSession, 'stories')}/texts"
    (days.groupBy("ticker", "words").agg(F.min("first").alias("id"))).write.parquet(path)
    texts = headlines.sparkSession.read.parquet(path)
    classes = chained(similar_texts(texts)).withColumnRenamed("node", "id")
    named = texts.join(classes, "id", "left").select(
        "ticker", "words", F.coalesce("class", "id").alias("cluster_id"))
    told = days.join(named, ["ticker", "words"])
    per_day = told.groupBy("cluster_id", "date").agg(F.sum("items").alias("today"))
    sizes = per_day.groupBy("cluster_id").agg(F.sum("today").alias("cluster_size"))
    weights = per_day.join(sizes, "cluster_id").select(
        "cluster_id", "date", "cluster_size", (F.lit(1.0) / F.col("today")).alias("weight"))
    return (items.join(named, ["ticker", "words"]).join(weights, ["cluster_id", "date"])
            .select("item_id", "ticker", "date", "cluster_id", "cluster_size", "weight"))
