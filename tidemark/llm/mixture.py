"""Mix sources to target weights by apportioning equal blocks of words.

The words of the mix are dealt out in blocks by the Sainte-Laguë method: the
next block goes to whoever has the highest quotient of target to twice the
blocks held plus one.  Sources get their blocks this way, and the shards of each
source get the source's.  A shard's documents stand in a seeded order, and its
quota is taken from a seeded block onwards, around the end and again from the
start if the quota exceeds the shard.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read, written

PLANNED = ("size", "source_size", "target", "taken", "repeats", "parts")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Target words of each source, from ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the words of all.  No target exceeds ``most_repeats`` times its source:
    sources are looked at from the one that reaches its limit first, and the
    share for each unit of weight is worked out over those that do not.  There is
    one row per source of the mix here, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", "weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    most = F.col("source_size") * most_repeats
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("fills_at", most / F.col("weight")).withColumn("share", share)
            .withColumn("share", F.max(F.when(F.col("share") <= F.col("fills_at"), F.col("share")))
                        .over(everything))
            .withColumn("target", F.least(most.cast("double"), F.col("share") * F.col("weight")))
            .select("source", "source_size", "target"))


def apportion(units: DataFrame, group: list[str], votes: str, seats: str, out: str) -> DataFrame:
    """Give each group's ``seats`` to its rows by highest quotient of ``votes``.

    A divisor a little too large gives most seats at once, never too many, and
    one a little too small bounds what a row can get, so only the few seats in
    between are ranked.  Equal quotients go to the larger vote, then to the row
    that comes first by ``unit``.
    """
    whole = Window.partitionBy(*group)
    total, rows = F.sum(votes).over(whole), F.count("*").over(whole)
    at_most = lambda seats_dealt: F.coalesce(F.floor(
        F.try_divide(F.col(votes) * seats_dealt, total) + 0.5), F.lit(0))
    bounded = (units.withColumn("sure", F.greatest(F.lit(0), at_most(F.col(seats) - rows / 2 - 1e-6)))
               .withColumn("most", F.when(F.col(votes) > 0, at_most(F.col(seats) + rows / 2) + 1)
                           .otherwise(F.lit(0)))
               .withColumn("left", F.col(seats) - F.sum("sure").over(whole)))
    claims = bounded.withColumn("claim", F.explode_outer(F.when(
        F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))))
    quotient = F.col(votes) / (2 * F.col("claim") - 1)
    order = whole.orderBy(quotient.desc_nulls_last(), F.col(votes).desc(), "unit")
    won = (F.row_number().over(order) <= F.col("left")) & F.col("claim").isNotNull()
    return (claims.withColumn("won", won.cast("long")).groupBy(*units.columns)
            .agg((F.first("sure") + F.sum("won")).cast("long").alias(out)))


def plan(docs: DataFrame, size: Column, seed: int = 0, block: int = 64, shard_words: int = 1 << 15,
         most_shards: int = 1 << 17, most_repeats: int = 3) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has ``doc_id`` and ``source``; ``size`` counts a document's words.
    Adds ``size``, ``source_size``, ``target``, ``taken``, and the parts taken:
    ``repeats`` whole copies, then the word ranges ``parts``; these replace columns
    of the same names.  All rows stay;
    repeated rows count as documents of their own, empty ones take nothing.
    Shards hold about ``shard_words``, or more if there would be more than
    ``most_shards``.  The same rows and seed give the same plan.  The quotas of the
    sources are written first, so the planner knows their size and sends them to the
    documents if they are few, rather than bring a source's documents together.
    """
    sized = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"), size.alias("size"))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), most_repeats)
    everything = Window.partitionBy(F.lit(0))
    words = F.sum("source_size").over(everything)
    shard_size = F.greatest(F.lit(float(shard_words)), words / most_shards)
    quotas = written(apportion(
        sources.withColumn("blocks", F.round(words / block).cast("long"))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_size)))
        .withColumn("unit", F.coalesce(F.hash("source"), F.lit(0))).withColumn("all", F.lit(0)),
        ["all"], "target", "blocks", "quota").select(
            "source", "source_size", "target", "shards", "quota"), "source-quotas")
    dealt = (sized.withColumn("same", F.struct("source"))
             .join(quotas.withColumn("same", F.struct("source")).drop("source"), "same")
             .withColumn("unit", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))))
    shards = apportion(
        dealt.groupBy("same", "unit", "quota").agg(F.sum("size").alias("shard_size")),
        ["same"], "shard_size", "quota", "shard_quota").drop("quota")
    order = Window.partitionBy("same", "unit").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    taken = F.least(F.col("shard_quota") * block, F.col("shard_size") * most_repeats)
    first = block * F.pmod(F.xxhash64(F.lit(seed + 2), "same", "unit"),
                           F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block)))
    placed = (dealt.join(shards, ["same", "unit"])
              .withColumn("at", F.sum("size").over(order) - F.col("size"))
              .withColumn("repeats", F.coalesce(F.floor(F.try_divide(taken, "shard_size")), F.lit(0)))
              .withColumn("rest", taken - F.col("repeats") * F.col("shard_size"))
              .withColumn("from", first))
    part = lambda start: F.struct(
        F.greatest(F.lit(0), start - F.col("at")).cast("long").alias("start"),
        F.least(F.col("size"), start + F.col("rest") - F.col("at")).cast("long").alias("end"))
    parts = F.filter(F.array(part(F.col("from")), part(F.col("from") - F.col("shard_size"))),
                     lambda p: p["end"] > p["start"])
    return (placed.withColumn("parts", parts)
            .withColumn("taken", (F.col("repeats") * F.col("size") + F.aggregate(
                "parts", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])).cast("long"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in PLANNED), *PLANNED))


def mixed_texts(planned: DataFrame) -> DataFrame:
    """The mix itself: a row for every whole copy and every part of a document.

    Parts keep the white space between their words.
    """
    text = F.col("text")
    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    copies = F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")),
                            F.col("repeats").cast("int"))
    part = F.col("part")
    cut = F.array_join(F.slice(words, (part["start"] + 1 + lead).cast("int"),
                               (part["end"] - part["start"]).cast("int")), "")
    return (planned.withColumn("part", F.explode(F.concat(copies, "parts")))
            .withColumn("text", F.when(part["end"] - part["start"] == F.col("size"), text).otherwise(cut)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    docs = read(spark, data_dir, "documents")
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return plan(counted, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")
