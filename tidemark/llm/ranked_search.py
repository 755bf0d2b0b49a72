"""Ranked search for texts in documents, over an index ordered by document length.

A term counts less in a long document, through a whole number, the document's
normaliser.  The index groups documents of equal normaliser into strata.  Within
a stratum a term's share of a score depends on its frequency alone and is worked
out once per frequency, and the highest frequencies give a bound on all scores
of the stratum.  Strata are visited from high to low bounds and passed over once
an item has enough better documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read, written
from tidemark.llm.shingles import portions
from tidemark.llm.words import LOWER, cut, joined

# Letters, digits and everything beyond ASCII.
IN_TERM = np.array([k > 127 or chr(k).isalnum() for k in range(256)])


def terms_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The terms of some texts and the number of the text that each is in."""
    data, starts = joined(texts)
    return cut(LOWER[data], starts, IN_TERM[data])


def counted_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document with any term: its number of terms, and how often it holds
    those of ``terms``, as two arrays."""
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n long, terms array<int>, counts array<int>"

    def count(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in portions(texts):
                words, owner = terms_of(texts[start:end])
                n = np.bincount(owner, minlength=end - start)
                number = pc.index_in(words, terms)
                known = number.is_valid().to_numpy(zero_copy_only=False)
                pairs, counts = np.unique(owner[known] * len(terms) + number.drop_null().to_numpy(),
                                          return_counts=True)
                borders = np.searchsorted(pairs, np.arange(end - start + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(borders, values.astype(np.int32))
                         for values in (pairs % max(len(terms), 1), counts)]
                table = pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.array(n), *lists],
                    ["doc_id", "n", "terms", "counts"])
                yield table.filter(pa.array(n > 0))

    return docs.mapInArrow(count, schema)


def stratified(counted: DataFrame, documents: int, length: int) -> DataFrame:
    """Documents in order of their normaliser, which is 100 at mean length.

    A common normaliser is split over partitions by document.
    """
    m = F.expr(f"50 + (50 * n * {documents}L) div {length}L").cast("long")
    return (counted.withColumn("m", m).repartitionByRange("m", F.xxhash64("doc_id"))
            .sortWithinPartitions("m"))


class Ranking:
    """The best documents of every item among those seen so far."""

    def __init__(self, items: int, kept: int):
        self.kept = kept
        self.needed = np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in
                            ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        lowest = place == self.kept - 1
        self.needed[item[lowest]] = score[lowest]
        best = place < self.kept
        self.item, self.doc, self.score = item[best], doc[best], score[best]


def grouped_max(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups and the largest value of each."""
    order = np.argsort(group, kind="stable")
    at = np.flatnonzero(np.diff(group[order], prepend=-1))
    return group[order][at], np.maximum.reduceat(values[order], at) if len(at) else values[:0]


class Scorer:
    """Scores of documents for a block of items, each a set of weighted terms."""

    def __init__(self, uses: list[np.ndarray], weights: np.ndarray):
        item = np.repeat(np.arange(len(uses)), [len(terms) for terms in uses])
        term = np.concatenate([*uses, np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.items, self.weights = len(uses), weights
        self.item = item[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def scores(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, m: np.ndarray,
               rows: int) -> np.ndarray:
        """The score of each row for each item, from its term counts.

        Sums stay below 2^53, so doubles hold them exactly.
        """
        impact = self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * m))
        users = self.first[term + 1] - self.first[term]
        begin = np.repeat(self.first[term] - np.cumsum(users) + users, users)
        item = self.item[begin + np.arange(len(begin))]
        total = np.bincount(np.repeat(row, users) * self.items + item,
                            weights=np.repeat(impact, users), minlength=rows * self.items)
        return total.astype(np.int64).reshape(rows, self.items)


def visit(scorer: Scorer, best: Ranking, docs: np.ndarray, m: np.ndarray, borders: np.ndarray,
          term: np.ndarray, count: np.ndarray, at_once: int = 256) -> None:
    """Rank documents in order of ``m``, the most promising strata first."""
    starts = np.flatnonzero(np.diff(m, prepend=-1))
    starts = np.unique(np.concatenate([starts, np.arange(0, len(m), at_once)]))
    ends = np.append(starts[1:], len(m))
    row = np.repeat(np.arange(len(m)), np.diff(borders))
    stratum = np.searchsorted(starts, row, side="right") - 1
    pairs, highest = grouped_max(stratum * len(scorer.weights) + term, count)
    within, kind = np.divmod(pairs, len(scorer.weights))
    bounds = scorer.scores(within, kind, highest, m[starts[within]], len(starts))
    for k in np.argsort(-bounds.max(axis=1), kind="stable"):
        wanted = bounds[k] >= best.needed
        if wanted.any():
            a, b = starts[k], ends[k]
            part = slice(borders[a], borders[b])
            scores = scorer.scores(row[part] - a, term[part], count[part], m[row[part]], b - a)
            doc, item = np.nonzero((scores >= best.needed) & wanted)
            best.add(item, docs[a + doc], scores[doc, item])


def search(docs: DataFrame, items: DataFrame, kept: int = 50, block: int = 1000) -> DataFrame:
    """The ``kept`` best documents for each item, from all documents.

    ``docs`` has a whole-number ``doc_id`` and a ``text``, ``items`` an ``item_id``
    and a ``text``; other columns are ignored.  Terms are runs of letters, digits
    and characters beyond ASCII, with A-Z in lower case.  Null texts have none.
    Documents without an item's terms are not ranked for it, so an item may have
    fewer rows or none.  Equal scores rank by ``doc_id``.  Each row of ``docs`` is
    a document of its own, rows without an id are left out, and items equal in id
    and text are taken once.

    Items are searched in blocks of about ``block``, each with its own index of the terms
    that the block uses, so a task holds one block and one batch of documents.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    asked = items.select("item_id", "text").dropna().distinct()
    place = F.row_number().over(Window.partitionBy("part").orderBy("item_id", "text"))
    parts = max(-(-asked.count() // block), 1)
    numbered = written(asked.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
                       .withColumn("place", place - 1), "items")
    return reduce(DataFrame.unionByName, [ranked(texts, numbered.filter(F.col("part") == k), kept)
                                          for k in range(parts)])


def ranked(texts: DataFrame, items: DataFrame, kept: int) -> DataFrame:
    """The best documents for one block of items."""
    asked = items.orderBy("place").select("text").toPandas()["text"].tolist()
    words, owner = terms_of(asked)
    coded = words.dictionary_encode()
    terms, number = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    uses = [np.unique(number[owner == k]) for k in range(len(asked))]

    counted = written(counted_terms(texts, terms), "counted-terms")
    size = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    documents, length = size["documents"], max(size["length"] or 0, 1)
    holders = np.zeros(len(terms), np.int64)
    for term, docs in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = docs
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)

    def best_of_part(batches):
        scorer, best = Scorer(uses, weights), Ranking(len(uses), kept)
        for batch in batches:
            if batch.num_rows and len(terms):
                lists = batch.column("terms")
                visit(scorer, best, batch.column("doc_id").to_numpy(), batch.column("m").to_numpy(),
                      lists.offsets.to_numpy() - lists.offsets[0].as_py(),
                      lists.flatten().to_numpy().astype(np.int64),
                      batch.column("counts").flatten().to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.doc, best.score)],
                                         ["place", "doc_id", "score"])

    top = stratified(counted, documents, length).mapInArrow(
        best_of_part, "place long, doc_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return (top.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= kept)
            .join(items.select("item_id", "place"), "place")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each item of the benchmark."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
