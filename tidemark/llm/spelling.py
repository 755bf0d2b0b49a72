"""Groups of spelling variants in a vocabulary.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Every word is a path in a trie, read forwards, and another in a trie of reversed
words.  Cutting it at a letter gives a node of each, and a near word passes
through the same two nodes: on both sides of another letter if one is replaced,
or side by side if one is left out.  So near words meet in a join on pairs of
node numbers, without comparing all words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, written
from tidemark.llm.shingles import BASE, MIX, mixed, powers

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """Every run of letters in the documents, A-Z in lower case, with its ``doc_id``."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER))


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """Where each word can be cut: its number, the node before the cut, the node
    behind it, whether the cut takes out a letter, and whether that letter is the
    first of several equal ones.

    A node's number follows from the letters that lead to it, so tasks number
    their words alike without sharing a trie.
    """
    sizes = np.array([len(word) for word in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    up, down = powers(BASE, len(letters) + 1), powers(pow(BASE, -1, 1 << 64), len(letters) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * up[:-1])])
    ends = np.cumsum(sizes)

    def node(begin, end):
        return mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64) * MIX)

    word = np.repeat(np.arange(len(words)), sizes + 1)
    at = np.arange(len(word)) - word
    before, behind = node((ends - sizes)[word], at), node(at, ends[word])
    inner = np.flatnonzero(at < ends[word])
    taken = letters[at[inner]]
    first = np.ones(len(inner), bool)
    first[1:] = (taken[1:] != taken[:-1]) | (word[inner][1:] != word[inner][:-1])
    return (np.concatenate([word, word[inner]]), np.concatenate([before, before[inner]]).view(np.int64),
            np.concatenate([behind, behind[inner + 1]]).view(np.int64),
            np.repeat([False, True], [len(word), len(inner)]),
            np.concatenate([np.zeros(len(word), bool), first]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions, as ``a`` and ``b``.

    ``vocabulary`` has a distinct ``word`` with a number ``id``.  At most one word
    per letter of the alphabet meets at a pair of nodes.
    """
    def cuts(batches):
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch[k:k + 1000]
                word, before, behind, taken, first = node_pairs(part["word"].tolist())
                yield pd.DataFrame({"id": part["id"].to_numpy()[word], "before": before, "behind": behind,
                                    "taken": taken, "first": first})

    cut = written(vocabulary.select("word", "id").mapInPandas(
        cuts, "id long, before long, behind long, taken boolean, first boolean"), "word-cuts")
    left = cut.filter("taken").select("before", "behind", "first", F.col("id").alias("a"))
    right = cut.select("before", "behind", "taken", F.col("id").alias("b"))
    met = left.join(right, ["before", "behind"]).filter("a != b and (taken or first)")
    both = F.when(F.col("taken"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return met.select(F.inline(both))


def followed(forms: DataFrame) -> DataFrame:
    """Where each chain of forms ends: ``word`` and ``root``, from ``word`` and ``form``."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(roots.join(beyond, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = steps.select("word", "root")
        if steps.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """The usual spelling of every word that occurs ``least_count`` times or more.

    ``words`` has one row per occurrence of a ``word``; nulls and words of fewer
    than ``least_letters`` letters are left out, other columns are ignored.  A
    word's ``form`` is its most frequent near word, if that is at least ``ratio``
    times as frequent as the word; equal counts go to the first in code-point
    order.  ``root`` is where the chain of forms ends, the word itself without one.
    Returns ``word``, ``form``, ``root``, the counts ``n`` and ``form_n``, and
    ``n_near``, the number of near words.
    """
    prepare(words.sparkSession)
    counts = (words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= least_count))
    vocabulary = written(counts.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    a = vocabulary.select(F.col("id").alias("a"), "word", "n")
    b = vocabulary.select(F.col("id").alias("b"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Different paths can share a node's number, if very rarely, so links are checked.
    links = near_words(vocabulary).join(a, "a").join(b, "b").filter(
        F.levenshtein("word", "other", 1) == 1)
    common = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other"))
    near = links.groupBy("word", "n").agg(F.count("*").alias("n_near"), common.alias("top"))
    usual = F.col("top.rarity") <= -ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(usual, F.col("top.other")).alias("form"),
                               F.when(usual, -F.col("top.rarity")).alias("form_n")), "near-words")
    roots = followed(near.filter("form is not null"))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
