"""Quality rules that reject texts which mostly repeat themselves.

A suffix array over the words of each text puts equal passages side by side.
Neighbouring suffixes share a longest common prefix, and the intervals of those
prefixes are the text's repeated passages.  Their spans are joined, and a text
fails if they cover too much of it or if one of them is too long.  A few simple
counts of words, symbols and lines come first.

A task takes the texts it reads in portions of about a megabyte, so memory is
bounded by that or by the longest single text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read
from tidemark.llm.shingles import portions
from tidemark.llm.words import SPACE, byte_flags, cut, joined

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_covered_words long, longest_repeat long, repeats array<struct<start:long,end:long>>")


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: their numbers, equal for equal words, the text
    that each stands in, and per text the code points and symbols in words."""
    data, starts = joined(texts)
    inside = ~byte_flags(SPACE)[data]
    words, owner = cut(data, starts, inside)
    counted = np.stack([inside & (data & 0xC0 != 0x80), byte_flags(b"#*$%&|<>")[data]])
    per_text = np.add.reduceat(counted, starts, axis=1, dtype=np.int64)
    return words.dictionary_encode().indices.to_numpy().astype(np.int64), owner, per_text


def suffix_ranks(numbers: np.ndarray, owner: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words.

    Suffixes end with their text, and suffixes of different texts are never
    equal.  Each doubling sorts only suffixes that are not yet unique; the ranks
    of the last doubling are the suffix array's inverse.
    """
    key = owner * (numbers.max() + 1) + numbers
    members = np.arange(len(key))
    rank, levels, width = np.zeros(len(key), np.int64), [], 1
    while True:
        order = np.argsort(key, kind="stable")
        members, key = members[order], key[order]
        new = np.diff(key, prepend=-1) != 0
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(key)))
        group = np.cumsum(new) - 1
        if width == 1:
            rank[members] = at[group]
        else:
            # Within its old group a suffix moves up by the smaller ones.
            old = rank[members]
            first = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, np.arange(len(old)), 0))
            rank[members] = old + at[group] - first
        levels.append(rank.astype(np.int32))
        members = np.sort(members[size[group] > 1])
        if not len(members):
            return levels
        beyond = members + width
        follows = np.where(beyond <= last[members], rank[np.minimum(beyond, len(rank) - 1)] + 1, 0)
        key = rank[members] * (len(rank) + 1) + follows
        width *= 2


def longest_repeats(numbers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and
    also starts elsewhere in the same text."""
    if not len(numbers):
        return np.zeros(0, np.int64)
    last = np.searchsorted(owner, owner, side="right") - 1
    levels = suffix_ranks(numbers, owner, last)
    order = np.empty(len(numbers), np.int64)
    order[levels[-1]] = np.arange(len(numbers))
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), np.int64)
    open_pairs = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b = left[open_pairs], right[open_pairs]
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        fits = np.maximum(x - last[a], y - last[b]) <= 0
        same = fits & (levels[k][np.where(fits, x, 0)] == levels[k][np.where(fits, y, 0)])
        shared += same << k
    common[open_pairs] = shared
    longest = np.zeros(len(numbers), np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks of the words inside repeated passages of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE.decode())]
    return len(lines) - len(set(lines))


def measured(texts: list[str], least: int) -> pd.DataFrame:
    """The measures of some texts, one row each."""
    numbers, owner, (chars, symbols) = words_of(texts)
    longest = longest_repeats(numbers, owner)
    count = lambda marks: np.bincount(owner[marks], minlength=len(texts))
    n_words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    inside = covered(longest, least)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, owner, longest)
    runs_on = np.concatenate([[False], inside[1:] & inside[:-1] & (owner[1:] == owner[:-1]), [False]])
    starts = np.flatnonzero(inside & ~runs_on[:len(inside)])
    ends = np.flatnonzero(inside & ~runs_on[len(runs_on) - len(inside):]) + 1
    spans: list[list[dict]] = [[] for _ in texts]
    for text, start, end in zip(owner[starts].tolist(), (starts - first[owner[starts]]).tolist(),
                                (ends - first[owner[starts]]).tolist()):
        spans[text].append({"start": start, "end": end})
    return pd.DataFrame({
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols,
        "n_dup_lines": [repeated_lines(text) for text in texts],
        "n_repeat_words": count(covered(longest, 3)), "n_covered_words": count(inside),
        "longest_repeat": top, "repeats": spans})


def repetition(text: Column, least: int) -> Column:
    """A struct with the measures of a text; its passages have ``least`` words or more."""
    def measure(column: pd.Series) -> pd.DataFrame:
        texts = column.tolist()
        return pd.concat([measured(texts[start:end], least) for start, end in portions(texts)]
                         or [measured([""], least)[:0]], ignore_index=True)

    return F.pandas_udf(measure, MEASURES)(F.coalesce(text, F.lit("")))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 10,
          most_covered: float = 0.2, longest: int = 100) -> DataFrame:
    """Measures and verdict of every document.

    Words stand between ASCII white space and are compared exactly.  A document
    fails the base rules with fewer than 50 words, or if over half of its words
    lie in three-word windows that occur more than once.  It is kept if, beyond
    that, repeated passages of ``least`` words or more cover at most the share
    ``most_covered`` of its words and none is longer than ``longest`` words.

    One row per row of ``docs``; a null text counts as empty, and other columns
    are ignored.  ``repeats`` holds the joined spans of repeated passages as
    word positions, the end excluded.
    """
    prepare(docs.sparkSession)
    found = docs.select(F.col(doc_id).alias("doc_id"), repetition(F.col(text), least).alias("m"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.select("doc_id", "m.*").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("longest_repeat") <= longest)
                        & (F.col("n_covered_words") <= most_covered * F.col("n_words"))))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document passes the rules, with the counts behind that."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_covered_words", "longest_repeat")
