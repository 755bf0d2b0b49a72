"""Remove byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it starts at another place too, in
the same text or another.  Every byte inside a repeated string goes.

Each string is known by an anchor, the place of the smallest hash among its first
``WINDOW`` places, so equal strings have equal anchors and only the suffixes at
anchors need a look.  Shards of texts list these suffixes on their own.  Then the
suffixes of all shards are put into blocks that are refined round by round, as when
the sorted suffixes of shards are merged by refining how they interleave: first by
the prefix that all strings of an anchor contain, then by the whole stretch around
the anchor, and where a block still mixes different stretches, by single strings.
A suffix that is alone in its block is done.  Blocks are known by hashes and their
sizes add up across shards, so no suffix is sorted and a block of any size is only
counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import discard, prepare, read, written
from tidemark.llm.shingles import BASE, mixed, portions, powers

WINDOW = 128  # places among which a string's anchor is chosen
PLACE_BITS = 34  # of a key that holds a hash and then a place
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class Shard:
    """Texts laid end to end with hashes of all their stretches."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        up = powers(BASE, len(self.data))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[self.data] * up)])
        self.down = powers(pow(BASE, -1, 1 << 64), len(self.data))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, anchor, and first and last string start of each anchor."""
        count = len(self.data) - 8
        eight = np.empty(count, np.uint64)
        for k in range(min(8, count)):
            part = eight[k::8]
            part[:] = np.frombuffer(self.data.data, "<u8", len(part), k) if len(part) * 8 + k <= len(
                self.data) else [int.from_bytes(self.data[i:i + 8].tobytes(), "little")
                                 for i in range(k, count, 8)]
        keys = (mixed(eight) >> np.uint64(PLACE_BITS)) << np.uint64(PLACE_BITS)
        keys |= np.arange(count, dtype=np.uint64)
        step = 1
        while step < WINDOW:
            keys = np.minimum(keys[:-step], keys[step:])
            step *= 2
        strings = np.maximum(self.sizes - length + 1, 0)
        text = np.repeat(np.arange(len(strings)), strings)
        starts = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings) + self.begins[text]
        places = (keys[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])[:len(places)])
        last = np.append(first[1:], len(places))[:len(first)] - 1
        return text[first], places[first], starts[first], starts[last]


def shards(texts: list[str]):
    """Shards of about a megabyte with the number of their first text."""
    for start, end in portions(texts):
        yield start, Shard([t.encode() for t in texts[start:end]])


def anchored_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The suffixes of all shards: where the strings of an anchor start, the
    prefix they all contain, and the whole stretch they cover."""
    def suffixes(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for start, shard in shards(batch["text"].tolist()):
                if not (shard.sizes >= length).any():
                    continue
                text, anchor, first, last = shard.anchors(length)
                stretch = mixed(shard.hashes(first, last + length) + (anchor - first).astype(np.uint64))
                yield pd.DataFrame({
                    "doc_id": ids[start + text], "first": first - shard.begins[text],
                    "strings": last - first + 1,
                    "prefix": shard.hashes(anchor, anchor + length - WINDOW + 1).view(np.int64),
                    "stretch": stretch.view(np.int64)})

    return docs.mapInPandas(
        suffixes, "doc_id long, first long, strings int, prefix long, stretch long")


def refine(suffixes: DataFrame) -> DataFrame:
    """Refine the blocks of all shards by prefix, then by stretch.

    The written table of suffixes is deleted once it has been read.  Prefixes that
    occur again are a table of their own: Spark splits a frequent key of a join only
    if no aggregate stands between the join and its shuffles.

    Keeps suffixes whose prefix occurs again, with the size of their stretch's
    block.  ``single`` marks those whose strings must be compared one by one: the
    ones alone in their block, and one suffix for each other block beside them.
    """
    shared = written(suffixes.groupBy("prefix").count().filter("count > 1").select("prefix"),
                     "shared-prefixes")
    open_blocks = written(suffixes.join(shared, "prefix"), "open-blocks")
    discard(suffixes)
    discard(shared)
    stretches = open_blocks.groupBy("prefix", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("leader"))
    mixed_blocks = written(stretches.groupBy("prefix").agg(
        (F.min("copies") == 1).alias("open")), "mixed-blocks")
    sizes = stretches.join(mixed_blocks, "prefix")
    leads = F.struct("doc_id", "first") == F.col("leader")
    refined = written(open_blocks.join(sizes, ["prefix", "stretch"]).withColumn(
        "single", F.col("open") & leads).drop("open", "leader", "stretch"), "refined")
    discard(open_blocks)
    return refined


def single_strings(docs: DataFrame, refined: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings in blocks that mix different stretches."""
    wanted = refined.filter("single").groupBy("doc_id").agg(F.collect_list(
        F.struct("prefix", "first", "strings", "copies")).alias("suffixes"))

    def strings(batches):
        for batch in batches:
            for start, shard in shards(batch["text"].tolist()):
                rows = [(k, s["prefix"], s["first"], s["strings"], s["copies"])
                        for k in range(len(shard.sizes)) for s in batch["suffixes"].iat[start + k]]
                text, prefix, first, count, copies = map(np.array, zip(*rows))
                row = np.repeat(np.arange(len(rows)), count)
                at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = at + shard.begins[text[row]]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[start + text[row]], "first": at,
                    "prefix": prefix[row], "string": shard.hashes(begin, begin + length).view(np.int64),
                    "copies": copies[row]})

    found = written(docs.join(wanted, "doc_id").mapInPandas(
        strings, "doc_id long, first long, prefix long, string long, copies long"), "single-strings")
    repeated = (found.groupBy("prefix", "string").agg(F.sum("copies").alias("all")).filter("all > 1")
                .drop("all"))
    return found.filter("copies = 1").join(repeated, ["prefix", "string"]).select("doc_id", "first")


def covered(starts: list, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by strings, from (first start, count) rows."""
    spans: list[tuple[int, int]] = []
    for first, count in sorted((s["first"], s["strings"]) for s in starts):
        end = first + count - 1 + length
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def repeated_spans(docs: DataFrame, length: int = 400, out: str = "spans") -> DataFrame:
    """The texts with the byte ranges that repeated strings cover.

    ``docs`` has a unique whole-number ``doc_id`` and a ``text``, null taken as
    empty; other columns stay.  Adds ``out``, maximal ranges (start, end) in order,
    null where nothing repeats; it replaces a column of that name.  Rows without an
    id take no part.  ``length`` must exceed the anchor window.
    """
    if length < WINDOW + 8:
        raise ValueError(f"strings must have at least {WINDOW + 8} bytes")
    prepare(docs.sparkSession)
    texts = (docs.filter("doc_id is not null")
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    refined = refine(written(anchored_suffixes(texts, length), "suffixes"))
    whole = refined.filter("copies > 1").select("doc_id", "first", "strings")
    single = single_strings(texts, refined, length).withColumn("strings", F.lit(1))
    starts = whole.union(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "strings")).alias("starts"))

    def join_spans(column: pd.Series) -> pd.Series:
        return column.map(lambda rows: covered(rows, length))

    spans = starts.select("doc_id", F.pandas_udf(
        join_spans, "array<struct<start:long,end:long>>")("starts").alias(out))
    return docs.drop(out).join(spans, "doc_id", "left")


def without_spans(text: str, spans: list | None) -> bytes:
    """The bytes of a text outside the given ranges."""
    data, at, kept = text.encode(), 0, []
    for span in spans if spans is not None else ():
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def whole_words(data: bytes, start: int, end: int) -> int:
    """How many words lie wholly inside a range of a text."""
    cut = sum(len(data[max(at - 1, 0):at].strip() + data[at:at + 1].strip()) == 2 for at in (start, end))
    return max(0, len(data[start:end].split()) - cut)


def remove_repeats(docs: DataFrame, length: int = 400, least_words: int = 0) -> DataFrame:
    """The documents without what repeats, if it holds ``least_words`` words or more.

    A character that is cut in two goes as a whole.  Columns and rows stay, also
    those of texts of which nothing is left; unchanged texts stay as they are.
    """
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, found in zip(texts, spans):
            data = text.encode() if found is not None else b""
            long = [s for s in found if whole_words(data, s["start"], s["end"]) >= least_words] if data else []
            kept.append(without_spans(text, long).decode("utf-8", "ignore"))
        return pd.Series(kept, dtype=object)

    spans = "spans to remove"
    kept = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        F.pandas_udf(rest, "string")(F.coalesce("text", F.lit("")), spans))
    return repeated_spans(docs, length, spans).withColumn("text", kept).select(*docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated 400-byte strings cover in every document, and the digest of
    the rest."""
    def digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(without_spans(t, s)).hexdigest()
                          for t, s in zip(texts, spans)], dtype=object)

    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_spans(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.pandas_udf(digest, "string")("text", "spans").alias("kept_sha256"))
