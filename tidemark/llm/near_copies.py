"""Groups of near-copies among documents.

Documents count as near-copies if they share 80% of their distinct five-word
shingles.  Equal texts are taken together first.  A weighted min-hash sketch of
each different text is cut into bands, and texts that agree in a band, or in two
neighbouring bands, become candidates.  A crowded band does not make all pairs:
each text is first compared with the band's most central text.  Candidates are
verified on their whole shingle sets, and verified links are joined into classes.
Members of a band that stay outside its largest class then look for the texts of
other classes closest to them, first one, then ever more, until none is left that
could be a near-copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidemark.llm.common import prepare, read, written
from tidemark.llm.components import connected
from tidemark.llm.shingles import mixed, portions, prob_min_hash, weighted_shingles


def band_keys(texts: list[str], width: int, bands: int, rows: int) -> list[np.ndarray]:
    """Keys of each text's bands and of its neighbouring pairs of bands."""
    found: list[np.ndarray] = []
    for start, end in portions(texts):
        owner, items, weights = weighted_shingles(texts[start:end], width)
        # A line repeated a hundred times must not outweigh the rest of a text.
        sketch = prob_min_hash(owner, items, 1 + np.log(weights), end - start, bands * rows)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (end - start, bands))
        for k in range(rows):
            keys = mixed(keys + sketch[:, k::rows])
        pairs = mixed(keys + mixed(np.roll(keys, 1, axis=1)))
        empty = np.bincount(owner, minlength=end - start) == 0
        both = np.hstack([keys, pairs]).view(np.int64)
        found += [both[k][:0] if empty[k] else both[k] for k in range(end - start)]
    return found


def similarity(left: list[str], right: list[str], width: int) -> list[float]:
    """The share of distinct shingles that each two texts have in common."""
    out = []
    for start, end in portions([a + b for a, b in zip(left, right)]):
        n = end - start
        owner, items, _ = weighted_shingles(left[start:end] + right[start:end], width)
        sizes = np.bincount(owner % n, minlength=n)
        order = np.lexsort((items, owner % n))
        pair, items = (owner % n)[order], items[order]
        same = (pair[1:] == pair[:-1]) & (items[1:] == items[:-1])
        common = np.bincount(pair[1:][same], minlength=n)
        out += (common / np.maximum(sizes - common, 1)).tolist()
    return out


def banded(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """The keys of the bands that each text is in."""
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series(band_keys(column.tolist(), width, bands, rows), dtype=object)

    return texts.select("node", F.pandas_udf(keys, ArrayType(LongType()))("text").alias("keys"))


def shared_bands(keys: DataFrame) -> DataFrame:
    """The members of every band that several texts are in, with their number."""
    banded = keys.select("node", F.explode("keys").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    return banded.join(sizes, "band")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs of a text and the leader of a band that both are in.

    The leader is the most central member, the one whose bands hold the most
    texts: an original agrees with its copies more often than they do with each
    other.
    """
    central = shared.groupBy("node").agg(F.sum("members").alias("central"))
    leaders = shared.join(central, "node").groupBy("band").agg(
        F.max_by("node", F.struct("central", "node")).alias("leader"))
    return (shared.join(leaders, "band").filter("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
            .distinct())


def sketched(texts: DataFrame, width: int, registers: int = 384) -> DataFrame:
    """A sketch of each text's distinct shingles, one byte a register."""
    def sketch(column: pd.Series) -> pd.Series:
        found: list[bytes] = []
        for start, end in portions(column.tolist()):
            owner, items, weights = weighted_shingles(column.tolist()[start:end], width)
            table = prob_min_hash(owner, items, np.ones_like(weights), end - start, registers)
            found += [row.tobytes() for row in table.astype(np.uint8)]
        return pd.Series(found, dtype=object)

    return texts.select("node", F.pandas_udf(sketch, "binary")("text").alias("sketch"))


def partners(band: int, left: dict, right: dict, least: float, most: int) -> list[np.ndarray]:
    """For each text of ``left`` the ``most`` closest ones of ``right`` that are in
    another class, if their sketches allow a similarity of ``least``.

    Registers may agree four standard deviations less often.  Two texts only meet
    in the first band that they share.  Returns the texts, their partners, and whether
    a text has further ones.
    """
    registers = left["sketch"].shape[1]
    needed = registers * least - 4 * np.sqrt(registers * least * (1 - least))
    mine, theirs = (np.ascontiguousarray(side["sketch"].T) for side in (left, right))
    step = max(1, (1 << 20) // theirs.size)
    visitors, residents, counts = [], [], []
    for k in range(0, mine.shape[1], step):
        equal = (mine[:, k:k + step, None] == theirs[:, None]).view(np.uint8)
        agreed = sum(equal[r:r + 255].sum(0, dtype=np.uint8).astype(np.int32) for r in range(0, registers, 255))
        row, column = np.nonzero((agreed >= needed) & (left["class"][k:k + step, None] != right["class"]))
        keys = left["keys"][k + row]
        first = (keys == right["keys"][column]).argmax(1) if len(row) else row
        here = keys[np.arange(len(row)), first] == band
        row, column = row[here], column[here]
        order = np.lexsort((-agreed[row, column], row))
        row, column = row[order], column[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < most
        visitors.append(left["node"][k + row[best]])
        residents.append(right["node"][column[best]])
        counts.append(np.bincount(row, minlength=1)[row[best]])
    return [np.concatenate(visitors), np.concatenate(residents), np.concatenate(counts) > most]


def open_members(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of bands that hold several classes, with their class and whether
    they are outside the band's largest one."""
    named = shared.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    sizes = named.groupBy("band", "class").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "class"))
    several = sizes.groupBy("band").agg(largest.alias("largest"), F.count("*").alias("classes"))
    return named.join(several.filter("classes > 1"), "band").select(
        "band", "node", "class", "members", (F.col("class") != F.col("largest.class")).alias("outside"))


def closest(members: DataFrame, sketches: DataFrame, least: float, most: int,
            block: int = 1024, frame_pairs: int = 10_000) -> DataFrame:
    """The closest partners of each ``outside`` member among its bands' other members.

    A band is cut into blocks of about ``block`` members.  Outsiders visit every
    block, a group of ``block`` at a time, so no task holds a whole crowded band.
    Pairs are handed on as soon as there are ``frame_pairs``.
    """
    number = lambda count: F.ceil(F.col(count) / block).cast("int")
    deal = lambda count: F.pmod(F.xxhash64("node"), number(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), number(count) - 1))
    outsiders = members.filter("outside").groupBy("band").agg(F.count("*").alias("outsiders"))
    known = members.join(outsiders, "band").join(sketches, "node")
    home = known.withColumn("part", deal("members")).withColumn("turn", every("outsiders"))
    away = known.filter("outside").withColumn("part", every("members")).withColumn("turn", deal("outsiders"))
    fields = ["node", "class", "sketch", "keys"]
    row = F.struct(*fields)
    met = (home.withColumn("visits", F.lit(False)).unionByName(away.withColumn("visits", F.lit(True)))
           .groupBy("band", "part", "turn").agg(
               *[F.collect_list(F.when(F.col("visits") == away, row)).alias(name)
                 for name, away in (("visitors", True), ("residents", False))])
           .filter(F.size("visitors") * F.size("residents") > 0)
           .select("band", *[F.col(f"{side}.{field}").alias(f"{side} {field}")
                             for side in ("visitors", "residents") for field in fields]))

    def members_of(block: dict, side: str) -> dict:
        node, named, sketch, keys = (block[f"{side} {field}"] for field in fields)
        return {"node": np.asarray(node), "class": np.asarray(named), "keys": np.stack(list(keys)),
                "sketch": np.frombuffer(b"".join(sketch), np.uint8).reshape(len(node), -1)}

    def frame_of(found: list) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["node", "partner", "more"], map(np.concatenate, zip(*found)))))

    def compare(batches):
        for batch in batches:
            # Most bands are small: a frame for each would cost more than comparing its texts.
            found, pairs = [], 0
            for block in batch.to_dict("records"):
                found.append(partners(block["band"], members_of(block, "visitors"), members_of(block, "residents"),
                                      least, most))
                pairs += len(found[-1][0])
                if pairs >= frame_pairs:
                    yield frame_of(found)
                    found, pairs = [], 0
            if found:
                yield frame_of(found)

    return met.mapInPandas(compare, "node long, partner long, more boolean")


def verified(pairs: DataFrame, texts: DataFrame, width: int, least: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    def check(batches):
        for batch in batches:
            shares = similarity(batch["left"].tolist(), batch["right"].tolist(), width)
            yield batch.loc[np.array(shares) >= least, ["a", "b"]]

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(check, "a long, b long")


# Stands for a missing id; no class is named by it.
NO_ID = (1 << 63) - 1


def with_keys(docs: DataFrame) -> DataFrame:
    """Documents with a digest of their text in lower case and an id that is never null."""
    return docs.withColumns({"text digest": F.md5(F.lower(F.coalesce("text", F.lit("")))),
                             "known id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))})


def linked(keys: DataFrame, texts: DataFrame, width: int, least: float) -> DataFrame:
    """Classes of the texts that are a near-copy of another, by verified links.

    Only members that had more partners than were taken look again, for eight
    times as many, so rounds end soon and no possible partner is left out.
    """
    shared = written(shared_bands(keys), "shared-bands")
    tested = written(leader_pairs(shared), "leader-pairs")
    links = written(verified(tested, texts, width, least), "leader-links")
    classes, most = connected(links), 1
    members = written(open_members(shared, classes), "open-members")
    sketches = written(sketched(texts.join(members.select("node").distinct(), "node", "left_semi"), width)
                       .join(keys, "node"), "sketches")
    while True:
        found = written(closest(members, sketches, least, most), "closest")
        pairs = found.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))
        pairs = written(pairs.distinct().join(tested, ["a", "b"], "left_anti"), "open-pairs")
        links = links.unionByName(written(verified(pairs, texts, width, least), "open-links"))
        tested, classes, most = tested.unionByName(pairs), connected(links), 8 * most
        again = written(found.filter("more").select("node", F.lit(True).alias("again")).distinct(), "again")
        if again.isEmpty():
            return classes
        members = written(open_members(shared, classes).join(again, "node", "left")
                          .withColumn("outside", F.col("again").isNotNull()), "open-members")


def text_classes(docs: DataFrame, width: int, least: float, bands: int, rows: int) -> DataFrame:
    """One row per different text: its digest, its smallest id, how many documents
    have it, and a number for its class that is the number of one of its texts."""
    copies = written(docs.groupBy("text digest").agg(F.min("known id").alias("known id"),
                                                     F.count("*").alias("rows"))
                     .withColumn("node", F.monotonically_increasing_id()), "equal-texts")
    keys = ["text digest", "known id"]
    texts = written(docs.join(copies, keys).dropDuplicates(keys)
                    .select("node", F.coalesce("text", F.lit("")).alias("text")), "different-texts")
    keys = written(banded(texts, width, bands, rows), "bands")
    classes = linked(keys, texts, width, least)
    return copies.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))


def find_near_copies(docs: DataFrame, width: int = 5, least: float = 0.8, bands: int = 24,
                     rows: int = 4) -> DataFrame:
    """The class of every document, named by the smallest id in it.

    ``docs`` has a whole-number ``doc_id`` and a ``text``; other columns are
    ignored.  Words are compared in lower case.  Returns ``doc_id``, ``class_id``
    and ``members``, one row per row of ``docs``.  Texts shorter than a shingle
    are one shingle; null texts count as empty, and equal texts, empty ones
    included, are copies of each other.  Different texts under one id are
    documents of their own.  A class of documents without an id has no name.
    """
    prepare(docs.sparkSession)
    keyed = with_keys(docs.select("doc_id", "text"))
    texts = written(text_classes(keyed, width, least, bands, rows), "text-classes")
    sizes = texts.groupBy("class").agg(F.sum("rows").alias("members"), F.min("known id").alias("first"))
    named = texts.select("text digest", "class").join(sizes, "class").select(
        "text digest", F.when(F.col("first") < NO_ID, F.col("first")).alias("class_id"), "members")
    return keyed.select("doc_id", "text digest").join(named, "text digest").select(
        "doc_id", "class_id", "members")


def without_copies(docs: DataFrame, width: int = 5, least: float = 0.8, bands: int = 24,
                   rows: int = 4) -> DataFrame:
    """One document of each class, with all its columns: that with the smallest id.

    Documents without an id stay if no other document of their class has one.
    """
    prepare(docs.sparkSession)
    keyed = with_keys(docs)
    texts = written(text_classes(keyed, width, least, bands, rows), "text-classes")
    first = texts.groupBy("class").agg(F.min(F.struct("known id", "text digest")).alias("kept")).select("kept.*")
    keys = ["text digest", "known id"]
    return keyed.join(first, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return find_near_copies(read(spark, data_dir, "documents"))
