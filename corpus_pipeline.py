"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and ``run`` writes
its result to the shared folder before the next one reads it.  The steps: drop
documents of low quality, keep one document of each group of near-copies, cut
passages that repeat across documents, mix the sources to their target shares,
and pack what is left into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixture, near_copies, packing, quality, repeats
from tidemark.llm.common import read, written


def recounted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    known = quality.labelled_documents(docs, read(spark, data_dir, "labels"))
    scored = quality.score(docs, quality.fit(known), out="quality score")
    return scored.filter(F.col("quality score") >= 0.3).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return near_copies.without_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that also stand elsewhere.

    So many words seldom take fewer than 200 bytes.
    """
    return recounted(repeats.remove_repeats(docs, length=200, least_words=51))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, copies and parts of documents in the shares of the mix."""
    planned = mixture.plan(docs, mixture.word_count(F.col("text")))
    return recounted(mixture.mixed_texts(planned).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids.

    Workers serve the other stages too, so they remember fewer words than in a job
    that only packs, and only for the length of a task.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer, with_ids=True, remembered_words=200_000, forget=True)


STAGES = [
    ("quality", keep_good),
    ("near-copies", keep_one_copy),
    ("repeats", cut_repeats),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
