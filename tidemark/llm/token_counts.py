"""Exact token counts of texts of any length.

A tokenizer's memory and time grow with its input, so a huge document is
encoded in overlapping chunks.  Two neighbouring chunks are joined at a token
boundary that both of them report inside their overlap and that is proven
stable: a space after a character that is not a space, where no piece of the
vocabulary reaches across.  Merges left and right of such a place cannot
influence each other, so the joined count equals that of the whole text.  If an
overlap holds no such place, it is widened, up to the whole text if need be.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.common import prepare, read

SPACE = "▁"  # how the vocabulary writes a space


class PieceCounter:
    """Counts the pieces of a sentencepiece model."""

    def __init__(self, model_path: str, chunk_bytes: int, overlap_bytes: int):
        import sentencepiece

        if not 0 < overlap_bytes <= chunk_bytes:
            raise ValueError("the overlap must be positive and at most a chunk")
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk_bytes, overlap_bytes
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.spaces_part_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in pieces)

    def count(self, texts: list[str]) -> list[int]:
        long = [len(t.encode()) > self.chunk + self.overlap for t in texts]
        short = self.model.encode(["" if x else t for t, x in zip(texts, long)], num_threads=1)
        return [self.count_long(t.encode()) if x else len(ids)
                for t, x, ids in zip(texts, long, short)]

    def starts(self, data: bytes, begin: int, end: int) -> np.ndarray:
        """Byte offsets in the text at which the tokens of a chunk start."""
        pieces = self.model.encode(data[begin:end].decode(), return_type="proto").pieces
        return np.fromiter((p.begin for p in pieces), np.int64, len(pieces)) + begin

    def splice(self, data: bytes, left: np.ndarray, right: np.ndarray) -> int | None:
        """The first stable token boundary that two chunks share, if any."""
        if not self.spaces_part_words:
            return None
        for at in np.intersect1d(left, right).tolist():
            if (at > right[0] and data[at] == 0x20 and data[at - 1] != 0x20
                    and not data.endswith(SPACE.encode(), 0, at)):
                return at
        return None

    def count_long(self, data: bytes) -> int:
        """Count chunk by chunk; tokens left of ``done`` are counted already."""
        total, done, begin = 0, 0, 0
        end = character_start(data, self.chunk + self.overlap)
        tokens = self.starts(data, begin, end)
        while end < len(data):
            following = character_start(data, begin + self.chunk)
            next_end = character_start(data, following + self.chunk + self.overlap)
            next_tokens = self.starts(data, following, next_end)
            width = self.overlap
            while (cut := self.splice(data, tokens, next_tokens)) is None and end < len(data):
                width *= 2
                end = character_start(data, following + width)
                tokens = self.starts(data, begin, end)
                if end > next_end:
                    next_end = character_start(data, end + self.chunk)
                    next_tokens = self.starts(data, following, next_end)
            if cut is None:
                break
            total += int(np.searchsorted(tokens, cut) - np.searchsorted(tokens, done))
            done, begin, end, tokens = cut, following, next_end, next_tokens
        return total + len(tokens) - int(np.searchsorted(tokens, done))


def character_start(data: bytes, at: int) -> int:
    """The first start of a UTF-8 character at or after a byte offset."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


@lru_cache(maxsize=2)
def piece_counter(model_path: str, chunk_bytes: int, overlap_bytes: int) -> PieceCounter:
    return PieceCounter(model_path, chunk_bytes, overlap_bytes)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", out: str = "n_tokens",
                 chunk_bytes: int = 1 << 16, overlap_bytes: int = 1 << 10) -> DataFrame:
    """Add the number of tokens of each whole text, without added tokens.

    A null text counts as empty and has 0 tokens.  All rows and columns stay,
    repeated rows included; an existing column named ``out`` is replaced.
    """
    prepare(docs.sparkSession)

    def counts(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model_path, chunk_bytes, overlap_bytes)
        return pd.Series(counter.count(texts.tolist()), dtype="int64")

    return docs.withColumn(out, F.pandas_udf(counts, LongType())(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(docs, model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
