"""Pack tokenised documents into training sequences of even cost.

The cost of a sequence grows with its tokens and, through attention, with the
square of the length of each piece in it.  Pieces are assigned from long to
short, each to the cheapest sequence that still has room, so sequences fill up
evenly and take about equally long to train on.  Pieces that fit nowhere whole
are cut to fill what room is left.
"""

from __future__ import annotations

import os
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, cost double")


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space.

    Such a tokenizer treats what stands between spaces and line breaks on its
    own, so each distinct word is encoded once and then looked up.
    """

    def __init__(self, path: str, remembered: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.letters: dict[str, bool] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > self.remembered:
            self.words.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")
                for words in split]

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen yet.

        A word of letters is one unit, whose last token alone ends a word, so
        many of them can be encoded as one text and told apart again.  A full
        stop or comma behind it is a unit of its own.
        """
        known = self.words
        new = [w for w in words if w not in known]
        stems = {w: w[:-1] if w[-1:] in (".", ",") else w for w in new}
        plain = [w for w in set(stems.values()).difference(known)
                 if w.isalpha() and len(w) == len(w.lower())]
        ids = np.array(self.tokenizer.encode_batch_fast(
            [" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            known.update(zip(plain, (x.tobytes() for x in np.split(ids, ends))))
        marks = {m: self.single(m) for m in (".", ",")}
        for word, stem in stems.items():
            if word not in known:
                joined = (stem is not word and stem.isalpha() and stem in known
                          and self.stands_alone(stem[-1]))
                known[word] = known[stem] + marks[word[-1]] if joined else self.single(word)

    def stands_alone(self, letter: str) -> bool:
        """Whether a full stop behind a letter is a unit of its own.

        It isn't if normalisation takes a mark off the letter, which then joins
        the full stop.
        """
        if letter not in self.letters:
            text = self.tokenizer.normalizer.normalize_str(letter + ".")
            self.letters[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0] == "."
        return self.letters[letter]

    def single(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


def encoded(encoder: WordEncoder, texts: list[str], at_once: int = 256):
    """Token ids of texts, a few texts at a time to bound memory."""
    for k in range(0, len(texts), at_once):
        yield from encoder.encode(texts[k:k + at_once])


@lru_cache(maxsize=1)
def word_encoder(path: str, remembered: int) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, remembered)


def assign(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place documents of given lengths; returns (document, start, length, sequence).

    Whole sequences are cut off long documents first.  The rest, longest first,
    goes to the cheapest open sequence that has room for all of it; there are
    just enough sequences for all tokens.  What fits nowhere whole fills the
    emptiest sequences in turn.
    """
    placed, rest, sequences = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            placed.append((doc, start, capacity, sequences))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    room = np.full(-(-sum(piece[0] for piece in rest) // capacity), capacity)
    cost = np.zeros(len(room))
    left_over = []
    for length, doc, start in rest:
        k = int(np.where(room >= length, cost, np.inf).argmin())
        if room[k] < length:
            left_over.append((length, doc, start))
            continue
        placed.append((doc, start, length, sequences + k))
        room[k] -= length
        cost[k] += length + quadratic * length * length
    gaps = sorted((free, sequences + k) for k, free in enumerate(room.tolist()) if free)
    for length, doc, start in left_over:
        while length:
            free, k = gaps.pop()
            take = min(free, length)
            placed.append((doc, start, take, k))
            start, length = start + take, length - take
            if free > take:
                gaps.append((free - take, k))
    return placed


def pack(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = 4096, end_id: int = 2, quadratic: float = 1 / 4096,
         group_tokens: int = 1 << 23, with_ids: bool = False,
         remembered_words: int = 1_500_000, forget: bool = False) -> DataFrame:
    """Cut and place all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null text is only that
    end.  Every row is packed, repeated rows as documents of their own.  Each
    task packs the rows it reads in groups of about ``group_tokens`` tokens,
    which bounds its memory; a group leaves less than one sequence of padding.
    Returns one row per piece: the document, where the piece starts in it, its
    length and checksum, the tokens of the document, its sequence and place
    there, and the estimated cost of the sequence.  ``with_ids`` adds the token
    ids as little-endian 32-bit numbers.  Each Python worker keeps the ids of up to
    about ``remembered_words`` words, some 250 bytes each, for as long as it lives;
    with ``forget``, only until its task ends.
    """
    prepare(docs.sparkSession)

    def place(keys: list, tokens: list[np.ndarray], first_sequence: int) -> pd.DataFrame:
        pieces = assign([len(ids) for ids in tokens], capacity, quadratic)
        rows = pd.DataFrame(pieces, columns=["doc", "start", "length", "sequence"])
        rows = rows.sort_values(["sequence", "doc", "start"], kind="stable", ignore_index=True)
        ids = [tokens[d][s:s + n].tobytes() for d, s, n in
               zip(rows["doc"].tolist(), rows["start"].tolist(), rows["length"].tolist())]
        sequences = rows.groupby("sequence")["length"]
        cost = rows["length"] + quadratic * rows["length"] ** 2.0
        out = pd.DataFrame({
            "key": [keys[d] for d in rows["doc"].tolist()], "start": rows["start"],
            "length": rows["length"], "ids_crc32": [crc32(x) for x in ids],
            "doc_tokens": [len(tokens[d]) for d in rows["doc"].tolist()],
            "sequence_id": rows["sequence"] + first_sequence,
            "offset": sequences.cumsum() - rows["length"],
            "cost": cost.groupby(rows["sequence"]).transform("sum")})
        return out.assign(ids=ids) if with_ids else out

    def groups(batches):
        from pyspark import TaskContext

        opened = word_encoder.__wrapped__ if forget else word_encoder
        encoder, end = opened(tokenizer_path, remembered_words), np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        keys, tokens, held = [], [], 0
        for batch in batches:
            for key, ids in zip(batch["key"].tolist(), encoded(encoder, batch["text"].tolist())):
                keys.append(key)
                tokens.append(np.concatenate([ids, end]))
                held += len(ids) + 1
                if held >= group_tokens:
                    packed = place(keys, tokens, sequence)
                    yield packed
                    sequence = int(packed["sequence_id"].max()) + 1
                    keys, tokens, held = [], [], 0
        if keys:
            yield place(keys, tokens, sequence)

    key_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"key {key_type}, {PIECES}" + (", ids binary" if with_ids else "")
    rows = docs.select(F.col(doc_id).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(groups, schema).withColumnRenamed("key", doc_id)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, data_dir, "documents"), tokenizer)
