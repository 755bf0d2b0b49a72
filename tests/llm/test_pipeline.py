"""Stages of the job from documents to training sequences."""

import random

import corpus_pipeline


def test_passages_of_over_fifty_words_are_cut(spark):
    """Made-up texts that share a passage: 60 short words go, 45 longer ones stay."""
    draw = random.Random(3)
    prose = lambda words, size: " ".join("".join(draw.choices("abcdefgh", k=size)) for _ in range(words))
    many, few = prose(60, 4), prose(45, 6)
    texts = [f"{prose(40, 7)} {shared} {prose(40, 7)}" for shared in (many, many, few, few)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert [len(kept[k].split()) for k in range(2)] in ([80, 80], [79, 79])
    assert [kept[2], kept[3]] == texts[2:]
