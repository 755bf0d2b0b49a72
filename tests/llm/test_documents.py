"""Operators on documents against plain versions of the same rules."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixture, near_copies, packing, quality, repeats, token_counts

SCHEMA = "doc_id long, text string, source string, spans int, size string, row int, label int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "s", 2, 0) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, shared passages, runs of one word, nulls and ties."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(90), prose(200)
    texts = [prose(draw.randint(0, 300)) for _ in range(20)]
    texts += [prose(30) + " " + passage + " " + prose(30) for _ in range(4)]
    texts += [base, base, base.replace(" ", " x ", 2), base + " end", passage + passage]
    texts += [None, "", " ", "one", "one", "a" * 900, "ab " * 400, prose(9000), "\n\t é　x"]
    return [(k, t, [None, "web", "books"][k % 3]) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_those_of_whole_texts(spark, rows, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(frame(spark, rows), path, chunk_bytes=300, overlap_bytes=20)
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == {
        k: len(whole.encode(t or "")) for k, t, _ in rows}
    assert token_counts.count_tokens(frame(spark, []), path).collect() == []


def test_repeats_equal_a_scan_of_all_strings(spark, rows):
    length, texts = 200, {k: (t or "").encode() for k, t, _ in rows}
    seen = collections.Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    expected = {}
    for k, t in texts.items():
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        expected[k] = bytes(b for i, b in enumerate(t) if i not in gone).decode("utf-8", "ignore")
    docs = frame(spark, rows)
    kept = repeats.remove_repeats(docs, length)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] or "" for r in kept.collect()} == expected
    assert repeats.remove_repeats(frame(spark, [])).collect() == []


def test_near_copies_equal_all_pairs(spark, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t, _ in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] | sets[b])
            if (rows[a][1] or "") == (rows[b][1] or "") or both and len(sets[a] & sets[b]) / both >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.find_near_copies(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == group
    assert all(r["members"] == sum(g == r["class_id"] for g in group.values()) for r in found)
    assert near_copies.find_near_copies(frame(spark, [])).collect() == []


def test_near_copies_of_one_original_are_one_class(spark):
    """Made-up texts: each copy is near the original, but hardly any near another copy."""
    draw = random.Random(7)
    original = [f"w{k}" for k in range(204)]
    texts = [original]
    for copy in range(1500):
        changed = {65 * k + draw.randrange(5, 60): f"c{copy}x{k}" for k in range(3)}
        texts.append([changed.get(k, w) for k, w in enumerate(original)])
    docs = frame(spark, [(k, " ".join(t), None) for k, t in enumerate(texts)])
    assert {r["class_id"] for r in near_copies.find_near_copies(docs).collect()} == {0}


def test_near_copies_with_a_repeated_line_and_odd_ids(spark):
    """Made-up texts: a line repeated a hundred times does not hide a copy, and
    rows without an id or with the same one are documents of their own."""
    prose = " ".join(f"w{k}" for k in range(150))
    line = " ".join(f"l{k}" for k in range(14))
    rows = [(1, prose), (2, " ".join([prose] + [line] * 100)), (None, "alone"), (None, f"{prose} end"),
            (7, "one text"), (7, "another text"), (None, None)]
    docs = frame(spark, [(*r, None) for r in rows])
    found = near_copies.find_near_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0, r["members"]) for r in found) == [
        (0, 0, 1), (0, 0, 1), (0, 1, 3), (1, 1, 3), (2, 1, 3), (7, 7, 1), (7, 7, 1)]
    kept = near_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, ""), (0, "alone"), (1, prose), (7, "another text"), (7, "one text")]


def test_crowded_bands_are_compared_in_blocks(spark):
    """Made-up sketches: only texts next to each other are alike, and two are linked already."""
    sketches = spark.createDataFrame([(k, bytes([k // 3] * 96), [5, 1, 2]) for k in range(60)],
                                     "node long, sketch binary, keys array<long>")
    shared = sketches.select(F.lit(5).alias("band"), "node", F.lit(60).alias("members"))
    members = near_copies.open_members(shared, spark.createDataFrame([(0, 0), (1, 0)], "node long, class long"))
    alike = {(a, b) for a in range(60) for b in range(a + 1, 60) if a // 3 == b // 3} - {(0, 1)}
    found = near_copies.closest(members, sketches, 0.8, most=2, block=7).collect()
    pairs = lambda rows: {tuple(sorted((r["node"], r["partner"]))) for r in rows}
    assert pairs(found) == alike and not any(r["more"] for r in found)
    first = near_copies.closest(members, sketches, 0.8, most=1, block=100).collect()
    assert pairs(first) < alike and any(r["more"] for r in first)
    again = members.withColumn("band", F.lit(1))
    assert near_copies.closest(again, sketches, 0.8, most=2).isEmpty(), "pairs meet only in the first band they share"


def test_packing_keeps_every_token_once(spark, rows, tokenizers):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(frame(spark, rows).coalesce(1), path, capacity=512, with_ids=True).toPandas()
    for k, text, _ in rows:
        own = pieces[pieces["doc_id"] == k].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 512 and 512 * len(filled) - filled.sum() < 512
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
    assert packing.pack(frame(spark, []), path).collect() == []


def test_token_ids_of_letters_that_split(tokenizers):
    """Made-up words, in any order, whose last letter loses a mark under normalisation."""
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole, encoder, draw = Tokenizer.from_file(path), packing.WordEncoder(path, 1000), random.Random(5)
    for _ in range(300):
        words = ["".join(draw.choices("ab\u095c\ufb2aéİ\u0301ßक", k=draw.randint(1, 4))) + draw.choice(["", ".", ",", ".,"])
                 for _ in range(12)]
        text = " ".join(words)
        ids = encoder.encode([text])[0].tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_mix_meets_targets_and_repeats_itself(spark, rows):
    docs = frame(spark, rows)
    plan = mixture.plan(docs, mixture.word_count(F.col("text")), block=8, shard_words=1000)
    found = plan.toPandas()
    assert len(found) == len(rows)
    assert (found["taken"].astype(int) <= 3 * found["size"].astype(int)).all()
    for _, source in found.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 8 * 12
    words = mixture.mixed_texts(plan).groupBy("doc_id").agg(
        F.sum(mixture.word_count(F.col("text"))).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in words if r["n"]} == {
        k: n for k, n in zip(found["doc_id"], found["taken"]) if n}
    again = mixture.plan(docs.repartition(3), mixture.word_count(F.col("text")), block=8, shard_words=1000)
    assert {tuple(r)[0:1] + (r["taken"],) for r in again.collect()} == set(
        zip(found["doc_id"], found["taken"]))
    assert mixture.plan(frame(spark, []), mixture.word_count(F.col("text"))).collect() == []


def test_small_bands_share_a_result_frame(spark, monkeypatch):
    """Many small bands, one of them crowded, give one frame per batch, with all their pairs."""
    compared = []
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", lambda met, compare, schema: compared.append((met, compare)))
    rows = [(band, 1000 * band + k, k, 40 if band == 0 else 2, k > 0)
            for band in range(30) for k in range(40 if band == 0 else 2)]
    members = spark.createDataFrame(rows, "band long, node long, class long, members long, outside boolean")
    sketches = members.select("node", F.lit(b"s" * 384).alias("sketch"), F.array("band").alias("keys"))
    near_copies.closest(members, sketches, 0.8, most=1)
    (met, compare), = compared
    frames = list(compare([met.toPandas(), met.limit(0).toPandas()]))
    assert len(frames) == 1 and list(frames[0]) == ["node", "partner", "more"]
    found = frames[0].set_index("node")
    assert set(found.index) == {node for _, node, _, _, outside in rows if outside}
    assert (found.index // 1000 == found["partner"] // 1000).all() and (found["more"] == (found.index < 1000)).all()
    near_copies.closest(members, sketches, 0.8, most=1, frame_pairs=5)
    parts = list(compared[1][1]([met.toPandas()]))
    assert len(parts) > 1 and sum(map(len, parts)) == len(found)


def test_apportionment_follows_the_highest_quotients(spark):
    votes = [53, 24, 23, 0, 7, 7]
    table = spark.createDataFrame([(0, k, float(v), 31) for k, v in enumerate(votes)],
                                  "g int, unit int, votes double, seats int")
    found = {r["unit"]: r["won"] for r in mixture.apportion(table, ["g"], "votes", "seats", "won").collect()}
    seats = [0] * len(votes)
    for _ in range(31):
        seats[max(range(len(votes)), key=lambda k: (votes[k] / (2 * seats[k] + 1), votes[k], -k))] += 1
    assert [found[k] for k in range(len(votes))] == seats


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = quality.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    share = (scores.filter("held_out").join(labels, "doc_id").filter("quality is not null")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0])
    assert share >= 0.95


def test_quality_of_odd_rows(spark, rows):
    docs = frame(spark, rows)
    known = docs.select("label", quality.statistics(F.col("text")).alias("x"))
    for model in (quality.fit(known), quality.fit(known.limit(0))):
        found = quality.score(docs, model).collect()
        assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)


def test_quality_reads_each_text_once(spark, tmp_path):
    """The scores come from the numbers that the model was fitted on, for odd rows too."""
    texts = ["Some made-up words, for this test.", "menu | home | 1 2 3 | menu", "", None, "a b \U0001f600 " * 40]
    rows = [(k % 17 if k % 19 else None, texts[k % 5]) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2 if k % 7 else None) for k in (*range(17), 3)], "doc_id long, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    docs, labels = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality.quality_scores(spark, str(tmp_path))
    assert not any("documents.parquet" in name for name in scores.inputFiles())
    expected = quality.score(docs, quality.fit(quality.labelled_documents(docs, labels)))
    order = lambda found: sorted((r["doc_id"] is None, r["doc_id"] or 0, r["score"]) for r in found.collect())
    assert [r[:2] for r in order(scores)] == [r[:2] for r in order(expected)] and scores.count() == 60
    assert np.allclose([r[2] for r in order(scores)], [r[2] for r in order(expected)])
