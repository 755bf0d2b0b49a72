"""Repetition rules, ranked search and spelling variants against plain versions."""

import math
import random
import re
from collections import Counter

from tidemark.llm.ranked_search import search
from tidemark.llm.repetition import judge, measured
from tidemark.llm.spelling import document_words, group_variants

# Made-up texts with odd rows: empty, white space only, no words, NUL, repeats.
ODD = [None, "", "  \n\t", "a", "a a a a a a", "!!! ...", "\0 b\0 b", "é é é\né é é", "x<y #1 #1"]


def sample(count, words, seed, kinds="abcdé"):
    draw = random.Random(seed)
    return ["".join(draw.choice(kinds) + draw.choice([" ", " ", "\n", " \t", ", "]) for _ in range(draw.randrange(words)))
            for _ in range(count)]


def plain_measures(text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    windows = Counter(tuple(words[i:i + 3]) for i in range(n - 2))
    repeated = {i + d for i in range(n - 2) if windows[tuple(words[i:i + 3])] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    spans = {i + d for i in range(n) if longest[i] >= least for d in range(longest[i])}
    return [n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(spans), max(longest, default=0)], spans


def test_repetition_equals_comparing_all_suffixes():
    texts = [text or "" for text in ODD] + sample(200, 40, 1)
    for text, row in zip(texts, measured(texts, 4).itertuples(index=False)):
        counts, spans = plain_measures(text, 4)
        assert list(row)[:7] == counts, text
        assert {k for s in row.repeats for k in range(s["start"], s["end"])} == spans


def test_verdicts(spark):
    """A made-up text of distinct words passes until a long passage of it is repeated."""
    prose = " ".join(f"w{k}" for k in range(400))
    passage = " ".join(f"w{k}" for k in range(110))
    texts = [prose, f"{prose} {passage}", "too short", None, " ".join(["again and again"] * 40)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: r for r in judge(docs).collect()}
    assert [rows[k]["kept"] for k in range(5)] == [True, False, False, False, False]
    assert [rows[k]["base_failed"] for k in range(5)] == [False, False, True, True, True]
    assert rows[1]["longest_repeat"] == 110 and len(rows[1]["repeats"]) == 2
    assert judge(docs.limit(0)).count() == 0


def plain_search(docs, items, kept):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(k, Counter(terms(text))) for k, text in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    found = {}
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m = 50 + 50 * counts.total() * n // length
            score = 0
            for term in set(terms(text)) & set(counts):
                holders = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            if score:
                scores.append((-score, doc))
        found |= {(item, k + 1): (doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:kept])}
    return found


def test_search_equals_scoring_all_documents(spark):
    texts = ODD + sample(300, 60, 2, ["a", "B", "b", "cc", "é", "d9", "rare"]) + ["b cc"] * 5
    docs = list(enumerate(texts))
    items = [(1, "b rare É"), (2, "A cc a"), (3, None), (4, "?"), (5, "unknown"), (2, "A cc a")]
    ranked = search(spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, n int"),
                    spark.createDataFrame(items, "item_id long, text string"), kept=7, block=2)
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in ranked.collect()}
    assert got == plain_search(docs, items[:5], 7)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def plain_variants(counts, ratio):
    edits = lambda a, b: (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or (
        abs(len(a) - len(b)) == 1 and any(max(a, b, key=len)[:k] + max(a, b, key=len)[k + 1:] == min(a, b, key=len)
                                          for k in range(max(len(a), len(b)))))
    near = {a: [b for b in counts if edits(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    found = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return found


def test_variants_equal_comparing_all_words(spark):
    """Made-up words over two letters, so that most are near others, with chains of forms."""
    draw = random.Random(4)
    counts = {"".join(draw.choices("ab", k=draw.choice([3, 4, 5, 6]))): draw.choice([1, 2, 5, 10, 50, 300])
              for _ in range(60)}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",), ("ab",)]
    found = group_variants(spark.createDataFrame(rows, "word string"), least_letters=3, least_count=2, ratio=5)
    expected = plain_variants({w: n for w, n in counts.items() if n > 1}, 5)
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == expected
    assert any(root != form for form, root, *_ in expected.values() if form)
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ abc9DEFœx"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in document_words(docs).collect()] == [
        (1, "Été"), (1, "ÉtÉ"), (1, "abc"), (1, "def"), (1, "x")]
