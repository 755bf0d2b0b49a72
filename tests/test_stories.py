"""Stories of near-duplicate headlines against a comparison of all pairs."""

import datetime as dt
import random

from tidemark.operators.stories import chained, group_stories, similar_texts

DAY = dt.datetime(2025, 3, 1, 23, 30)
WIRE = "item_id long, ticker string, published_at timestamp_ntz, outlet string, title string"


def test_similar_texts_are_those_of_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    sets = set()
    for _ in range(60):
        story = rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 14))
        for _ in range(6):
            edited = set(story) - set(rng.sample(story, rng.randint(0, min(2, len(story) - 1))))
            edited |= set(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(0, 2)))
            sets.add((rng.choice(["X", "Y"]), tuple(sorted(edited))))
    rows = [(i, ticker, list(words)) for i, (ticker, words) in enumerate(sorted(sets))]
    texts = spark.createDataFrame(rows, "id long, ticker string, words array<string>")
    found = [tuple(sorted(r)) for r in similar_texts(texts).collect()]
    expected = {(i, j) for i, s, a in rows for j, t, b in rows if i < j and s == t
                and 10 * len(set(a) & set(b)) >= 7 * len(set(a) | set(b))}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_long_chains_have_one_class(spark):
    order = list(range(100))
    random.Random(3).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(200, 201)]
    classes = dict(chained(spark.createDataFrame(links, "a long, b long")).collect())
    assert classes == {**dict.fromkeys(range(100), 0), 200: 200, 201: 200}


def test_copies_share_a_day_and_odd_titles_stay_out(spark):
    # Headlines made up for the test.
    rows = [(7, "T", DAY, None, "Acme buys Bolt for 3 bln"),
            (5, "T", DAY, "a", "  ACME: buys bolt -- for 3 bln!"),
            (9, "T", DAY + dt.timedelta(hours=1), "b", "UPDATE Acme buys Bolt for 3 bln"),
            (1, "U", DAY, "a", "Acme buys Bolt for 3 bln"),
            (2, "T", DAY, "a", None), (3, "T", DAY, "a", "  "), (4, "T", DAY, "a", "*** !"),
            (6, "T", DAY, "a", "Ωmega"), (8, "T", DAY, "a", "acme acme")]
    got = {r.item_id: (r.cluster_id, r.cluster_size, r.weight)
           for r in group_stories(spark.createDataFrame(rows, WIRE)).collect()}
    assert got == {7: (5, 3, 0.5), 5: (5, 3, 0.5), 9: (5, 3, 1.0), 1: (1, 1, 1.0),
                   6: (6, 1, 1.0), 8: (8, 1, 1.0)}


def test_an_empty_wire_has_no_stories(spark):
    assert group_stories(spark.createDataFrame([], WIRE)).collect() == []
