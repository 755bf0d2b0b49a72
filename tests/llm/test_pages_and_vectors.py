"""Page text, archives and vector searches on small made-up tables."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import archives, exact_search, near_search
from tidemark.llm.html_text import extract, main_text
from tidemark.session import job_dir

PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><p>We use cookies, many of them, all day long.</p></div>
<div id="content"><h1>A &amp; B</h1><p>First, with <b>bold</b>
 text,<br>and a <a href="#">link</a>.<p>Second&nbsp;one<script>var t="</p>";</script>
<ul><li>x<li>y</ul></div><aside><p>See also, among others, this.</p></aside>
<form><p>Sign up</p></form><div class="comments"><p>Nice, really nice, thanks, bye.</p></div>
<footer><p>&copy; us</p></footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it():
    assert main_text(PAGE) == "A & B\n\nFirst, with bold text, and a link.\n\nSecond one\n\nx\n\ny"


def test_articles_side_by_side_and_share_prices_are_text():
    part = "<article><h2>{0}</h2><p>{0} goes on, at length, and on, as texts do.</p></article>"
    teaser = "<article><p><a href='/x'>Another, story, that, is, told, elsewhere</a></p></article>"
    page = f"<main>{part.format('One')}{part.format('Two')}{teaser}</main>"
    assert main_text(page).split("\n\n") == [
        "One", "One goes on, at length, and on, as texts do.",
        "Two", "Two goes on, at length, and on, as texts do."]
    page = ("<article><p>It rose, again, and again, on Monday.</p><p class='share-price'>It is at 5 now.</p>"
            "<div class='share-buttons'>Tell a friend</div><div class='share'>Send</div></article>")
    assert main_text(page) == "It rose, again, and again, on Monday.\n\nIt is at 5 now."


def test_main_text_of_odd_pages(spark):
    pages = ["", None, "<p>", "just text", "<p>a<p>a", "</div></p>x<b><i>y", "<div>" * 3000 + "deep"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    found = [r["text"] for r in extract(table).orderBy("page_id").collect()]
    assert found == ["", "", "", "just text", "a\n\na", "xy", "deep"]


def test_archives_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", long + "x"), (4, "u", "short"),
             (5, "u", "short"), (6, "u", ""), (7, "u", None), (8, "u", long), (9, "u", "a\r\n\r\nb" * 9)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    folder = job_dir(spark, "archives")
    index = archives.write_archives(archives.mark_revisits(table.drop("digest")), folder, archive_bytes=600)
    found = {r["page_id"]: r for r in archives.read_records(index, folder, gap=0, most=700).collect()}
    assert sorted(found) == [p[0] for p in pages]
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert row["payload_bytes"] == len(payload)
        assert row["refers_to"] == (8 if page_id in (1, 2) else None)
        assert row["payload"] == (None if page_id in (1, 2) else payload)
    some = archives.read_records(index.filter("page_id in (3, 9)"), folder).collect()
    assert sorted(r["page_id"] for r in some) == [3, 9]


@pytest.fixture(scope="module")
def points():
    rows = np.random.default_rng(5).normal(size=(700, 6)).round(2)
    rows[100:400] = rows[100]
    return rows


def ranked(points, scores, k):
    ids = np.arange(len(points))
    return {q: [i for i in ids[np.lexsort((ids, scores[q]))] if i != q][:k] for q in range(0, len(points), 7)}


def results(found):
    out = {}
    for row in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(row["query_id"], []).append(row["vec_id"])
    return out


def test_exact_search_equals_brute_force(spark, points):
    whole = np.floor(points * 100).astype(int)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "vec_id long, vector array<long>")
    found = exact_search.search(table, table.filter("vec_id % 7 = 0"), 5, pivots=9, block_rows=50, block_queries=30)
    assert results(found) == ranked(whole, -(whole @ whole.T), 5)
    assert exact_search.search(table.limit(0), table.limit(0)).collect() == []
    assert len(exact_search.search(table.limit(3), table.limit(3)).collect()) == 6


def test_near_search_finds_most_neighbours(spark, points):
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, vector array<double>")
    found = results(near_search.search(table, table.filter("vec_id % 7 = 0"), 5, list_rows=20))
    exact = ranked(points, ((points[:, None] - points) ** 2).sum(2), 5)
    assert np.mean([len({*found[q]} & {*exact[q]}) / 5 for q in exact]) >= 0.9
    assert near_search.search(table.limit(0), table.limit(0)).collect() == []
    assert len(near_search.search(table.limit(3), table.limit(3)).collect()) == 6


def test_near_search_reads_more_of_many_lists(spark):
    """Vectors without clusters, whose neighbours lie on many lists."""
    points = np.random.default_rng(5).normal(size=(6000, 48))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, vector array<double>")
    found = results(near_search.search(table, table.filter("vec_id % 60 = 0"), 10, list_rows=10, lists_read=6))
    hits = 0
    for q in range(0, 6000, 60):
        away = ((points - points[q]) ** 2).sum(1)
        hits += len({*np.argsort(away)[1:11].tolist()} & {*found[q]})
    assert hits / 1000 >= 0.9


def test_graph_reaches_clusters_far_from_each_other():
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(40, 16))
    near = lambda count: middles[np.arange(count) % 40] + 0.02 * draw.normal(size=(count, 16))
    centroids = near(1200)
    graph = near_search.CentroidGraph(centroids)
    hits = 0
    for query in near(80):
        true = np.argsort(((centroids - query) ** 2).sum(1))[:20].tolist()
        hits += len({*true} & {k for _, k in graph.nearest(query, 20)})
    assert hits / 1600 >= 0.9
