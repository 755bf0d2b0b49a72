"""Approximate nearest neighbours over balanced posting lists.

Centroids fitted on a bounded sample define the lists.  Every vector is put on
the list of its nearest centroid, and vectors near a border on the lists of
further centroids too, so that a query finds them from either side.  A query
walks a neighbour graph over the centroids, held in memory, and reads the lists
whose centroids are not much farther away than the nearest.  How many that takes
depends on the table, so it is measured on a few queries whose true neighbours a
scan finds.  Long lists are split into parts of even size that are searched apart.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read, written
from tidemark.llm.vectors import best, is_finite, leading, matrix, sample_rows, squared_distances

FOUND = "query_id long, vec_id long, score double"


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of about equally filled clusters.

    Each round moves the centroids to the means of their rows; a cluster that
    holds more than its share looks farther away in the next round, and an empty
    one restarts at the row that is farthest from its centroid.
    """
    centroids = sample[:: max(1, len(sample) // count)][:count].copy()
    penalty = np.zeros(len(centroids))
    for _ in range(rounds):
        away = squared_distances(sample, centroids)
        nearest = (away + penalty).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        full = sizes > 0
        centroids[full] = sums[full] / sizes[full, None]
        far = np.argsort(-away[np.arange(len(sample)), nearest])[:(~full).sum()]
        centroids[~full] = sample[far]
        spread = away[np.arange(len(sample)), nearest].mean()
        penalty += 0.1 * spread * (sizes / sizes.mean() - 1)
    return centroids


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Positions of points chosen one by one, each the farthest from those before it."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


class CentroidGraph:
    """A neighbour graph over centroids, searched best first.

    Links lead both ways, so no centroid is out of reach because others are nearer
    to its neighbours.  Clusters far from each other share no links at all; a search
    therefore enters at centroids far apart, of which each such cluster has some.
    """

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        away = squared_distances(centroids, centroids)
        np.fill_diagonal(away, np.inf)
        near = np.argsort(away, axis=1, kind="stable")[:, :min(links, len(centroids) - 1)]
        self.links = [set(row) for row in near.tolist()]
        for at, row in enumerate(near.tolist()):
            for k in row:
                self.links[k].add(at)
        self.entries = far_apart(centroids, max(8, len(centroids) // 4))

    def nearest(self, query: np.ndarray, wanted: int) -> list[tuple[float, int]]:
        """About the ``wanted`` nearest centroids as (distance, number)."""
        seen = set(self.entries.tolist())
        distance = lambda ks: np.linalg.norm(self.centroids[ks] - query, axis=1).tolist()
        frontier = sorted(zip(distance(self.entries), self.entries.tolist()))[:wanted]
        kept = [(-d, k) for d, k in frontier]
        heapq.heapify(kept)
        while frontier:
            d, at = heapq.heappop(frontier)
            if len(kept) >= wanted and d > -kept[0][0]:
                break
            new = [k for k in self.links[at] if k not in seen]
            seen.update(new)
            for item in zip(distance(new), new) if new else ():
                heapq.heappush(frontier, item)
                heapq.heappush(kept, (-item[0], item[1]))
                if len(kept) > wanted:
                    heapq.heappop(kept)
        return sorted((-d, k) for d, k in kept)


def true_neighbours(vectors: DataFrame, probes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of a few queries, by a scan of all vectors."""
    asked, points = probes["vec_id"].to_numpy(), matrix(probes["vector"])

    def scan(batches):
        for batch in batches:
            if not len(batch):
                continue
            ids, found = batch["vec_id"].to_numpy(), []
            for query, away in zip(asked, np.sqrt(squared_distances(points, matrix(batch["vector"])))):
                others = np.flatnonzero(ids != query)
                top = others[leading(away[others], ids[others], k)]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": away[top]}))
            yield pd.concat(found)

    found = vectors.select("vec_id", "vector").mapInPandas(scan, FOUND)
    return best(found, k, F.col("score")).toPandas()


def reading_needed(vectors: DataFrame, queries: DataFrame, lists: DataFrame, centroids: np.ndarray,
                   k: int, recall: float, probes: int = 64) -> tuple[int, float]:
    """How many lists, and up to how many times the distance of the nearest one,
    a query must read to find the share ``recall`` of its true neighbours."""
    tried = (queries.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id")
             .limit(probes).toPandas())
    if not len(tried):
        return 1, 1.0
    true = true_neighbours(vectors, tried, k)
    held = (lists.filter(F.col("vec_id").isin(true["vec_id"].unique().tolist()))
            .select("vec_id", "list").toPandas().groupby("vec_id")["list"].agg(list))
    away = dict(zip(tried["vec_id"], np.sqrt(squared_distances(matrix(tried["vector"]), centroids))))
    nearest = [(away[q], away[q][held[v]].min()) for q, v in zip(true["query_id"], true["vec_id"])]
    if not nearest:
        return 1, 1.0
    count = [(distances <= d).sum() for distances, d in nearest]
    ratio = [d / max(distances.min(), 1e-12) for distances, d in nearest]
    return tuple(float(np.quantile(x, recall, method="higher")) for x in (count, ratio))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, list_rows: int = 512,
           most_lists: int = 4096, sample: int = 50_000, copies: int = 4, border: float = 1.15,
           lists_read: int = 48, reach: float = 1.6, recall: float = 0.97) -> DataFrame:
    """About the k nearest vectors of each query by Euclidean distance.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``.  There is a list
    for every ``list_rows`` vectors, at most ``most_lists``, fitted on at most
    ``sample`` rows; every vector is on one to ``copies`` lists, on further ones
    if their centroids are within ``border`` times the nearest distance.  A query
    reads ``lists_read`` lists within ``reach`` times the distance of the nearest.
    Both are raised to what a few queries need to find the share ``recall`` of their
    true neighbours, and a query reads more if its lists hold too few vectors.  Distances are exact, equal
    ones go to the smaller id, rows with the query's own id are left out.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = sample_rows(vectors, sample)
    if not len(rows):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = vectors.count()
    centroids = fit_centroids(rows, min(most_lists, max(1, total // list_rows), len(rows)))

    def post(batches):
        for batch in batches:
            if not len(batch):
                continue
            away = np.sqrt(squared_distances(matrix(batch["vector"]), centroids))
            order = np.argsort(away, axis=1, kind="stable")[:, :copies]
            near = np.take_along_axis(away, order, 1)
            row, rank = np.nonzero(near <= near[:, :1] * border)
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[row],
                                "vector": batch["vector"].to_numpy()[row],
                                "list": order[row, rank], "first": rank == 0})

    lists = written(vectors.select("vec_id", "vector").mapInPandas(
        post, "vec_id long, vector array<double>, list int, first boolean"), "posting-lists")
    sizes, own = np.zeros(len(centroids), int), np.zeros(len(centroids), int)
    for row in lists.groupBy("list").agg(F.count("*").alias("n"), F.sum(
            F.col("first").cast("int")).alias("own")).collect():
        sizes[row["list"]], own[row["list"]] = row["n"], row["own"]
    parts = np.maximum(1, np.ceil(sizes / (4 * list_rows))).astype(int)
    graph = CentroidGraph(centroids)
    count, ratio = reading_needed(vectors, queries, lists, centroids, k, recall)
    lists_read, reach = max(lists_read, int(count)), max(reach, ratio)

    def choose(query: np.ndarray) -> list[int]:
        wanted = lists_read
        while True:
            near = graph.nearest(query, wanted)
            chosen = [c for d, c in near[:lists_read] if d <= reach * near[0][0] + 1e-12]
            if own[chosen].sum() > k:
                return chosen
            chosen = [c for _, c in near]
            if own[chosen].sum() > k:
                return chosen
            if wanted >= len(centroids):
                return list(range(len(centroids)))
            wanted *= 4

    def route(batches):
        for batch in batches:
            targets = [[(c, p) for c in choose(np.asarray(q, float)) for p in range(parts[c])]
                       for q in batch["vector"]]
            out = batch.assign(target=targets).explode("target").dropna(subset=["target"])
            if len(out):
                out["list"], out["part"] = zip(*out.pop("target"))
                yield out

    def solve(key, data, asked):
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(data) and len(asked):
            ids, points = data["vec_id"].to_numpy(), matrix(data["vector"])
            for query, vector in zip(asked["vec_id"].tolist(), asked["vector"]):
                away = np.sqrt(((points - np.asarray(vector)) ** 2).sum(1))
                others = np.flatnonzero(ids != query)
                top = others[leading(away[others], ids[others], k)]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": away[top]}))
        return pd.concat(found[1:] or found).astype({"query_id": "int64", "vec_id": "int64"})

    parts_of = F.array(*[F.lit(int(p)) for p in parts])
    data = lists.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts_of[F.col("list")]).cast("int"))
    asked = queries.select("vec_id", "vector").repartition("vec_id").mapInPandas(
        route, "vec_id long, vector array<double>, list int, part int")
    found = (data.groupBy("list", "part").cogroup(asked.groupBy("list", "part"))
             .applyInPandas(solve, FOUND))
    return best(found.dropDuplicates(["query_id", "vec_id"]), k, F.col("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = (read(spark, data_dir, "embeddings").filter(is_finite(F.col("embedding")))
               .filter(F.exists("embedding", lambda x: x != 0))
               .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
