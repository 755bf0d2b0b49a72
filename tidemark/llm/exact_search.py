"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by their nearest pivot.  A group's summary, its size and
its radius around the pivot, bounds every score a query can reach in it, from
below and from above.  The lower bounds show a score that k vectors reach for
certain; a query is sent only to groups whose upper bound is not below it, and
each group is searched locally.  Large groups are split into blocks, so a group
of copies of one vector does not end in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read, written
from tidemark.llm.vectors import best, is_finite, leading, matrix, sample_rows, squared_distances

FOUND = "query_id long, vec_id long, score long"


def reachable_groups(query: np.ndarray, pivots: np.ndarray, radii: np.ndarray,
                     sizes: np.ndarray, k: int) -> np.ndarray:
    """Groups that may hold one of the k best vectors for a query.

    One vector more than k is asked of the lower bounds, since the query's own
    vector may be among those counted.  The margin covers rounding.
    """
    centre = pivots @ query
    reach = np.linalg.norm(query) * radii
    margin = 1e-9 * (np.abs(centre) + reach) + 1e-6
    low, high = centre - reach - margin, centre + reach + margin
    order = np.argsort(-low, kind="stable")
    enough = np.flatnonzero(np.cumsum(sizes[order]) > k)
    floor = low[order[enough[0]]] if len(enough) else -np.inf
    return np.flatnonzero((high >= floor) & (sizes > 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64,
           block_rows: int = 4096, block_queries: int = 16384) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.
    A query never finds rows with its own id.  Equal scores go to the smaller
    id; with fewer candidates than k all are returned.  Empty tables give an
    empty result.
    """
    spark = vectors.sparkSession
    prepare(spark)
    points = sample_rows(vectors, pivots)
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def group(batches):
        for batch in batches:
            if len(batch):
                away = squared_distances(matrix(batch["vector"]), points)
                yield batch.assign(cell=away.argmin(1), away=np.sqrt(away.min(1)))

    cells = written(vectors.select("vec_id", "vector").mapInPandas(
        group, "vec_id long, vector array<long>, cell int, away double"), "vector-cells")
    radii, sizes = np.zeros(len(points)), np.zeros(len(points))
    for row in cells.groupBy("cell").agg(F.max("away").alias("r"), F.count("*").alias("n")).collect():
        radii[row["cell"]], sizes[row["cell"]] = row["r"] * (1 + 1e-6) + 1e-3, row["n"]
    blocks = np.maximum(1, np.ceil(sizes / block_rows)).astype(int)
    query_blocks = max(1, -(-queries.count() // block_queries))

    def route(batches):
        for batch in batches:
            reached = [reachable_groups(np.array(q, float), points, radii, sizes, k)
                       for q in batch["vector"]]
            targets = [[(c, b) for c in cs for b in range(blocks[c])] for cs in reached]
            out = batch.assign(target=targets).explode("target").dropna(subset=["target"])
            if len(out):
                out["cell"], out["block"] = zip(*out.pop("target"))
                yield out

    def solve(key, data, asked):
        if not len(data) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, rows = data["vec_id"].to_numpy(), np.stack(data["vector"].to_numpy())
        found = []
        for query, vector in zip(asked["vec_id"].tolist(), asked["vector"]):
            scores = rows @ np.asarray(vector)
            others = np.flatnonzero(ids != query)
            top = others[leading(-scores[others], ids[others], k)]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": scores[top]}))
        return pd.concat(found)

    size_of = F.array(*[F.lit(int(b)) for b in blocks])
    keys = ["cell", "block", "part"]
    data = (cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), size_of[F.col("cell")]).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
            .select("vec_id", "vector", *keys))
    asked = (queries.select("vec_id", "vector").repartition("vec_id")
             .mapInPandas(route, "vec_id long, vector array<long>, cell int, block int")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")))
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(solve, FOUND)
    return best(found, k, F.col("score").desc())


def quantised_neighbours(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten best matches of every hundredth vector by whole-number product."""
    vectors = (read(spark, data_dir, "embeddings").filter(is_finite(F.col("embedding")))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
                       .alias("vector")))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
