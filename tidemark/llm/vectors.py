"""Steps that the vector searches share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def sample_rows(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, the same for the same table: those whose hashed
    ids come first."""
    found = (vectors.select("vector", F.xxhash64("vec_id").alias("at"), "vec_id")
             .orderBy("at", "vec_id").limit(rows).select("vector").toPandas())
    return matrix(found["vector"]) if len(found) else np.zeros((0, 0))


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    gaps = (rows ** 2).sum(1)[:, None] - 2 * rows @ points.T + (points ** 2).sum(1)
    return np.maximum(gaps, 0)


def best(found: DataFrame, k: int, score: Column) -> DataFrame:
    """Rank each query's candidates, equal scores by the smaller id."""
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest scores, equal ones by the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))][:k]
