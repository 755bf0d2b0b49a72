"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a few statistics, transformed so that they are roughly
normal.  Both classes get a mean and a covariance of their own, the latter
shrunk towards the pooled diagonal so that it can always be inverted.  The
score of a text is the logistic of the difference of the two log densities,
computed with Cholesky factors that are worked out once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidemark.llm.common import prepare, read, written

STATISTICS = ("words", "word_length", "long_words", "distinct_words", "repeated_neighbours",
              "upper_case", "digits", "symbols", "bars", "line_breaks", "sentence_ends",
              "top_word")
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text; an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    n, size = len(words), len(data)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    share = lambda count, total: float(np.arcsin(np.sqrt(min(1.0, count / total))))
    found = lambda chars: size - len(data.translate(None, chars))
    return [
        np.log1p(n), np.log(size / n), share(sum(len(w) > 12 for w in words), n),
        share(len(counts), n), share(sum(a == b for a, b in zip(words, words[1:])), n),
        share(found(UPPER), size), share(found(DIGITS), size), share(found(SYMBOLS), size),
        share(data.count(b" | "), n), share(data.count(b"\n"), n), share(data.count(b"."), n),
        share(max(counts.values()), n),
    ]


def statistics(text: Column) -> Column:
    """The transformed statistics of a text column, null taken as empty."""
    def rows(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return F.pandas_udf(rows, ArrayType(DoubleType()))(F.coalesce(text, F.lit("")))


@dataclass
class Discriminant:
    """Class log priors, means and inverse Cholesky factors."""

    offsets: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for rows of statistics."""
        white = np.einsum("cij,ncj->nci", self.whiteners, rows[:, None, :] - self.means)
        log_density = self.offsets - 0.5 * (white ** 2).sum(axis=2)
        gap = np.clip(log_density[:, 1] - log_density[:, 0], -500, 500)
        return 1 / (1 + np.exp(-gap))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit the two classes on every row whose ``label`` is 0 or 1.

    The other column, ``x``, holds the :func:`statistics` of the text.

    Only sums of the statistics and of their products leave the executors.  A
    class without rows takes the pooled mean and covariance, so that scores
    then follow the class shares; rows with other labels are left out.
    """
    prepare(labelled.sparkSession)
    size = len(STATISTICS)
    rows = labelled.filter(F.col("label").isin(0, 1)).select(F.col("label").cast("int"), "x")

    def moments(batches):
        for batch in batches:
            for value, part in batch.groupby("label"):
                x = np.column_stack([np.ones(len(part)), np.stack(part["x"])])
                yield pd.DataFrame({"label": value, "cell": np.arange((size + 1) ** 2),
                                    "total": (x.T @ x).ravel()})

    sums = np.zeros((2, (size + 1) ** 2))
    found = (rows.mapInPandas(moments, "label int, cell int, total double")
             .groupBy("label", "cell").agg(F.sum("total").alias("total")))
    for row in found.collect():  # two small matrices
        sums[row["label"], row["cell"]] = row["total"]
    return discriminant(sums.reshape(2, size + 1, size + 1), shrinkage)


def discriminant(sums: np.ndarray, shrinkage: float) -> Discriminant:
    """Means, shrunk covariances and their factors from sums of products."""
    def moments(total):
        n = max(total[0, 0], 1.0)
        mean = total[0, 1:] / n
        return mean, total[1:, 1:] / n - np.outer(mean, mean)

    pooled_mean, pooled = moments(sums.sum(axis=0))
    target = np.diag(np.diag(pooled) + 1e-3)
    offsets, means, whiteners = [], [], []
    for total in sums:
        mean, own = moments(total) if total[0, 0] else (pooled_mean, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * target)
        prior = (total[0, 0] + 1) / (sums[:, 0, 0].sum() + 2)
        offsets.append(np.log(prior) - np.log(np.diag(factor)).sum())
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
    return Discriminant(np.array(offsets), np.array(means), np.array(whiteners))


def score(docs: DataFrame, model: Discriminant, text: str = "text", out: str = "score",
          x: Column | None = None) -> DataFrame:
    """Add the probability that a text is good; null texts count as empty.

    ``x`` are the :func:`statistics` of the text, where they are known already.
    """
    prepare(docs.sparkSession)
    known = x is not None

    def scores(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series(dtype="float64")
        return pd.Series(model.scores(np.stack(rows if known else rows.map(text_statistics))))

    seen = x if known else F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.pandas_udf(scores, DoubleType())(seen))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, x: Column | None = None) -> DataFrame:
    """Statistics and labels of the documents that a model may learn from.

    Texts are reduced before the join, so only a few numbers of each are shuffled.
    ``x`` are these numbers, where they are known already.
    Labels that are null take no part; of several labels of a document the
    largest counts.
    """
    known = (labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    prepare(docs.sparkSession)
    x = statistics(F.col("text")) if x is None else x
    return docs.select("doc_id", x.alias("x")).join(known, "doc_id")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model learnt from the labelled ones.

    Both read the same statistics of a text, which are worked out once.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    prepare(spark)
    reduced = written(docs.select("doc_id", statistics(F.col("text")).alias("x")), "text-statistics")
    model = fit(labelled_documents(reduced, read(spark, data_dir, "labels"), F.col("x")))
    return score(reduced, model, x=F.col("x")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
