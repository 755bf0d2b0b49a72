"""Connected classes of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def connected(links: DataFrame) -> DataFrame:
    """The class of every linked node, named by its smallest member.

    ``links`` has ``a`` and ``b``.  Each round gives a node the smallest class
    among its own and its neighbours', then follows that class to the one it has
    joined itself, which halves long paths.  Rounds end when no class changes.
    A node with many links is only ever aggregated, never gathered.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("class")), "classes")
    while True:
        near = (both.join(classes, both["b"] == classes["node"]).groupBy("a")
                .agg(F.min("class").alias("near")))
        lower = classes.join(near, classes["node"] == near["a"]).select(
            "node", F.col("class").alias("was"), F.least("class", "near").alias("class"))
        target = classes.select(F.col("node").alias("at"), F.col("class").alias("beyond"))
        jumped = written(lower.join(target, lower["class"] == target["at"], "left").select(
            "node", "was", F.least("class", "beyond").alias("class")), "classes")
        classes = jumped.select("node", "class")
        if jumped.filter("class != was").isEmpty():
            return classes
