"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored


def components(links: DataFrame, job: str) -> DataFrame:
    """(node, label) for each node of the links (a, b): the smallest node that it is connected with.

    In each round every node joins its smallest neighbour, and only links between different such groups go on, so the
    graph shrinks fast. Every round is written out, and only whether links are left reaches the driver.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{job}-links")
    labels = None
    while True:
        joined = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")), f"{job}-labels")
        following = joined.select(F.col("node").alias("at"), F.col("label").alias("next"))
        if labels is None:
            labels = joined
        else:
            labels = stored(labels.join(following, F.col("label") == F.col("at"), "left").select("node", F.coalesce("next", "label").alias("label")), f"{job}-labels")
        from_group = edges.join(following, F.col("a") == F.col("at")).select(F.col("next").alias("a"), "b")
        between = from_group.join(following, F.col("b") == F.col("at")).select("a", F.col("next").alias("b"))
        edges = stored(between.where("a != b").distinct(), f"{job}-links")
        if not edges.limit(1).count():
            return labels
