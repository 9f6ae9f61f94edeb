"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscreen.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """node and component of every node in ``links`` (columns a and b, long).

    ``component`` is the smallest node that the links reach. In every turn a
    node takes the smallest label among its neighbours' and its own, and then
    the label that this label has itself, so long chains shrink by halves.
    Labels live in stored tables, which keeps the plans short and lets Spark
    split a node with very many links when it joins them. The result is a table
    of ``scratch``.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b")
    both = scratch.keep(both.distinct(), "links")
    labels = scratch.keep(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, labels["node"] == heard["a"]).select("node", F.least("component", "heard").alias("by"), "component")
        step = labels.select(F.col("node").alias("of"), F.col("component").alias("further"))
        jumped = lower.join(step, lower["by"] == step["of"], "left").select(
            "node", F.least("by", F.coalesce("further", "by")).alias("component"), F.col("component").alias("before")
        )
        jumped = scratch.keep(jumped, "labels")
        scratch.drop(labels)
        labels = jumped
        if jumped.filter("component <> before").isEmpty():
            scratch.drop(both)
            return labels
