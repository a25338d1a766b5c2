"""Connected components of a graph that is only ever held by Spark's tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, the smallest node in it.

    The smallest nodes themselves stand for their components and have no row. ``links``
    has the columns ``a`` and ``b`` (long). Each turn first ties every node's
    larger neighbours to its smallest one, then every node and its smaller neighbours to
    the smallest of them, until each component is a star around its smallest node. The
    turns needed grow with the logarithm of the number of nodes, and a node with very many
    links is only ever aggregated or split over tasks by the join.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("lowest"))
        outer = both.join(lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        lowest = outer.groupBy("node").agg(F.min("to").alias("lowest"))
        inner = outer.join(lowest, "node").where("to > lowest").select(F.col("to").alias("node"), "lowest")
        edges = materialize(inner.union(lowest.select("node", "lowest")).distinct().toDF("node", "to"))
    return edges.withColumnRenamed("to", "component")
