"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import written_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of an edge that is not its component's smallest.

    ``edges`` has two long columns. Alternating star steps: each node first hands
    its larger neighbours to the smallest one it knows, then its smaller ones,
    until every component is a star around its smallest node. A step is one
    aggregation and one join over the edges, with minima taken before the
    shuffle, so a node with very many edges is no hot spot.
    """
    left, right = edges.columns
    links = written_table(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where("node > root").distinct(), "components")
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
        state = tuple(state.first())
        if state == known or not state[0]:
            return links.withColumnRenamed("root", "component")
        known = state
        both = links.union(links.select(F.col("root"), F.col("node")))
        low = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(least, "node").where("root > low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = written_table(
            small.union(least.withColumnRenamed("low", "root")).distinct(), "components")


def local_components(left, right, count: int):
    """Component labels, the smallest index each, of ``count`` nodes in one task."""
    import numpy as np

    labels = np.arange(count)
    while len(left):
        low = np.minimum(labels[left], labels[right])
        if (labels[left] == low).all() and (labels[right] == low).all():
            break
        np.minimum.at(labels, labels[left], low)
        np.minimum.at(labels, labels[right], low)
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
    return labels
