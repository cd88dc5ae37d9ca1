"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: node, component.

    ``edges`` has two columns of node numbers; direction does not matter.
    Only nodes with an edge to another node are returned. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, which leaves one star per component after a number of
    rounds that grows with the logarithm of the graph. Neighbours are never
    gathered in one row.
    """
    a, b = edges.columns
    links = stored(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct(), "links"
    )
    before = None
    while True:
        # Larger neighbours of a node move to the smallest node it knows, itself included.
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        large = both.filter("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        # Smaller neighbours and the node itself move to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = stored(small.filter("high > low").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = now
