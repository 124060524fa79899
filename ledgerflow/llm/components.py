"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def connect(links: DataFrame) -> DataFrame:
    """set_id and label (the smallest id it is connected with) of every end of the links (a, b).

    Every node points to the smallest node it knows of. Each round links the
    neighbours of a node to the smallest of them, larger ones first, then smaller
    ones, until only stars are left; the number of rounds grows with the
    logarithm of a component's size. No row holds more than one link.
    """

    def both(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select("b", "a"))

    def star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
        near = edges.join(lowest, "a")
        return near.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")).where("a <> b")

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours of a node are linked to the smallest of its neighbours and itself.
        known = both(edges)
        lowest = known.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = stored(star(known.where("b > a"), lowest).distinct())
        # A node and its smaller neighbours are linked to the smallest of them.
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(star(edges, lowest).union(lowest).distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())
        if now == before:
            return edges.select(F.col("a").alias("set_id"), F.col("b").alias("label")).union(edges.select("b", "b").distinct())
        before = now
