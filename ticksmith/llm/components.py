"""Connected components by alternating large-star and small-star steps.

Each step is one aggregation and one join over the edges, both with one row
per edge, and the number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ticksmith.session import staged


def _linked_to_smallest(neighbours: DataFrame, keep) -> DataFrame:
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return neighbours.join(smallest, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; component is the smallest id reached.

    Nodes without an edge to another node are absent. Repeated edges, either
    direction and self-loops are allowed.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    pairs = staged(pairs, "edges")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_smallest(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _linked_to_smallest(down, F.lit(True)).union(
            down.groupBy("u").agg(F.min("v").alias("v"))).where("u <> v").distinct()
        pairs = staged(small, "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
