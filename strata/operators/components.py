"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import workspace


def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (columns a and b): node and component, the smallest node it is linked with.

    Nodes are of any type with an order, such as numbers or structs, and never NULL.

    In each round every node takes its smallest neighbour as its parent, and
    its other neighbours are linked with that parent; then parents are linked
    with their own. Distances halve, so the rounds grow with the logarithm of
    the longest path. Each round is written to the shared workspace, which
    ends its lineage. No node's neighbours are ever brought together: only
    minima are taken per node.
    """
    spark, base = links.sparkSession, workspace(links.sparkSession, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def both_ways(frame: DataFrame) -> DataFrame:
        return frame.union(frame.select("b", "a"))

    edges = stored(links.select("a", "b").where("a != b").distinct(), "0")
    number = 0
    while True:
        number += 1
        ways = both_ways(edges)
        parents = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent"))
        # Each neighbour of a node goes below the node's parent, and so does the node.
        moved = ways.join(parents, "a").select(F.col("b").alias("a"), F.col("parent").alias("b"))
        moved = moved.union(parents.select("a", "parent")).where("a != b")
        moved = moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        after = stored(moved, str(number))
        # The end is a forest of stars: nobody has two parents, and no parent has one.
        several = after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        inner = after.select(F.col("b").alias("a")).join(after.select("a"), "a", "left_semi")
        edges = after
        if several.union(inner).isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
