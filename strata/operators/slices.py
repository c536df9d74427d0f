"""Look at neighbouring rows of a sorted table without bringing a whole group to one task.

A window partitioned by a key puts all rows of that key in one task, which a key
holding a large share of the table makes endless. Here the table is cut into
slices along its sort order instead, so that such a key is spread over many of
them; only the rows at the edges of slices, one each, are looked at together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.files import write_new

SLICE = "__slice"


def in_slices(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Write ``df`` to a new location and read it back with ``__slice``, which rises along ``order``.

    Slices are of about even size where ``order`` tells rows apart; rows equal
    in it share a slice. Written once, so that a lost task cannot cut the table elsewhere.
    """
    write_new(df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()), path)
    return df.sparkSession.read.parquet(path)


def neighbour_inside(value: Column, order: Sequence[str], following: bool = False) -> Column:
    """``value`` of the row before (or ``following``) within a slice; NULL at its edge."""
    return (F.lead if following else F.lag)(value).over(Window.partitionBy(SLICE).orderBy(*order))


def _edges(sliced: DataFrame, value: Column, order: Sequence[str], following: bool) -> DataFrame:
    """Per slice, ``value`` of the row just outside it: one row per slice, so it is broadcast."""
    edge = (F.min_by if following else F.max_by)(value, F.struct(*order))
    edges = sliced.groupBy(SLICE).agg(edge.alias("__edge"))
    across = (F.lead if following else F.lag)("__edge").over(Window.orderBy(SLICE))
    return F.broadcast(edges.select(SLICE, across.alias("__edge")))


def with_edges(sliced: DataFrame, name: str, value: Column, order: Sequence[str], following: bool = False) -> DataFrame:
    """Fill :func:`neighbour_inside`, held as column ``name``, at the edges of slices. The table itself is not shuffled."""
    return sliced.join(_edges(sliced, value, order, following), SLICE, "left").withColumn(name, F.coalesce(name, "__edge")).drop("__edge")


def with_neighbour(sliced: DataFrame, name: str, value: Column, order: Sequence[str], following: bool = False) -> DataFrame:
    """Add ``value`` of the row before (or ``following``) in the order of the whole table, as column ``name``.

    ``value`` must not be NULL; the table's first (or last) row gets NULL.
    """
    inside = sliced.withColumn(name, neighbour_inside(value, order, following))
    return inside.join(_edges(sliced, value, order, following), SLICE, "left").withColumn(name, F.coalesce(name, "__edge")).drop("__edge")


def with_position(sliced: DataFrame, name: str, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of each group from 0, as column ``name``; the slices must follow groups, then order."""
    inside = F.row_number().over(Window.partitionBy(SLICE, *groups).orderBy(*order))
    # One row per group and slice that it lies in; a group in many slices has few rows for its size.
    counts = sliced.groupBy(*groups, SLICE).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*groups).orderBy(SLICE)) - F.col("__n")
    counts = counts.select(*(F.col(g).alias(f"__g{k}") for k, g in enumerate(groups)), F.col(SLICE).alias("__s"), before.alias("__before"))
    same = F.col(SLICE) == F.col("__s")
    for k, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__g{k}"))
    placed = sliced.withColumn(name, inside).join(counts.where("__before > 0"), same, "left")
    return placed.withColumn(name, F.col(name) - 1 + F.coalesce("__before", F.lit(0))).select(*sliced.columns, name)
