"""Keep the latest record per key.

``row_number() = 1`` over a window partitioned by the key is planned by
Spark as a partial top-1 before the shuffle and a final top-1 after it
(``WindowGroupLimit``). Each map task therefore sends at most one row per
key, so a key that holds a large share of all rows, such as a shared
placeholder account, does not turn into one huge sort after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schema import BATCH, KEY, LINE, ORDER_BY


def newest_first(order_by: str = ORDER_BY, tiebreak: Sequence[str] = (BATCH, LINE)) -> list[Column]:
    """Sort order that puts the newest record first.

    NULL timestamps rank below any value; ties go to the greater
    ``tiebreak`` values in turn.
    """
    return [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly by all their values, so that one task's share doesn't grow with the files they lie in.

    :func:`latest_per_key` sorts what a task has read before it shuffles; a well-packed
    file holds far more rows than its size tells.
    """
    return df.repartition(F.xxhash64(*df.columns))


def thin_busy_keys(df: DataFrame, keys: Sequence[str], key: str = KEY, share: float = 0.005) -> DataFrame:
    """Cut the rows of each very frequent ``key`` down to the latest per ``keys``; all other rows pass, repeats included.

    For a step that brings all rows of a key to one task and reduces them there: a key with
    more than ``share`` of the rows, such as a shared placeholder account, then sends few.
    """
    busy = df.stat.freqItems([key], share).first()[0]
    often = F.coalesce(F.col(key).isin(busy), F.lit(False))
    return df.filter(~often).unionByName(latest_per_key(df.filter(often), keys))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key: the first row in ``order`` (newest first by default).

    NULL is one key value. Rows still tied after ``order`` must be exact
    repeats for the choice to be deterministic; callers add tie-break
    columns until that holds.
    """
    if order is None:
        order = newest_first()
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
