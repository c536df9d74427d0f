"""Apply many change files to a table in one pass, keeping every version between them.

Merging files one after another writes the whole table once per file. But what
happens to a row depends only on its own key's events, so all files can be
replayed together: each key's rows are put in the order of their files, and
running values over them tell which take effect. Every row is written once,
with the versions it spans, so the result grows with the changes and not with
the number of versions.

The rules are those of :mod:`strata.operators.changes`, with the same marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.changes import DELETE, FILL, INSERT_MARK, KEEP, MATCH_MARK, UPDATE
from strata.schema import KEY, LINE, ORDER_BY

SINCE = "since_version"  # the version that a row came with
UNTIL = "until_version"  # the first version without it; NULL while it stands
REPEATED = "repeated"  # whether another row with its key stands beside it

_COPY, _LIFE, _HELD, _DATED, _NEWEST = "__copy", "__life", "__held", "__dated", "__newest"
_PLACE, _FIRST = "__place", "__first"


def in_version(version: int | Column) -> Column:
    """Whether a row stands in ``version``."""
    v = version if isinstance(version, Column) else F.lit(version)
    return (F.col(SINCE) <= v) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > v))


def _newest_per_file(rows: DataFrame, last: int, key: str, order_by: str) -> DataFrame:
    """Keep the newest of the rows that a file brings for one key, and all rows of the table.

    The windows that follow need the same partitions, so the rows are shuffled only once.
    """
    newest = [F.col(c).desc_nulls_last() for c in (order_by, _PLACE)]
    before = F.lag(SINCE).over(Window.partitionBy(key).orderBy(SINCE, *newest))
    first = (F.col(SINCE) == F.lit(last)) | ~before.eqNullSafe(F.col(SINCE))
    return rows.withColumn(_FIRST, first).filter(_FIRST).drop(_FIRST, _PLACE)


def _per_copy(rows: DataFrame, last: int, key: str, values: list[str]) -> DataFrame:
    """Number the table's rows with one key, and give each its own events; only the first can be inserted again."""
    by_key, stands = Window.partitionBy(key), F.col(SINCE) == F.lit(last)
    place = F.row_number().over(by_key.orderBy(SINCE, *values))
    every = F.sequence(F.lit(1), F.greatest(F.count_if(stands).over(by_key).cast("int"), F.lit(1)))
    copied = rows.withColumn(_COPY, F.when(stands, F.array(place)).otherwise(every)).withColumn(_COPY, F.explode(_COPY))
    return copied.withColumn(INSERT_MARK, F.col(INSERT_MARK) & (stands | (F.col(_COPY) == 1)))


def replay(
    target: DataFrame, marked: DataFrame, last: int, unique_keys: bool = True, key: str = KEY, order_by: str = ORDER_BY
) -> DataFrame:
    """All rows of the versions after ``last``, whose rows are ``target``, each with the versions it spans.

    ``marked`` holds the target's columns, the marks of its rule and, as
    ``since_version``, the version its file makes. Of several rows with one key
    and version, the newest counts, then the one with the greatest ``line_no``. Without ``unique_keys``, the target may hold a key several
    times: each of its rows is then updated or deleted by itself, and rows
    with a NULL key stay.
    """
    columns = target.columns
    stands = {MATCH_MARK: F.lit(KEEP), INSERT_MARK: F.lit(True), SINCE: F.lit(last).cast("bigint")}
    standing = target.withColumns(stands)
    keyed = standing if unique_keys else standing.filter(F.col(key).isNotNull())
    brought = marked.select(*standing.columns, F.col(LINE).alias(_PLACE))
    rows, one = keyed.withColumn(_PLACE, F.lit(None).cast("bigint")).unionByName(brought), [key]
    rows = _newest_per_file(rows, last, key, order_by)
    if not unique_keys:
        rows, one = _per_copy(rows, last, key, [c for c in columns if c != key]), [key, _COPY]

    match, at = F.col(MATCH_MARK), F.col(order_by)
    deletes, replaces = match == F.lit(DELETE), match.isin(UPDATE, FILL)
    first, here = Window.unboundedPreceding, Window.currentRow
    rows = rows.withColumn(_LIFE, F.count_if(deletes).over(Window.partitionBy(*one).orderBy(SINCE).rowsBetween(first, here)))
    # Between two deletions, the first row that may be inserted begins the record's life.
    life = Window.partitionBy(*one, _LIFE).orderBy(SINCE)
    so_far, before = life.rowsBetween(first, here), life.rowsBetween(first, -1)
    rows = rows.withColumn(_HELD, F.coalesce(F.max(INSERT_MARK).over(before), F.lit(False)))
    begins = F.col(INSERT_MARK) & ~F.col(_HELD)
    # A record without a timestamp is replaced only by a row that fills it; from then on, the newest wins.
    dated = at.isNotNull() & (begins | (F.col(_HELD) & (match == F.lit(FILL))))
    rows = rows.withColumn(_DATED, F.max(dated).over(so_far))
    rows = rows.withColumn(_NEWEST, F.max(F.when(F.col(_DATED) & (begins | replaces), at)).over(before))
    wins = begins | (F.col(_DATED) & replaces & F.coalesce(at > F.col(_NEWEST), at.isNotNull()))

    until = F.lead(SINCE).over(Window.partitionBy(*one).orderBy(_LIFE, SINCE))
    spans = rows.filter(wins | deletes).withColumn(UNTIL, until).filter(~deletes)
    if unique_keys:
        return spans.select(*columns, SINCE, UNTIL, F.lit(False).alias(REPEATED))
    spans = spans.select(*columns, SINCE, UNTIL, (F.col(_COPY) > 1).alias(REPEATED))
    unkeyed = standing.filter(F.col(key).isNull())
    return spans.unionByName(unkeyed.select(*columns, SINCE, F.lit(None).cast("bigint").alias(UNTIL), F.lit(False).alias(REPEATED)))


def version_totals(spans: DataFrame, faulty: Column) -> dict[int, tuple[int, int]]:
    """Per version at which rows come or go: how many more rows, and how many more ``faulty`` ones, it has."""
    bad = F.when(faulty, F.lit(1)).otherwise(F.lit(0))
    moves = F.array(
        F.struct(F.col(SINCE).alias("version"), F.lit(1).alias("rows"), bad.alias("faulty")),
        F.struct(F.col(UNTIL).alias("version"), F.lit(-1).alias("rows"), (-bad).alias("faulty")),
    )
    moved = spans.select(F.inline(moves)).filter(F.col("version").isNotNull())
    totals = moved.groupBy("version").agg(F.sum("rows").alias("rows"), F.sum("faulty").alias("faulty"))
    return {r["version"]: (r["rows"], r["faulty"]) for r in totals.collect()}
