"""Reading versioned Silver: versions, history, diffs and listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.changes import changes_between
from strata.operators.marts import gold_view, list_by_key as first_rows
from strata.plans.inputs import CURRENT_ROWS_SQL, RECORD_LIST, Tables
from strata.schema import HISTORY_COLUMNS
from strata.sources.snapshots import current_version, latest_version as newest, rows_as_of


# Reference SQL (DuckDB) for the jobs of this module.

_PREVIOUS_VERSION_SQL = "(SELECT greatest(max(version) - 1, 0) FROM version_history)"

PREVIOUS_SNAPSHOT_SQL = f"SELECT {RECORD_LIST} FROM silver_versions WHERE version = {_PREVIOUS_VERSION_SQL}"

CURRENT_SNAPSHOT_SQL = CURRENT_ROWS_SQL

TABLE_HISTORY_SQL = "SELECT version, operation, committed_at, applied_through FROM version_history"

LATEST_VERSION_SQL = "SELECT max(version) AS version FROM version_history"

_KEYED_ROW_COUNTS = (
    "SELECT " + RECORD_LIST + ", count(*) AS n FROM silver_versions WHERE customer_id IS NOT NULL "
    "AND version = {v} GROUP BY ALL"
)
_ROW_MATCH = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RECORD_LIST.split(", "))

VERSION_CHANGES_SQL = (
    "WITH a AS (" + _KEYED_ROW_COUNTS.format(v="(SELECT max(version) - 1 FROM version_history)") + "), "
    "b AS (" + _KEYED_ROW_COUNTS.format(v="(SELECT max(version) FROM version_history)") + "), "
    "j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.n AS an, b.n AS bn "
    f"FROM a FULL JOIN b ON {_ROW_MATCH}) "
    "SELECT customer_id, CASE WHEN sum(coalesce(an, 0)) = 0 THEN 'inserted' "
    "WHEN sum(coalesce(bn, 0)) = 0 THEN 'deleted' ELSE 'updated' END AS change "
    "FROM j GROUP BY customer_id HAVING bool_or(an IS DISTINCT FROM bn)"
)

FIRST_ROWS_BY_KEY_SQL = (
    f"SELECT {RECORD_LIST} FROM ({CURRENT_ROWS_SQL}) ORDER BY customer_id ASC NULLS FIRST, "
    "updated_at DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, "
    "email ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST, "
    "signup_date ASC NULLS FIRST, status ASC NULLS FIRST LIMIT 20"
)


def gold_view_sql(relation: str) -> str:
    """The twelve Gold columns of ``relation``, with ages counted to today."""
    return (
        "SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, city, state, "
        "country, signup_date, year(signup_date)::INTEGER AS signup_year, "
        "datediff('day', signup_date, current_date)::INTEGER AS customer_age_in_days, status, "
        "coalesce(status = 'ACTIVE', false) AS is_active, updated_at "
        f"FROM ({relation})"
    )


PREVIOUS_GOLD_SQL = gold_view_sql(PREVIOUS_SNAPSHOT_SQL)


def previous_version(t: Tables) -> int:
    """The version before the current one, or the current one when it is the first."""
    return max(current_version(t.history) - 1, 0)


def read_snapshot_as_of(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Versioned Silver as it was at ``version`` (by default the one before the current one).

    A version the history does not list is an error; a listed version
    without rows reads as an empty table.
    """
    t = Tables(spark, folder)
    v = previous_version(t) if version is None else version
    return rows_as_of(t.versions, t.history, v)


def read_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of versioned Silver, repeats kept."""
    return Tables(spark, folder).current()


def list_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of versioned Silver with their operation and times."""
    return Tables(spark, folder).history.select(*HISTORY_COLUMNS)


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current version number; an empty history fails the query."""
    return newest(Tables(spark, folder).history)


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers inserted, deleted or updated between the previous and the current version."""
    t = Tables(spark, folder)
    v = current_version(t.history)
    return changes_between(t.versions, v - 1, v)


def list_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the current version by ascending customer id."""
    return first_rows(Tables(spark, folder).current(), 20)


def gold_as_of_version(
    spark: SparkSession, folder: str, version: int | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """The Gold view rebuilt from an earlier version (by default the one before the current one)."""
    return gold_view(read_snapshot_as_of(spark, folder, version), as_of)
