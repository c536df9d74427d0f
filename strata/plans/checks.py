"""Quality reports on versioned Silver and on landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.quality import (
    duplicate_keys as duplicated,
    invalid_status_values as bad_statuses,
    quality_gate,
    quality_report,
    quality_report_for,
    REPORT_COLUMNS,
)
from strata.plans.inputs import CURRENT_ROWS_SQL, Tables
from strata.plans.silver import quality_report_sql
from strata.schema import BATCH, VERSION


# Reference SQL (DuckDB) for the jobs of this module.

CURRENT_QUALITY_REPORT_SQL = quality_report_sql(CURRENT_ROWS_SQL)

DUPLICATE_KEYS_SQL = (
    f"SELECT customer_id, count(*) AS row_count FROM ({CURRENT_ROWS_SQL}) "
    "GROUP BY customer_id HAVING count(*) > 1"
)

INVALID_STATUS_VALUES_SQL = (
    f"SELECT upper(trim(status, ' ')) AS status, count(*) AS row_count FROM ({CURRENT_ROWS_SQL}) "
    "WHERE upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE') GROUP BY 1"
)

QUALITY_REPORT_PER_VERSION_SQL = (
    "SELECT h.version, coalesce(r.total_records, 0) AS total_records, "
    "coalesce(r.null_customer_id, 0) AS null_customer_id, coalesce(r.null_email, 0) AS null_email, "
    "coalesce(r.duplicate_customer_ids, 0) AS duplicate_customer_ids, "
    "coalesce(r.invalid_status, 0) AS invalid_status, "
    "coalesce(r.null_signup_date, 0) AS null_signup_date, coalesce(r.dq_status, 'PASSED') AS dq_status "
    "FROM (SELECT DISTINCT version FROM version_history) h LEFT JOIN ("
    + quality_report_sql("SELECT * FROM silver_versions", "version")
    + ") r ON h.version = r.version"
)

QUALITY_REPORT_PER_BATCH_SQL = quality_report_sql("SELECT * FROM customer_batches", "batch_id")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report on the current version and fail when the verdict is FAILED."""
    report = run_quality(spark, folder)
    quality_gate(report)
    return report


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The five quality counts and the verdict for the current version of versioned Silver.

    :func:`strata.operators.quality.quality_gate` turns a FAILED verdict into
    a failed run; :func:`quality_job` does both.
    """
    return quality_report(Tables(spark, folder).current())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids held by more than one row of the current version."""
    return duplicated(Tables(spark, folder).current())


def invalid_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized status values of the current version that fail the status rule."""
    return bad_statuses(Tables(spark, folder).current())


def quality_report_per_version(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of every version listed in the history, from one scan."""
    t = Tables(spark, folder)
    return quality_report_for(t.history, t.versions, VERSION)


def quality_report_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of each landed customer file's raw lines, to find bad files."""
    lines = Tables(spark, folder).batches
    return quality_report(lines, [BATCH]).select(BATCH, *REPORT_COLUMNS)
