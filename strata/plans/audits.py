"""Change counts, reconciliation of versioned Silver and the audit log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.audit import (
    RECONCILE_COLUMNS,
    audit_gate,
    audit_record as record_of,
    change_counts as raw_change_counts,
    one_row,
    recent_runs as newest_runs,
    reconcile,
    version_counts as counts_of_versions,
)
from strata.operators.quality import quality_report
from strata.plans.checks import CURRENT_QUALITY_REPORT_SQL
from strata.plans.inputs import Tables
from strata.schema import AUDIT_COLUMNS, AUDIT_SCHEMA, BATCH, VERSION
from strata.sources.files import append_log, read_log
from strata.sources.snapshots import current_version
from strata.sources.workspace import workspace

CDC_PIPELINE = "customer_cdc_apply"

# Reference SQL (DuckDB) for the jobs of this module.

RAW_CHANGE_COUNTS_SQL = (
    "SELECT count(*) AS source_count, count(*) FILTER (WHERE operation = 'I') AS insert_count, "
    "count(*) FILTER (WHERE operation = 'U') AS update_count, "
    "count(*) FILTER (WHERE operation = 'D') AS delete_count FROM customer_cdc"
)

RAW_CHANGE_COUNTS_PER_FILE_SQL = (
    "SELECT batch_id, count(*) AS source_count, count(*) FILTER (WHERE operation = 'I') AS insert_count, "
    "count(*) FILTER (WHERE operation = 'U') AS update_count, "
    "count(*) FILTER (WHERE operation = 'D') AS delete_count FROM customer_cdc GROUP BY batch_id"
)

CURRENT_AND_PREVIOUS_COUNTS_SQL = (
    "WITH v AS (SELECT max(version) AS current_version FROM version_history) "
    "SELECT current_version, "
    "(SELECT count(*) FROM silver_versions WHERE version = current_version - 1) AS target_before_count, "
    "(SELECT count(*) FROM silver_versions WHERE version = current_version) AS target_after_count FROM v"
)

RECONCILED_COUNTS_SQL = (
    "SELECT target_before_count, target_after_count, insert_count, delete_count, "
    "target_before_count + insert_count - delete_count AS expected_target_after_count, "
    "CASE WHEN target_before_count + insert_count - delete_count = target_after_count "
    "THEN 'PASSED' ELSE 'FAILED' END AS reconciliation_status "
    f"FROM ({CURRENT_AND_PREVIOUS_COUNTS_SQL}), ({RAW_CHANGE_COUNTS_SQL})"
)

# The audit record takes the pipeline name and run time in place of
# ``{name}`` and ``{at}``.
AUDIT_RECORD_SQL_TEMPLATE = (
    "SELECT '{name}' AS pipeline_name, c.source_count, r.target_before_count, r.target_after_count, "
    "r.expected_target_after_count, c.insert_count, c.update_count, c.delete_count, q.dq_status, "
    "r.reconciliation_status, CASE WHEN q.dq_status = 'PASSED' AND r.reconciliation_status = 'PASSED' "
    "THEN 'SUCCESS' ELSE 'FAILED' END AS pipeline_status, TIMESTAMP '{at}' AS run_timestamp "
    f"FROM ({RECONCILED_COUNTS_SQL}) r, ({RAW_CHANGE_COUNTS_SQL}) c, ({CURRENT_QUALITY_REPORT_SQL}) q"
)

AUDIT_LOG_AFTER_RUN_SQL_TEMPLATE = "SELECT * FROM audit_history UNION ALL " + AUDIT_RECORD_SQL_TEMPLATE

NEWEST_AUDIT_RECORDS_SQL = (
    "SELECT * FROM audit_history ORDER BY run_timestamp DESC, pipeline_name ASC, source_count ASC LIMIT 20"
)

RECONCILED_VERSIONS_SQL = (
    "WITH h AS (SELECT version, applied_through, lag(applied_through) OVER (ORDER BY version) AS since, "
    "lag(version) OVER (ORDER BY version) AS prev FROM version_history), "
    "spans AS (SELECT version, applied_through, since FROM h WHERE prev = version - 1), "
    "n AS (SELECT version, count(*) AS n FROM silver_versions GROUP BY version), "
    "f AS (SELECT c.batch_id, count(*) FILTER (WHERE operation = 'I') AS i, "
    "count(*) FILTER (WHERE operation = 'D') AS d FROM customer_cdc c GROUP BY c.batch_id), "
    "per AS (SELECT s.version, coalesce(sum(f.i), 0)::BIGINT AS insert_count, "
    "coalesce(sum(f.d), 0)::BIGINT AS delete_count FROM spans s "
    "LEFT JOIN batch_manifest m ON m.landed_at > s.since AND m.landed_at <= s.applied_through "
    "LEFT JOIN f ON f.batch_id = m.batch_id GROUP BY s.version), "
    "c AS (SELECT s.version, coalesce(b.n, 0) AS target_before_count, "
    "coalesce(a.n, 0) AS target_after_count, per.insert_count, per.delete_count "
    "FROM spans s LEFT JOIN n b ON b.version = s.version - 1 LEFT JOIN n a ON a.version = s.version "
    "JOIN per ON per.version = s.version) "
    "SELECT *, target_before_count + insert_count - delete_count AS expected_target_after_count, "
    "CASE WHEN target_before_count + insert_count - delete_count = target_after_count "
    "THEN 'PASSED' ELSE 'FAILED' END AS reconciliation_status FROM c"
)


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total, insert, update and delete counts of the raw change events."""
    return raw_change_counts(Tables(spark, folder).changes)


def change_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The raw change counts of each change-capture file."""
    return raw_change_counts(Tables(spark, folder).changes, by=[BATCH])


def _version_counts(t: Tables) -> DataFrame:
    return counts_of_versions(t.versions, current_version(t.history))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the current version and of the version before it."""
    return _version_counts(Tables(spark, folder))


def _reconciled(t: Tables) -> DataFrame:
    counts = one_row([raw_change_counts(t.changes), _version_counts(t).drop("current_version")])
    return reconcile(counts)


def reconcile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current row count against the previous count plus raw inserts minus raw deletes."""
    return _reconciled(Tables(spark, folder)).select(*RECONCILE_COLUMNS)


def _record(t: Tables, pipeline_name: str, at: dt.datetime | None) -> DataFrame:
    dq = quality_report(t.current()).select("dq_status")
    return record_of(one_row([_reconciled(t), dq]), pipeline_name, at)


def audit_record(
    spark: SparkSession, folder: str, pipeline_name: str = CDC_PIPELINE, at: dt.datetime | None = None
) -> DataFrame:
    """The twelve-column audit record of a change run, stamped with ``at`` (now by default)."""
    return _record(Tables(spark, folder), pipeline_name, at)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 newest audit log records."""
    return newest_runs(Tables(spark, folder).audit, 20)


def audit_every_version(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile every version against the raw change events landed since the version before.

    Row counts per version come from one aggregate over the stored
    versions and event counts from one aggregate per file; only these
    small per-version and per-file rows are joined. A file belongs to
    version ``v`` when it landed after the ``applied_through`` of ``v - 1``
    and at or before that of ``v``.
    """
    t = Tables(spark, folder)
    hist = t.history.select(VERSION, "applied_through")
    spans = hist.join(
        hist.select((F.col(VERSION) + 1).alias(VERSION), F.col("applied_through").alias("since")),
        VERSION,
    )
    # Each version's row count serves as "after" for itself and "before" for the next version.
    stored = t.versions.groupBy(VERSION).agg(F.count(F.lit(1)).alias("n"))
    after = stored.select(VERSION, F.col("n").alias("target_after_count"))
    before = stored.select((F.col(VERSION) + 1).alias(VERSION), F.col("n").alias("target_before_count"))
    sizes = after.unionByName(before, allowMissingColumns=True).groupBy(VERSION).agg(
        F.sum("target_after_count").alias("target_after_count"), F.sum("target_before_count").alias("target_before_count")
    )
    files = raw_change_counts(t.changes, by=[BATCH]).join(
        t.manifest.select(BATCH, "landed_at"), BATCH
    )
    # Meeting on the landing day first keeps this an equality join.
    days = F.sequence(F.to_date("since"), F.to_date("applied_through"))
    landed = spans.withColumn("day", F.explode(days)).join(
        files.withColumn("day", F.to_date("landed_at")), "day"
    ).where("landed_at > since AND landed_at <= applied_through").groupBy(VERSION).agg(
        F.sum("insert_count").alias("insert_count"), F.sum("delete_count").alias("delete_count")
    )
    out = (
        spans.select(VERSION)
        .join(sizes, VERSION, "left")
        .join(landed, VERSION, "left")
        .select(
            VERSION,
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("target_before_count", "target_after_count", "insert_count", "delete_count")
            ],
        )
    )
    return reconcile(out).select(VERSION, *RECONCILE_COLUMNS[:4], *RECONCILE_COLUMNS[4:])


@dataclass
class AuditRun:
    """The audit log after a run appended its record, and that record."""

    log: DataFrame
    record: DataFrame

    def gate(self) -> str:
        """Fail the run when the appended record's pipeline status is FAILED."""
        return audit_gate(self.record)


def start_log(existing: DataFrame, path: str) -> None:
    """Start an audit log at ``path`` holding the records of an existing log."""
    append_log(existing.select(*AUDIT_COLUMNS), path)


def append_record(record: DataFrame, log_path: str) -> AuditRun:
    """Append one record, then read the whole log and the record back."""
    spark = record.sparkSession
    append_log(record.select(*AUDIT_COLUMNS), log_path)
    log = read_log(spark, log_path, AUDIT_SCHEMA)
    return AuditRun(log, record)


def append_audit(
    spark: SparkSession,
    folder: str,
    pipeline_name: str = CDC_PIPELINE,
    at: dt.datetime | None = None,
    log_path: str | None = None,
) -> AuditRun:
    """Reconcile, append an audit record to a log continuing the audit history, and return both.

    The record is appended whatever its status; :func:`audit_job` also fails
    the run when it is FAILED.
    """
    t = Tables(spark, folder)
    log_path = log_path or f"{workspace(spark, 'audit')}/log"
    start_log(t.audit, log_path)
    # Fix the record's values once, so the gate reads what was logged.
    record_path = f"{log_path}_pending"
    _record(t, pipeline_name, at).write.mode("errorifexists").parquet(record_path)
    record = spark.read.parquet(record_path)
    return append_record(record, log_path)


def audit_job(spark: SparkSession, folder: str, **settings) -> AuditRun:
    """Append this run's audit record, as :func:`append_audit` does, then fail the run if its status is FAILED."""
    run = append_audit(spark, folder, **settings)
    run.gate()
    return run


def run_audit(
    spark: SparkSession,
    folder: str,
    pipeline_name: str = CDC_PIPELINE,
    at: dt.datetime | None = None,
) -> DataFrame:
    """The audit log after appending this run's record: every earlier record plus the new one."""
    return append_audit(spark, folder, pipeline_name, at).log
