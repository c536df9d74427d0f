"""Bronze landing, Silver build, publishing and the incremental fold."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import incremental_refresh
from strata.operators.cleaning import (
    clean_changes,
    clean_records,
    rejected_changes,
    rejected_records,
    stamp,
)
from strata.operators.dedup import latest_per_key
from strata.operators.marts import count_by
from strata.operators.quality import quality_report as quality_rules
from strata.plans.inputs import (
    CLEANED_RECORD_SQL,
    RECORD_LIST,
    Tables,
    latest_sql,
    newest_landing,
    silver_records,
    valid_lines_sql,
)
from strata.schema import INCREMENTAL, INITIAL, KEY, LINE_COLUMNS, LINE_SCHEMA, RECORD_COLUMNS, STAMP, VERSION
from strata.sources.files import land_by_file, read_csv, write_new
from strata.sources.snapshots import WRITE
from strata.sources.tables import lines_of_kind
from strata.sources.workspace import workspace

# Reference SQL (DuckDB) for the jobs of this module.

# Silver without its stamp: the newest valid record per customer of the initial files.
SILVER_RECORDS_SQL = latest_sql(valid_lines_sql(("initial",)))

CITY_COUNTS_OF_SILVER_SQL = (
    f"SELECT city, count(*) AS count FROM ({SILVER_RECORDS_SQL}) GROUP BY city"
)

VALID_CUSTOMER_LINES_SQL = valid_lines_sql(None)

REJECTED_CUSTOMER_LINES_SQL = (
    "SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id' ELSE 'null_email' END AS reason "
    "FROM customer_batches WHERE customer_id IS NULL OR email IS NULL"
)

VALID_CHANGE_EVENTS_SQL = (
    f"SELECT * FROM (SELECT {CLEANED_RECORD_SQL}, upper(trim(operation, ' ')) AS operation, "
    "batch_id, line_no FROM customer_cdc) WHERE customer_id IS NOT NULL "
    "AND operation IN ('I', 'U', 'D') AND (email IS NOT NULL OR operation = 'D')"
)

REJECTED_CHANGE_EVENTS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id' "
    "WHEN upper(trim(operation, ' ')) IS NULL OR upper(trim(operation, ' ')) NOT IN ('I', 'U', 'D') "
    "THEN 'bad_operation' "
    "WHEN email IS NULL AND upper(trim(operation, ' ')) <> 'D' THEN 'null_email' END AS reason "
    "FROM customer_cdc) WHERE reason IS NOT NULL"
)

LATEST_RECORD_PER_KEY_SQL = latest_sql(valid_lines_sql(None))

SILVER_STAGE_COUNTS_SQL = (
    "WITH initial AS (SELECT * FROM customer_batches WHERE batch_id IN "
    "(SELECT batch_id FROM batch_manifest WHERE kind = 'initial')) "
    "SELECT 'bronze' AS stage, count(*) AS row_count FROM initial "
    "UNION ALL SELECT 'validated', count(*) FROM initial "
    "WHERE customer_id IS NOT NULL AND email IS NOT NULL "
    "UNION ALL SELECT 'silver', count(DISTINCT customer_id) FROM initial "
    "WHERE customer_id IS NOT NULL AND email IS NOT NULL"
)


def quality_report_sql(relation: str, by: str | None = None) -> str:
    """The five quality counts and verdict of ``relation``, optionally per ``by``."""
    group = f"{by}, " if by else ""
    per_key = (
        f"SELECT {group}customer_id, count(*) AS n, "
        "count(*) FILTER (WHERE email IS NULL OR trim(email, ' ') = '') AS blank_email, "
        "count(*) FILTER (WHERE upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE')) AS bad_status, "
        "count(*) FILTER (WHERE signup_date IS NULL) AS no_signup "
        f"FROM ({relation}) GROUP BY {group}customer_id"
    )
    totals = (
        f"SELECT {group}coalesce(sum(n), 0)::BIGINT AS total_records, "
        "coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0)::BIGINT AS null_customer_id, "
        "coalesce(sum(blank_email), 0)::BIGINT AS null_email, "
        "count(*) FILTER (WHERE n > 1) AS duplicate_customer_ids, "
        "coalesce(sum(bad_status), 0)::BIGINT AS invalid_status, "
        "coalesce(sum(no_signup), 0)::BIGINT AS null_signup_date "
        f"FROM ({per_key})" + (f" GROUP BY {by}" if by else "")
    )
    return (
        f"SELECT *, CASE WHEN null_customer_id + null_email + duplicate_customer_ids "
        "+ invalid_status + null_signup_date = 0 THEN 'PASSED' ELSE 'FAILED' END AS dq_status "
        f"FROM ({totals})"
    )


SILVER_QUALITY_REPORT_SQL = quality_report_sql(SILVER_RECORDS_SQL)

BRONZE_LINES_SQL = "SELECT * FROM customer_batches"

# Statements for stamped results take the run time in place of ``{at}``.

STAMPED_SILVER_SQL_TEMPLATE = (
    f"SELECT {RECORD_LIST}, TIMESTAMP '{{at}}' AS processed_at FROM ({SILVER_RECORDS_SQL})"
)

REFRESHED_SILVER_SQL_TEMPLATE = (
    f"SELECT {RECORD_LIST}, TIMESTAMP '{{at}}' AS processed_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, existing DESC, "
    "batch_id DESC NULLS LAST, line_no DESC NULLS LAST) AS rn FROM ("
    f"SELECT {RECORD_LIST}, 1 AS existing, NULL::BIGINT AS batch_id, NULL::BIGINT AS line_no "
    f"FROM ({SILVER_RECORDS_SQL}) UNION ALL SELECT {RECORD_LIST}, 0, batch_id, line_no "
    f"FROM ({valid_lines_sql(('incremental',))}))) WHERE rn = 1"
)

PUBLISHED_SILVER_SQL = (
    f"SELECT (SELECT max(version) + 1 FROM version_history) AS version, {RECORD_LIST} "
    f"FROM ({SILVER_RECORDS_SQL})"
)



def _silver_rows(t: Tables) -> DataFrame:
    return silver_records(t.lines(INITIAL))


def entry_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per city, going by each customer's latest valid record in the initial load.

    City values compare exactly after trimming; NULL is one group.
    """
    return count_by(_silver_rows(Tables(spark, folder)), "city")


def valid_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed customer line that passes validation, standardized, repeats kept."""
    return clean_records(Tables(spark, folder).batches).select(*LINE_COLUMNS)


def rejected_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines that validation drops, as received, with the reason."""
    return rejected_records(Tables(spark, folder).batches)


def valid_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events standardized and validated, repeats kept."""
    return clean_changes(Tables(spark, folder).changes)


def rejected_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events that validation drops, as received, with the first failing reason."""
    return rejected_changes(Tables(spark, folder).changes)


def latest_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest valid record over all initial, incremental and upsert lines."""
    return silver_records(Tables(spark, folder).batches)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering and leaving the Silver build: bronze, validated, silver.

    One scan of the initial lines: Silver has one row per distinct key of
    the validated lines, so its size is a distinct count.
    """
    lines = Tables(spark, folder).lines(INITIAL)
    valid = F.col(KEY).isNotNull() & F.col("email").isNotNull()
    counts = lines.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(valid).alias("validated"),
        F.count_distinct(F.when(valid, F.col(KEY))).alias("silver"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count"))
                    for s in ("bronze", "validated", "silver")
                ]
            )
        )
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of freshly built Silver, before it is published."""
    return quality_rules(_silver_rows(Tables(spark, folder)))


def land_bronze(lines: DataFrame, path: str) -> DataFrame:
    """Write landed customer lines unchanged as Bronze at a new location and read them back.

    Bronze is partitioned by file id, so a job that needs one file reads
    only that file's lines.
    """
    return land_by_file(lines.select(*LINE_COLUMNS), path, LINE_SCHEMA)


def ingest_csv(
    spark: SparkSession, path: str, out: str | None = None, null_value: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Land delimited customer files as Bronze: twelve declared columns, values unchanged.

    The header must name the columns of a landed line; the types come from
    the declared schema, so there is no inference pass, and a line that
    doesn't fit it fails the job. ``multi_line`` allows quoted line breaks.
    Bronze is written to a new location and read back.
    """
    lines = read_csv(spark, path, LINE_SCHEMA, null_value=null_value, multi_line=multi_line)
    return land_bronze(lines, out or workspace(spark, "bronze-csv"))


def ingest_bronze(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every customer file line as Bronze, values and types unchanged."""
    out = out or workspace(spark, "bronze")
    return land_bronze(Tables(spark, folder).batches, out)


@dataclass
class SilverRun:
    """Silver as written, and the rows seen at each stage of the build."""

    silver: DataFrame
    counts: dict[str, int]


def build_silver_from(
    bronze: DataFrame, manifest: DataFrame, out: str, at: dt.datetime | None = None
) -> SilverRun:
    """Clean the initial lines of Bronze, keep each customer's latest record, stamp, write to ``out``.

    The rows entering (``bronze``), passing validation (``validated``) and
    leaving (``silver``) are observed during the write, at no extra pass.
    """
    seen, kept, written = Observation("bronze"), Observation("validated"), Observation("silver")
    lines = lines_of_kind(bronze, manifest, INITIAL).observe(seen, F.count(F.lit(1)).alias("n"))
    valid = clean_records(lines).observe(kept, F.count(F.lit(1)).alias("n"))
    silver = stamp(latest_per_key(valid).select(*RECORD_COLUMNS), STAMP, at)
    write_new(silver.observe(written, F.count(F.lit(1)).alias("n")), out)
    counts = {"bronze": seen.get["n"], "validated": kept.get["n"], "silver": written.get["n"]}
    return SilverRun(bronze.sparkSession.read.parquet(out), {k: int(v) for k, v in counts.items()})


def silver_job(
    spark: SparkSession, folder: str, at: dt.datetime | None = None, out: str | None = None
) -> SilverRun:
    """Build Silver from the landed lines and report the rows at each stage."""
    t = Tables(spark, folder)
    return build_silver_from(t.batches, t.manifest, out or workspace(spark, "silver"), at)


def build_silver(
    spark: SparkSession, folder: str, at: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Silver: the initial load cleaned, one latest valid record per customer, stamped with ``at``.

    The landed lines are Bronze; Silver goes to a new location, never over
    the table being read.
    """
    return silver_job(spark, folder, at, out).silver


def publish_silver(
    spark: SparkSession, folder: str, at: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Publish Silver, without its stamp, as the next version of versioned Silver.

    Earlier versions stay where they are and readable; the new version's
    history row is appended only after its snapshot is written.
    """
    t = Tables(spark, folder)
    root = root or workspace(spark, "publish")
    silver = build_silver(spark, folder, at, out=f"{root}/silver")
    table = t.attach(f"{root}/table")
    through = newest_landing(t.manifest, INITIAL)
    version = table.commit(silver.drop(STAMP), WRITE, through).version
    return table.read(version).select(F.lit(version).cast("bigint").alias(VERSION), *RECORD_COLUMNS)


def run_incremental(
    spark: SparkSession, folder: str, at: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Fold every incremental file into Silver and restamp every row.

    Existing rows win ties; nothing is deleted. The result goes to a new
    location, never over the Silver being read.
    """
    t = Tables(spark, folder)
    root = root or workspace(spark, "incremental")
    silver = build_silver(spark, folder, at, out=f"{root}/silver")
    batch = clean_records(t.lines(INCREMENTAL))
    refreshed = incremental_refresh(silver.drop(STAMP), batch, at=at)
    out = f"{root}/silver_refreshed"
    write_new(refreshed, out)
    return spark.read.parquet(out)
