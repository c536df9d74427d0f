"""Repair the current version of Silver from what the landed files say, so that it passes the quality gate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import blank
from strata.operators.cleaning import clean_changes, clean_records
from strata.operators.dedup import latest_per_key, spread
from strata.operators.quality import invalid_status
from strata.plans.inputs import CURRENT_ROWS_SQL, VALID_EVENTS_SQL, Tables, valid_lines_sql
from strata.schema import BATCH, DELETE_OP, KEY, LINE, OPERATION, ORDER_BY, RECORD_COLUMNS
from strata.sources.files import write_new
from strata.sources.snapshots import MERGE, SnapshotTable
from strata.sources.workspace import workspace

# Reference SQL (DuckDB): the rows that repairing leaves.
_FAULTS_SQL = {
    "email": "coalesce(trim(email, ' '), '') = ''",
    "status": "coalesce(upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE'), false)",
    "signup_date": "signup_date IS NULL",
}


def _repaired_sql() -> str:
    newest = "ORDER BY updated_at DESC NULLS LAST, batch_id DESC, line_no DESC, event DESC"
    said = (
        f"SELECT *, 0 AS event FROM ({valid_lines_sql(None)}) UNION ALL BY NAME "
        f"SELECT * EXCLUDE (operation), 1 AS event FROM ({VALID_EVENTS_SQL}) WHERE operation <> 'D'"
    )
    order = ", ".join(f"{c} DESC NULLS LAST" for c in [ORDER_BY, *RECORD_COLUMNS])
    found = ", ".join(f"first({c} {newest}) FILTER (WHERE {c} IS NOT NULL AND NOT ({fault})) AS new_{c}" for c, fault in _FAULTS_SQL.items())
    values = ", ".join(f"CASE WHEN {_FAULTS_SQL[c]} THEN new_{c} ELSE {c} END AS {c}" if c in _FAULTS_SQL else c for c in RECORD_COLUMNS)
    missing = " OR ".join(f"(({fault}) AND new_{c} IS NULL)" for c, fault in _FAULTS_SQL.items())
    return (
        f"SELECT {values} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {order}) AS rn FROM ({CURRENT_ROWS_SQL})) "
        f"LEFT JOIN (SELECT customer_id, {found} FROM ({said}) GROUP BY customer_id) USING (customer_id) "
        f"WHERE rn = 1 AND customer_id IS NOT NULL AND NOT ({missing})"
    )


REPAIRED_SNAPSHOT_SQL = _repaired_sql()


def _faults() -> dict[str, Column]:
    """Per column, whether the quality report counts the value."""
    return {
        "email": blank("email"),
        "status": F.coalesce(invalid_status("status"), F.lit(False)),
        "signup_date": F.col("signup_date").isNull(),
    }


@dataclass
class Repair:
    """The table with its repaired version, and the rows that could not be repaired, as they were."""

    table: SnapshotTable
    version: int
    quarantine: DataFrame


def repair_job(spark: SparkSession, folder: str, root: str | None = None) -> Repair:
    """Repair the newest version of Silver and write the result as the next one.

    Of rows sharing a customer id, the newest stays; ties go to the greater value in
    the first column that differs. A value that the quality report would count is
    replaced by the newest sound one that any file has for the customer. Rows without an
    id, or with a value that no file can replace, go to quarantine.
    """
    t, root = Tables(spark, folder), root or workspace(spark, "repair")
    table = t.attach(f"{root}/table")
    current, faults = table.read(), _faults()
    order = [F.col(c).desc_nulls_last() for c in [ORDER_BY, *RECORD_COLUMNS]]
    rows = latest_per_key(spread(current.filter(F.col(KEY).isNotNull())), order=order)

    faulty = F.lit(False)
    for fault in faults.values():
        faulty = faulty | fault
    event, columns = "__event", [KEY, ORDER_BY, BATCH, LINE, *faults]
    lines = clean_records(t.batches).select(*columns, F.lit(0).alias(event))
    events = clean_changes(t.changes).filter(F.col(OPERATION) != F.lit(DELETE_OP)).select(*columns, F.lit(1).alias(event))
    # Only customers in need are looked up, and each is reduced before the shuffle.
    said = lines.unionByName(events).join(rows.filter(faulty).select(KEY), KEY, "left_semi")
    place = F.struct(ORDER_BY, BATCH, LINE, event)  # NULL ranks lowest
    sound = said.groupBy(KEY).agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull() & ~fault, place)).alias(f"__new_{c}") for c, fault in faults.items())
    )
    known = rows.join(sound, KEY, "left")
    lost = F.lit(False)
    for c, fault in faults.items():
        lost = lost | (fault & F.col(f"__new_{c}").isNull())
    write_new(known.withColumn("__lost", lost), f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    values = [F.when(faults[c], F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in faults else F.col(c) for c in RECORD_COLUMNS]
    commit = table.commit(judged.filter("NOT __lost").select(*values), MERGE, table.entry()["applied_through"])
    unkeyed = current.filter(F.col(KEY).isNull())
    write_new(judged.filter("__lost").select(*RECORD_COLUMNS).unionByName(unkeyed), f"{root}/quarantine")
    return Repair(table, commit.version, spark.read.parquet(f"{root}/quarantine"))


def repair_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of Silver, repaired so that it passes the quality gate."""
    repair = repair_job(spark, folder)
    return repair.table.read(repair.version)
