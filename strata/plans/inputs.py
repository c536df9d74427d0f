"""The source tables of a customer pipeline run, and shared job steps."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleaning import clean_records
from strata.operators.dedup import latest_per_key
from strata.schema import CHANGE_SCHEMA, LINE_SCHEMA, RECORD_COLUMNS
from strata.sources.snapshots import SnapshotTable, current_version
from strata.sources.tables import lines_of_kind, read_table
from strata.sources.workspace import workspace


@dataclass
class Tables:
    """The named source tables stored in one folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def batches(self) -> DataFrame:
        """Landed customer file lines (initial, incremental and upsert files): Bronze.

        Read with the declared twelve-column schema.
        """
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path("customer_batches"))

    @property
    def changes(self) -> DataFrame:
        """Landed change-capture file lines, read with the declared thirteen-column schema."""
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(self.path("customer_cdc"))

    @property
    def manifest(self) -> DataFrame:
        """One row per landed file: id, kind, name, landing time and source system."""
        return self._read("batch_manifest")

    @property
    def versions(self) -> DataFrame:
        """Every stored version of versioned Silver, with a ``version`` column."""
        return self._read("silver_versions")

    @property
    def history(self) -> DataFrame:
        """One row per version of versioned Silver."""
        return self._read("version_history")

    @property
    def gold_builds(self) -> DataFrame:
        """One row per version of Gold: its number, the Silver version it came from and when it was written."""
        return self._read("gold_builds")

    @property
    def audit(self) -> DataFrame:
        """The audit log of earlier runs."""
        return self._read("audit_history")

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def lines(self, *kinds: str) -> DataFrame:
        """Customer lines of the files of the given kinds."""
        return lines_of_kind(self.batches, self.manifest, *kinds)

    def current(self) -> DataFrame:
        """Rows of the newest version of versioned Silver, repeats kept."""
        v = current_version(self.history)
        return self.versions.filter(F.col("version") == F.lit(v)).select(*RECORD_COLUMNS)

    def attach(self, root: str | None = None) -> SnapshotTable:
        """A managed snapshot table continuing versioned Silver, written under ``root``."""
        root = root or workspace(self.spark, "silver")
        return SnapshotTable.attach(
            self.spark, root, self.path("silver_versions"), self.path("version_history")
        )


def silver_records(lines: DataFrame) -> DataFrame:
    """Clean lines, then keep each customer's latest valid record, ten columns."""
    return latest_per_key(clean_records(lines)).select(*RECORD_COLUMNS)


def newest_landing(manifest: DataFrame, *kinds: str) -> dt.datetime | None:
    """Landing time of the newest file of the given kinds."""
    return manifest.filter(F.col("kind").isin(list(kinds))).agg(F.max("landed_at")).first()[0]


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes."""
    size = F.lit(8 + 8 * len(df.columns))
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            size = size + F.coalesce(F.octet_length(f.name), F.lit(0))
    return size


@dataclass
class Materialized:
    """A table written once and read back, with its measured size."""

    df: DataFrame
    rows: int
    bytes: int


def materialize(df: DataFrame, path: str) -> Materialized:
    """Write ``df`` to a new location and read it back.

    Row count and in-memory size are observed during the write, so knowing
    them costs no extra pass. Reading back cuts the lineage: later stages
    restart from the stored files after an executor is lost.
    """
    obs = Observation("materialize")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes"),
    )
    observed.write.mode("errorifexists").parquet(path)
    metrics = obs.get
    return Materialized(df.sparkSession.read.parquet(path), int(metrics["rows"]), int(metrics["bytes"]))


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """Largest table, in bytes, that joins may broadcast: the session's broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB").strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not m or m.group(2) not in _UNITS:
        return -1
    return int(m.group(1)) * _UNITS[m.group(2)]


def fits_broadcast(spark: SparkSession, m: Materialized) -> bool:
    """True when a measured table is no larger than the broadcast threshold."""
    limit = broadcast_limit(spark)
    return limit >= 0 and m.bytes <= limit


# Reference SQL (DuckDB dialect) over the source tables registered as views
# under their names. The fragments below are shared by the statements that
# sit beside each job.

RECORD_LIST = ", ".join(RECORD_COLUMNS)

# Record columns as cleaning leaves them: text trimmed of spaces only,
# status trimmed and upper-cased.
CLEANED_RECORD_SQL = (
    "customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, "
    "trim(email, ' ') AS email, trim(city, ' ') AS city, trim(state, ' ') AS state, "
    "trim(country, ' ') AS country, signup_date, upper(trim(status, ' ')) AS status, updated_at"
)

NEWEST_FIRST_SQL = "updated_at DESC NULLS LAST, batch_id DESC NULLS LAST, line_no DESC NULLS LAST"


def valid_lines_sql(kinds: tuple[str, ...] | None) -> str:
    """Cleaned, valid customer lines of files of the given kinds (all files for None)."""
    where = "customer_id IS NOT NULL AND email IS NOT NULL"
    if kinds:
        listed = ", ".join(f"'{k}'" for k in kinds)
        where += f" AND batch_id IN (SELECT batch_id FROM batch_manifest WHERE kind IN ({listed}))"
    return f"SELECT {CLEANED_RECORD_SQL}, batch_id, line_no FROM customer_batches WHERE {where}"


def latest_sql(relation: str, columns: str = RECORD_LIST) -> str:
    """The newest row per customer of ``relation``."""
    return (
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id "
        f"ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM ({relation})) WHERE rn = 1"
    )


CURRENT_ROWS_SQL = (
    f"SELECT {RECORD_LIST} FROM silver_versions "
    "WHERE version = (SELECT max(version) FROM version_history)"
)

VALID_EVENTS_SQL = (
    f"SELECT * FROM (SELECT {CLEANED_RECORD_SQL}, upper(trim(operation, ' ')) AS operation, "
    "batch_id, line_no FROM customer_cdc) WHERE customer_id IS NOT NULL "
    "AND operation IN ('I', 'U', 'D') AND (email IS NOT NULL OR operation = 'D')"
)

REDUCED_EVENTS_SQL = latest_sql(VALID_EVENTS_SQL, RECORD_LIST + ", operation")


def replace_if_sql(condition: str, source: str = "s", target: str = "t") -> str:
    """The nine non-key columns taken from ``source`` when ``condition`` holds, else from ``target``."""
    return ", ".join(
        f"CASE WHEN {condition} THEN {source}.{c} ELSE {target}.{c} END AS {c}"
        for c in RECORD_COLUMNS[1:]
    )
