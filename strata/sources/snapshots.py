"""Versioned tables kept as full snapshots with a history log.

A version is a complete copy of the table, or, where many files were applied
at once, the rows of a shared one that span it. The history log has one row per
version: its number, the operation that wrote it (``WRITE`` or
``MERGE``), when it was committed, the landing time of the newest file it
includes (``applied_through``) and where its rows are stored. Reading a
version looks its location up in the history, so a reader never sees a
snapshot whose commit did not finish, and a version that the history does
not list is an error rather than an empty table.

Snapshot rows may also live in one table with a ``version`` column, as an
export of a versioned table does. :func:`rows_as_of` reads that form, and
:meth:`SnapshotTable.attach` starts a managed table on top of it without
copying or changing its files.

One writer at a time is assumed; there are no concurrent commits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.replay import in_version
from strata.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, RECORD_COLUMNS, VERSION
from strata.sources.files import shuffles_removed, write_new

WRITE = "WRITE"
MERGE = "MERGE"

# The history log of a managed table adds where each version's rows are,
# whether that location holds other versions too, the file the version
# applied and its row count (NULL when not recorded), and whether the rows
# there name the versions they span.
_LOG_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields
    + [
        T.StructField("location", T.StringType()),
        T.StructField("shared", T.BooleanType()),
        T.StructField("source_batch_id", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("batch_ids", T.ArrayType(T.LongType())),
        T.StructField("step", T.StringType()),
        T.StructField("spans", T.BooleanType()),
    ]
)


def latest_version(history: DataFrame) -> DataFrame:
    """One row holding the greatest version; an empty history fails the query."""
    top = F.max(VERSION)
    return history.agg(
        F.when(top.isNull(), F.raise_error(F.lit("the table history is empty")))
        .otherwise(top)
        .cast("bigint")
        .alias(VERSION)
    )


def current_version(history: DataFrame) -> int:
    """The greatest version number, fetched as one value from the history."""
    value = history.agg(F.max(VERSION)).first()[0]
    if value is None:
        raise ValueError("the table history is empty")
    return int(value)


def require_version(history: DataFrame, version: int) -> None:
    """Fail unless ``version`` is listed in the history."""
    if history.filter(F.col(VERSION) == F.lit(version)).isEmpty():
        raise ValueError(f"version {version} is not in the table history")


def rows_as_of(rows: DataFrame, history: DataFrame, version: int) -> DataFrame:
    """The record rows of one version, repeats kept, from a table with a version column.

    The equality filter on ``version`` reaches the Parquet reader, which
    skips row groups (or partitions) of other versions.
    """
    require_version(history, version)
    return rows.filter(F.col(VERSION) == F.lit(version)).select(*RECORD_COLUMNS)


def rows_current(rows: DataFrame, history: DataFrame) -> DataFrame:
    """The record rows of the newest version listed in the history."""
    return rows.filter(F.col(VERSION) == F.lit(current_version(history))).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class Commit:
    """A committed version and its row count, observed while it was written."""

    version: int
    rows: int


@dataclass(frozen=True)
class StagedVersion:
    """A version whose rows are written but that no reader sees yet: what its one file made of the version before."""

    version: int
    source_batch_id: int
    applied_through: dt.datetime | None
    rows: int


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class SnapshotTable:
    """A managed versioned table rooted at one folder.

    ``{root}/snapshots/`` holds one folder per committed version and
    ``{root}/_history/`` the history log. A commit writes the snapshot
    first and appends its history row only after the write has finished.

    The history rows (one per version) are read once and then kept up to
    date by :meth:`commit`, so looking a version up costs no Spark job.
    ``columns`` are the table's columns, in order; customer records by
    default. ``kept`` columns are stored beside them, such as where a row came
    from; only :meth:`read` with ``whole`` returns them.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: Sequence[str] = RECORD_COLUMNS, kept: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = list(columns)
        self.kept = list(kept)
        self._entries: list[dict] | None = None

    @property
    def history_path(self) -> str:
        return f"{self.root}/_history"

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, columns: Sequence[str] = RECORD_COLUMNS, kept: Sequence[str] = ()
    ) -> SnapshotTable:
        """Start an empty table with an empty history."""
        table = cls(spark, root, columns, kept)
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("errorifexists").parquet(
            table.history_path
        )
        return table

    @classmethod
    def attach(
        cls, spark: SparkSession, root: str, rows_path: str, history_path: str
    ) -> SnapshotTable:
        """Start a table whose earlier versions are an existing snapshot export.

        ``rows_path`` holds every earlier version's rows with a ``version``
        column and ``history_path`` lists them. Their files are referenced,
        never copied or changed; new versions are written under ``root``.
        """
        table = cls(spark, root)
        (
            spark.read.parquet(history_path)
            .select(*HISTORY_COLUMNS)
            .withColumns(
                {
                    "location": F.lit(rows_path),
                    "shared": F.lit(True),
                    "source_batch_id": F.lit(None).cast("bigint"),
                    "row_count": F.lit(None).cast("bigint"),
                    "batch_ids": F.lit(None).cast("array<bigint>"),
                    "step": F.lit(None).cast("string"),
                    "spans": F.lit(False),
                }
            )
            .write.mode("errorifexists")
            .parquet(table.history_path)
        )
        return table

    def log(self) -> DataFrame:
        """The history log with storage locations."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.history_path)

    def history(self) -> DataFrame:
        """One row per version: version, operation, committed_at, applied_through."""
        return self.log().select(*HISTORY_COLUMNS)

    def entries(self) -> list[dict]:
        """The history rows, oldest version first."""
        if self._entries is None:
            rows = self.log().orderBy(VERSION).collect()
            self._entries = [r.asDict() for r in rows]
        return self._entries

    def current_version(self) -> int:
        entries = self.entries()
        if not entries:
            raise ValueError("the table history is empty")
        return entries[-1][VERSION]

    def is_empty(self) -> bool:
        return not self.entries()

    def entry(self, version: int | None = None) -> dict:
        """The history row of ``version``, or of the newest version."""
        if version is None:
            version = self.current_version()
        for e in self.entries():
            if e[VERSION] == version:
                return e
        raise ValueError(f"version {version} is not in the table history")

    def row_count(self, version: int | None = None) -> int:
        """Rows of a version: recorded at commit, or counted once for an attached version."""
        entry = self.entry(version)
        if entry["row_count"] is None:
            entry["row_count"] = self.read(entry[VERSION]).count()
        return entry["row_count"]

    def read(self, version: int | None = None, whole: bool = False) -> DataFrame:
        """The rows of ``version`` (newest by default), in the table's columns; ``whole`` adds the kept ones."""
        entry = self.entry(version)
        rows = self.spark.read.parquet(entry["location"])
        if entry["spans"]:
            rows = rows.filter(in_version(entry[VERSION]))
        elif entry["shared"]:
            rows = rows.filter(F.col(VERSION) == F.lit(entry[VERSION]))
        return rows.select(*self.columns, *(self.kept if whole else []))

    def all_rows(self) -> DataFrame:
        """The rows of all versions, each with its version number in front."""
        places: dict[tuple[str, bool, bool], list[int]] = {}
        for e in self.entries():
            places.setdefault((e["location"], e["shared"], bool(e["spans"])), []).append(e[VERSION])
        rows = None
        for (location, shared, spans), versions in places.items():
            stored = self.spark.read.parquet(location)
            if spans:
                stands = F.filter(F.array(*(F.lit(v) for v in versions)), in_version)
                stored = stored.withColumn(VERSION, F.explode(stands))
            elif shared:
                stored = stored.filter(F.col(VERSION).isin(versions))
            else:
                stored = stored.withColumn(VERSION, F.lit(versions[0]))
            stored = stored.select(F.col(VERSION).cast("bigint").alias(VERSION), *self.columns, *self.kept)
            rows = stored if rows is None else rows.unionByName(stored)
        if rows is None:
            raise ValueError("the table history is empty")
        return rows

    def rewrite(self, root: str, change: Callable[[DataFrame], DataFrame]) -> SnapshotTable:
        """A copy of this table under ``root`` whose rows went through ``change``, all versions in one job.

        Each version keeps its number and its history. This table stays as it is.
        """
        location = f"{root.rstrip('/')}/snapshots/all-{uuid.uuid4().hex[:8]}"
        change(self.all_rows()).write.mode("errorifexists").partitionBy(VERSION).parquet(location)
        copy = SnapshotTable(self.spark, root, self.columns, self.kept)
        log = self.log().withColumns(
            {"location": F.lit(location), "shared": F.lit(True), "row_count": F.lit(None).cast("bigint"), "spans": F.lit(False)}
        )
        log.write.mode("errorifexists").parquet(copy.history_path)
        return copy

    def commit(
        self,
        rows: DataFrame,
        operation: str,
        applied_through: dt.datetime | None,
        committed_at: dt.datetime | None = None,
        source_batch_id: int | None = None,
        batch_ids: Sequence[int] = (),
        step: str | None = None,
    ) -> Commit:
        """Write ``rows`` as the next version and log it.

        ``source_batch_id`` records the file a version applied, so that a
        restarted job can tell which files are done; ``batch_ids`` records
        the files of a version that applied several. ``step`` names the
        stream step that applied them.
        """
        version = -1 if self.is_empty() else self.current_version()
        version += 1
        location = f"{self.root}/snapshots/v{version:06d}-{uuid.uuid4().hex[:8]}"
        obs = Observation("commit")
        counted = rows.select(*self.columns, *self.kept).observe(obs, F.count(F.lit(1)).alias("rows"))
        with shuffles_removed(self.spark):
            write_new(counted, location)
        written = int(obs.get["rows"])
        entry = (
            version,
            operation,
            committed_at or _now(),
            applied_through,
            location,
            False,
            source_batch_id,
            written,
            list(batch_ids) or ([] if source_batch_id is None else [source_batch_id]),
            step,
            False,
        )
        self._log([entry])
        return Commit(version, written)

    def _log(self, entries: list[tuple]) -> None:
        known = self.entries()
        self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.history_path)
        known.extend(dict(zip(_LOG_SCHEMA.names, e)) for e in entries)

    def stage(self, spans: DataFrame) -> str:
        """Write the rows of several versions to come, each row with the versions it spans; returns their place.

        No reader sees them before :meth:`commit_staged`.
        """
        location = f"{self.root}/snapshots/spans-{uuid.uuid4().hex[:8]}"
        with shuffles_removed(self.spark):
            write_new(spans, location)
        return location

    def commit_staged(self, location: str, versions: Sequence[StagedVersion], step: str | None = None) -> None:
        """Log the next versions, in order, whose rows :meth:`stage` has written."""
        for number, v in enumerate(versions, start=self.current_version() + 1):
            if v.version != number:
                raise ValueError(f"version {v.version} can't follow version {number - 1}")
        now = _now()
        self._log([
            (v.version, MERGE, now, v.applied_through, location, True, v.source_batch_id, v.rows, [v.source_batch_id], step, True)
            for v in versions
        ])

    def applied_batches(self) -> dict[int, str | None]:
        """Ids of the files applied since the table was last written anew, each with the stream step that did it."""
        applied: dict[int, str | None] = {}
        for entry in self.entries():
            if entry["operation"] == WRITE:
                applied = {}
            applied |= dict.fromkeys(entry["batch_ids"] or [], entry["step"])
        return applied
