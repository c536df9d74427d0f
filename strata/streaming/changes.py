"""Apply change-capture files read as a stream, one file per step.

Each micro-batch holds the lines of newly landed files. The change files
in it (one ``batch_id`` each) are applied one at a time, in landing order, with the change-capture rules
(validation, one event per key within the file, delete, guarded update,
guarded insert), each as a new version whose history row names the file.
A replayed micro-batch after a restart finds its files in the history and
skips them, so no file is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.file_versions import stage_files
from strata.plans.inputs import Tables
from strata.schema import BATCH, CDC, CHANGE_SCHEMA
from strata.sources.snapshots import SnapshotTable, StagedVersion
from strata.sources.workspace import workspace
from strata.streaming.bronze import read_landing


def merge_prepared(table: SnapshotTable, location: str, version: StagedVersion, step: str) -> StagedVersion:
    """Make the prepared version of one file the table's newest."""
    table.commit_staged(location, [version], step)
    return version


def apply_step(table: SnapshotTable, manifest: DataFrame, step: DataFrame, work: str, name: str) -> list[int]:
    """Apply each file of one micro-batch, in landing order.

    ``name`` tells the step apart from all others and is the same when it is
    replayed after a failure; files that it has applied by then are skipped. A
    file that was applied otherwise raises an error: it has landed again or in
    parts, and skipping it would lose its events. All versions are written in one pass,
    under the table's own folder (``work`` is not needed any more), and committed one by one.
    """
    done = table.applied_batches()
    files = (
        step.select(BATCH)
        .distinct()
        .join(manifest.select(BATCH, "landed_at"), BATCH, "left")
        .orderBy(F.col("landed_at").asc_nulls_last(), BATCH)
        .collect()
    )
    again = [f[BATCH] for f in files if f[BATCH] in done and done[f[BATCH]] != name]
    if again:
        raise ValueError(f"change files {again} have been applied before; a file must land once, and whole")
    todo = [f for f in files if f[BATCH] not in done]
    if not todo:
        return []
    location, prepared = stage_files(table, None, step, [f.asDict() | {"kind": CDC} for f in todo], unique_keys=False)
    return [merge_prepared(table, location, version.staged, name).version for version in prepared]


def stream_cdc(
    spark: SparkSession,
    path: str,
    table: SnapshotTable,
    manifest: DataFrame,
    checkpoint: str,
    work: str,
    files_per_step: int | None = None,
    available_now: bool = True,
    base: str | None = None,
):
    """Start applying the change files landing under ``path`` to ``table``; returns the running query.

    A step takes every newly landed file unless ``files_per_step`` limits
    it; each change file (one ``batch_id``) must land whole, in one step.
    """
    events = read_landing(spark, path, CHANGE_SCHEMA, files_per_step, base)

    def step(batch: DataFrame, step_id: int) -> None:
        apply_step(table, manifest, batch, f"{work}/step-{step_id}", f"{checkpoint}#{step_id}")

    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_cdc_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned Silver after streaming every change file of ``folder`` into its current version."""
    t = Tables(spark, folder)
    root = workspace(spark, "stream-cdc")
    table = t.attach(f"{root}/table")
    query = stream_cdc(
        spark,
        f"{folder.rstrip('/')}/customer_cdc*.parquet",
        table,
        t.manifest,
        f"{root}/checkpoint",
        f"{root}/work",
        base=folder,
    )
    query.awaitTermination()
    return table.read()
