"""Versioned snapshot tables: commits, history, time travel and attaching to an export."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.schema import RECORD_SCHEMA
from strata.sources.snapshots import MERGE, WRITE, SnapshotTable, latest_version, rows_as_of
from tests.helpers import record, records_df


def test_commit_read_and_history(spark, scratch):
    table = SnapshotTable.create(spark, f"{scratch}/t")
    with pytest.raises(ValueError):
        table.current_version()
    v0 = table.commit(records_df(spark, [record(1), record(2)]), WRITE, dt.datetime(2025, 1, 1))
    v1 = table.commit(spark.createDataFrame([], RECORD_SCHEMA), MERGE, dt.datetime(2025, 2, 1))
    v2 = table.commit(records_df(spark, [record(3)]), MERGE, dt.datetime(2025, 3, 1), source_batch_id=7)
    assert (v0.version, v0.rows, v1.version, v1.rows, v2.version) == (0, 2, 1, 0, 2)
    assert table.read().count() == 1 and table.read(1).count() == 0 and table.read(0).count() == 2
    assert [r["version"] for r in table.history().orderBy("version").collect()] == [0, 1, 2]
    assert set(table.applied_batches()) == {7}
    assert table.row_count(0) == 2 and table.row_count() == 1
    with pytest.raises(ValueError):
        table.read(9)


def test_attach_to_an_export_leaves_it_unchanged(spark, scratch):
    rows = records_df(spark, [record(1), record(2)]).withColumn("version", F.lit(0).cast("long")).unionByName(
        records_df(spark, [record(2)]).withColumn("version", F.lit(1).cast("long")))
    rows.write.parquet(f"{scratch}/rows")
    spark.createDataFrame([(0, WRITE, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)),
                           (1, MERGE, dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1))],
                          "version long, operation string, committed_at timestamp_ntz, applied_through timestamp_ntz"
                          ).write.parquet(f"{scratch}/history")
    table = SnapshotTable.attach(spark, f"{scratch}/t", f"{scratch}/rows", f"{scratch}/history")
    assert table.current_version() == 1 and table.read(0).count() == 2
    assert table.commit(records_df(spark, [record(5)]), MERGE, None).version == 2
    assert spark.read.parquet(f"{scratch}/rows").count() == 3
    assert spark.read.parquet(f"{scratch}/history").count() == 2
    assert rows_as_of(spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/history"), 1).count() == 1
    with pytest.raises(ValueError):
        rows_as_of(spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/history"), 4)


def test_latest_version_of_empty_history_fails(spark):
    from strata.schema import HISTORY_SCHEMA

    with pytest.raises(Exception, match="empty"):
        latest_version(spark.createDataFrame([], HISTORY_SCHEMA)).collect()
