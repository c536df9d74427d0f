"""End-to-end runs, resuming after a stop, and the streaming jobs, on small invented tables."""

import datetime as dt

import pytest
from strata.schema import LINE_SCHEMA
from strata.streaming.bronze import read_bronze, stream_bronze
from tests.helpers import landed, record, same_multiset, write_tables

AT = dt.datetime(2026, 12, 31, 12, 0, 0)


def _scenario(spark, folder):
    """Ten clean customers, an upsert file, then a change file (made up for the test)."""
    initial = [record(1000 + k, name=f"C{k}", city=["Pune", "Goa"][k % 2], at=1) + (1, k + 2) for k in range(10)]
    upsert = [
        record(1001, name="C1b", at=5) + (2, 2),
        record(1002, name="C2b", at=5) + (2, 3),
        record(1020, name="New", at=5) + (2, 4),
        record(1021, name="Twice", at=4) + (2, 5),
        record(1021, name="Twice", at=6) + (2, 6),
        record(1022, email=None, at=5) + (2, 7),
    ]
    cdc = [
        record(1001, name="C1c", at=9) + ("U", 3, 2),
        record(1003, name="C3c", at=9) + ("U", 3, 3),
        record(1020, at=9) + ("D", 3, 4),
        record(1030, name="Added", at=9) + ("I", 3, 5),
    ]
    manifest = [landed(1, "initial", 1), landed(2, "upsert", 10), landed(3, "cdc", 20)]
    write_tables(spark, folder, initial + upsert, cdc, manifest)


def _versioned(spark, folder):
    """A published table at version 0 plus later files of every kind (made up for the test)."""
    current = [(0,) + record(k, name=f"V{k}", at=1) for k in range(1, 8)]
    history = [(0, "WRITE", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 3))]
    lines = [record(k, name=f"L{k}", at=1) + (1, k) for k in range(1, 8)]
    lines += [record(2, name="inc", at=3) + (2, 2), record(9, name="inc9", at=3) + (2, 3)]
    lines += [record(3, name="ups", at=4) + (3, 2), record(10, name="ups10", at=4) + (3, 3)]
    changes = [record(4, at=5) + ("D", 4, 2), record(11, name="cdc11", at=5) + ("I", 4, 3),
               record(11, name="cdc11u", at=8) + ("U", 5, 2), record(2, name="cdc2", at=9) + ("U", 5, 3)]
    manifest = [landed(1, "initial", 1), landed(2, "incremental", 5), landed(3, "upsert", 6),
                landed(4, "cdc", 7), landed(5, "cdc", 8)]
    write_tables(spark, folder, lines, changes, manifest, current, history)


def test_stream_bronze_exactly_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    parts = [[record(k, at=k) + (b, k) for k in range(b * 10, b * 10 + 5)] for b in range(1, 4)]
    parts[1].append(parts[1][0])
    spark.createDataFrame(parts[0], LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/f1")
    def run():
        q = stream_bronze(spark, f"{landing}/*", f"{scratch}/bronze", f"{scratch}/ck", files_per_step=1)
        q.awaitTermination()

    run()
    run()
    assert read_bronze(spark, f"{scratch}/bronze").count() == 5
    spark.createDataFrame(parts[1], LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/f2")
    spark.createDataFrame(parts[2], LINE_SCHEMA).repartition(2).write.parquet(f"{landing}/f3")
    run()
    run()
    got = [tuple(r) for r in read_bronze(spark, f"{scratch}/bronze").collect()]
    assert same_multiset(got, parts[0] + parts[1] + parts[2])


def test_silver_job_reports_its_stage_counts(spark, data_dir, scratch):
    from strata.plans.silver import silver_job, stage_row_counts

    folder = f"{data_dir}/odd"
    run = silver_job(spark, folder, at=AT, out=f"{scratch}/silver")
    assert run.counts == {r["stage"]: r["row_count"] for r in stage_row_counts(spark, folder).collect()}
    assert run.silver.count() == run.counts["silver"]
