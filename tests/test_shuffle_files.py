"""Writing a version leaves none of its shuffle files on disk."""

import glob
import tempfile
import time

from strata.sources.snapshots import WRITE, SnapshotTable


def shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {f for root in (folder, f"{folder}/*") for f in glob.glob(f"{root}/blockmgr-*/*/shuffle_*.data")}


def test_shuffles_of_a_written_version_are_removed(spark, scratch):
    rows = spark.range(1000).selectExpr("id % 7 AS k", "id AS v")
    table = SnapshotTable.create(spark, f"{scratch}/t", columns=["k", "v"])
    before = shuffle_files(spark)
    rows.repartition(3, "k").write.parquet(f"{scratch}/plain")
    plain = shuffle_files(spark)
    assert plain - before
    table.commit(rows.repartition(4, "k"), WRITE, None)
    table.stage(rows.repartition(5, "k"))
    deadline = time.monotonic() + 20  # files are removed in the background
    while (left := shuffle_files(spark) - plain) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert table.row_count() == 1000
