"""What runs over many small files store grows with the files' lines, not with files times table, on invented tables."""

import pytest
from strata.plans.inputs import Tables
from strata.streaming.changes import apply_step
from tests.helpers import landed, record, ts, write_tables

HELD, FILES = 40, 6


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty customers, then six upsert and six change files that each update one of them."""
    folder = str(tmp_path_factory.mktemp("small-files"))
    lines = [record(k) + (1, k + 2) for k in range(HELD)]
    lines += [record(k, name="new", at=k + 2) + (10 + k, 2) for k in range(FILES)]
    changes = [record(k, name="newer", at=k + 20) + ("U", 20 + k, 2) for k in range(FILES)]
    manifest = [landed(1, "initial", 1)]
    manifest += [landed(10 + k, "upsert", 10 + k) for k in range(FILES)] + [landed(20 + k, "cdc", 20 + k) for k in range(FILES)]
    current = [(0,) + record(k) for k in range(HELD)]
    write_tables(spark, folder, lines, changes, manifest, current, [(0, "WRITE", ts(2), ts(2))])
    return folder


def stored(table):
    places = {e["location"] for e in table.entries() if e["location"].startswith(table.root)}
    return sum(table.spark.read.parquet(p).count() for p in places)


def test_a_stream_step(spark, folder, scratch):
    t = Tables(spark, folder)
    table = t.attach(f"{scratch}/table")
    assert apply_step(table, t.manifest, t.changes, f"{scratch}/work", "stream#0") == list(range(1, FILES + 1))
    assert stored(table) == HELD + FILES
