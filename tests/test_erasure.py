"""Erasing customers from all versions and from landed files."""

from strata.plans.history import closed_customers, erase_customers, statements
from strata.plans.inputs import Tables
from strata.schema import RECORD_COLUMNS, VERSION
from strata.sources.snapshots import MERGE, WRITE, SnapshotTable
from tests.helpers import landed, record, records_df, same_multiset, write_tables


def test_closed_customers_go_from_every_version_and_file(spark, scratch):
    folder = f"{scratch}/tables"
    lines = [record(k, at=1) + (1, k + 1) for k in (1, 2, 3)] + [record(3, at=9) + (1, 9)]
    # Customer 1 is deleted last, 3 is stated again later, and 2 has an event without a time.
    changes = [record(1, at=5) + ("D", 2, 2), record(3, at=5) + ("D", 2, 3), record(2, at=None) + ("D", 2, 4)]
    write_tables(spark, folder, lines, changes, [landed(1, "initial", 1), landed(2, "cdc", 2)])
    t = Tables(spark, folder)
    table = SnapshotTable.create(spark, f"{scratch}/silver")
    table.commit(records_df(spark, [record(1), record(2), record(None), record(None)]), WRITE, None)
    table.commit(records_df(spark, [record(1, name="Bea"), record(3)]), MERGE, None, source_batch_id=2)
    closed = closed_customers(statements(t))
    assert [r[0] for r in closed.collect()] == [1]

    erased = erase_customers(t, table, closed, f"{scratch}/new")
    keys = sorted(((r[VERSION], r["customer_id"]) for r in erased.table.all_rows().collect()), key=str)
    assert keys == [(0, 2), (0, None), (0, None), (1, 3)]
    assert erased.table.read().columns == RECORD_COLUMNS and erased.table.row_count(0) == 3
    assert erased.table.history().count() == 2 and erased.table.applied_batches() == {2: None}
    assert {r["customer_id"] for r in erased.lines.collect()} == {2, 3} == {r["customer_id"] for r in erased.changes.collect()}
    again = erase_customers(t, erased.table, closed, f"{scratch}/again")
    assert same_multiset(again.table.all_rows().collect(), erased.table.all_rows().collect())
    erased.table.commit(records_df(spark, [record(4)]), MERGE, None)
    assert erased.table.current_version() == 2 and erased.table.all_rows().count() == 5
    assert table.read(0).count() == 4
