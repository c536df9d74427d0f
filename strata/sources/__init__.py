"""Sources and sinks: delimited files, Parquet tables, snapshot tables and logs."""

from strata.sources.files import (
    append_log,
    land_by_file,
    read_csv,
    read_log,
    write_csv,
    write_new,
)
from strata.sources.snapshots import (
    SnapshotTable,
    current_version,
    latest_version,
    rows_as_of,
    rows_current,
)
from strata.sources.tables import lines_of_kind, read_table
from strata.sources.workspace import workspace

__all__ = [
    "SnapshotTable",
    "append_log",
    "land_by_file",
    "current_version",
    "latest_version",
    "lines_of_kind",
    "read_csv",
    "read_log",
    "read_table",
    "rows_as_of",
    "rows_current",
    "workspace",
    "write_csv",
    "write_new",
]
