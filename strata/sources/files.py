"""Delimited files and Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps as landed files spell them; fractions of a second are optional.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITTEN_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_PATTERN = "yyyy-MM-dd"
# Landed lines and work tables hold much text, which this packs tighter than the default.
COMPRESSION = "zstd"


def csv_options(null_value: str | None = None, line_end: str | None = None) -> dict[str, str]:
    """How delimited files are read without changing a value.

    Quotes inside quoted values are doubled and a backslash is an ordinary
    character. An empty field is NULL and ``""`` an empty text. Spark tells the
    two apart by a text that stands for NULL; unless the files have one
    themselves, it is drawn anew for each read, so no value can equal it.
    """
    options = {"escape": '"', "nullValue": null_value or uuid.uuid4().hex, "emptyValue": ""}
    return options | ({"lineSep": line_end} if line_end else {})


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_value: str | None = None,
    multi_line: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read delimited files with a header line.

    With a ``schema``, column names are checked against the header
    (``enforceSchema`` off) and no inference pass is made; without one,
    Spark infers the types in an extra pass over the files. Values keep
    their spaces, quotes and backslashes. An empty field reads as NULL, and so
    does ``null_value`` where files write one; ``""`` is an empty text.
    ``multi_line`` allows quoted line breaks, at the cost of reading each
    file in one task; its records end with ``line_end``. A line that doesn't
    fit the schema fails the read.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .options(**csv_options(null_value, line_end if multi_line else None))
        .option("timestampNTZFormat", TIMESTAMP_PATTERN)
        .option("dateFormat", DATE_PATTERN)
        .option("multiLine", multi_line)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write delimited files with a header, values unchanged.

    A file holds at most ``rows_per_file`` rows, however large the table: files whose
    values may hold line breaks are read by one task each.

    NULL is written as an empty field and an empty text as ``""``, so
    :func:`read_csv` with ``multi_line`` gives the rows back.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", WRITTEN_TIMESTAMP_PATTERN)
        .option("dateFormat", DATE_PATTERN)
        .csv(path)
    )


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until Spark's driver collects its garbage, and jobs that write
    one table after another hold the shuffles of all of them on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_new(df: DataFrame, path: str) -> None:
    """Write a table to a location that must not exist yet."""
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)


def land_by_file(
    lines: DataFrame, path: str, schema: T.StructType, file_column: str = "batch_id"
) -> DataFrame:
    """Write landed lines to a new location, one partition per source file, and read them back.

    A job that reads one file's lines then prunes to that partition instead
    of scanning every landed line. The lines come back in ``schema``'s
    column order and types.
    """
    lines.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(file_column).parquet(path)
    return read_landed(lines.sparkSession, path, schema)


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lines that :func:`land_by_file` wrote."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a log table, creating it on first use."""
    df.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a whole log table back with its declared schema."""
    return spark.read.schema(schema).parquet(path)
