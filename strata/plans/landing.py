"""Land exported files that hold records only: which file and place each came from is added here.

Customer exports have the ten columns of a record, change-capture exports an
``operation`` as well. Every record of a file is either landed or kept as
unreadable, with its text and the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import BATCH, LINE, LINE_SCHEMA
from strata.sources.files import csv_options, land_by_file, write_new
from strata.sources.workspace import workspace

# Why a record could not be landed.
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
UNLISTED_FILE = "unlisted_file"

# How values of each type are spelt in exported files. Spark's casts alone would accept more.
_SPELLING = {
    T.LongType(): r"^[+-]?\d+$",
    T.DateType(): r"^\d{4}-\d{2}-\d{2}$",
    T.TimestampNTZType(): r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
}

_FILE, _AT, _TEXT = "__file", "__at", "__text"


@dataclass
class Landing:
    """Landed records, and those that could not be: file_name, batch_id, line_no, text and reason."""

    lines: DataFrame
    unreadable: DataFrame


def _typed(name: str, data_type: T.DataType) -> Column:
    """A text as a value of ``data_type``, or NULL when it isn't one."""
    if isinstance(data_type, T.StringType):
        return F.col(name)
    return F.when(F.col(name).rlike(_SPELLING[data_type]), F.col(name).try_cast(data_type))


def _read_as_text(spark: SparkSession, path: str, names: list[str], out: str) -> DataFrame:
    """Every record of the files, headers included, as text with its file and a number that rises within it.

    Written once, so that the numbers stay the same when a lost task runs again.
    """
    columns = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _TEXT]])
    records = (
        spark.read.options(**csv_options(line_end="\n"))
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _TEXT)
        .schema(columns)
        .csv(path)
    )
    write_new(records.select("*", F.col("_metadata.file_path").alias(_FILE), F.monotonically_increasing_id().alias(_AT)), out)
    return spark.read.parquet(out)


def _read_files(records: DataFrame, names: list[str], manifest: DataFrame | None, out: str) -> DataFrame:
    """One row per file: its first record's number, its id, and whether its lines end with a carriage return, too."""
    spark = records.sparkSession
    if manifest is None and BATCH not in records.columns:
        raise ValueError(f"without a manifest, files must lie in folders named {BATCH}=...")
    firsts = records.groupBy(_FILE).agg(F.min(_AT).alias("first"))
    # One row per file: broadcast, so that finding the headers doesn't shuffle every record.
    heads = records.join(F.broadcast(firsts.select("first")), F.col(_AT) == F.col("first"))
    last = F.regexp_replace(names[-1], "\r$", "")
    is_header = F.array(*names[:-1], last) == F.array(*(F.lit(n) for n in names))
    file_name = F.regexp_extract(F.url_decode(_FILE), "[^/]+$", 0).alias("file_name")
    held = [F.col(BATCH).cast("long")] if manifest is None else []
    files = heads.select(_FILE, file_name, "first", F.coalesce(is_header, F.lit(False)).alias("headed"), F.col(names[-1]).endswith("\r").alias("returns"), *held)
    if manifest is not None:
        files = files.join(manifest.select("file_name", BATCH), "file_name", "left")
    write_new(files, out)
    files = spark.read.parquet(out)
    for wrong, problem in (
        (files.where(~F.col("headed")).select("file_name"), "the first line doesn't name the columns"),
        (files.groupBy(BATCH).agg(F.min("file_name").alias("file_name"), F.count("*").alias("n")).where(f"n > 1 and {BATCH} is not null"), "several files have its id"),
    ):
        found = wrong.first()
        if found:
            raise ValueError(f"{found['file_name']}: {problem}")
    return files


def land_exports(
    spark: SparkSession, path: str, manifest: DataFrame | None = None, schema: T.StructType = LINE_SCHEMA, out: str | None = None
) -> Landing:
    """Land exported files at a new location: ``LINE_SCHEMA`` for customers, ``CHANGE_SCHEMA`` for change events.

    A file's id comes from ``manifest`` (file_name, batch_id); without one, from
    the folder it lies in, such as ``batch_id=7``. ``line_no`` is a record's place
    in its file; the header is 1, damaged records take a place, and line
    breaks inside values don't. Values keep spaces, commas, quotes, backslashes
    and line breaks; an empty field is NULL and ``""`` an empty text.

    A record with too few or too many fields, or with a value that doesn't fit
    its column's type, is kept as unreadable, and so is every record of a file
    without an id. A file whose first line doesn't name the columns fails the
    landing. Since values may hold line breaks, each file is read by one task:
    split exports beyond a few GB.
    """
    out = out or workspace(spark, "exports")
    fields = [f for f in schema.fields if f.name not in (BATCH, LINE)]
    names = [f.name for f in fields]
    records = _read_as_text(spark, path, names, f"{out}/read")
    files = _read_files(records, names, manifest, f"{out}/files")

    # One row per file; the records keep their own order by number.
    placed = records.drop(BATCH).join(F.broadcast(files), _FILE).withColumn(LINE, F.col(_AT) - F.col("first") + 1).where(F.col(LINE) > 1)
    # Where lines end with a carriage return, it sticks to an unquoted last value; alone, it is an empty field.
    last = F.col(names[-1])
    cut = F.when(last != "\r", F.regexp_replace(last, "\r$", ""))
    placed = placed.withColumn(names[-1], F.when(F.col("returns"), cut).otherwise(last))
    typed = {f.name: _typed(f.name, f.dataType) for f in fields}
    misfit = F.lit(False)
    for name, value in typed.items():
        misfit = misfit | (F.col(name).isNotNull() & value.isNull())
    reason = (
        F.when(F.col(_TEXT).isNotNull(), FIELD_COUNT).when(misfit, BAD_VALUE).when(F.col(BATCH).isNull(), UNLISTED_FILE)
    )
    text = F.coalesce(_TEXT, F.to_csv(F.struct(*names), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}))
    write_new(placed.where(reason.isNotNull()).select("file_name", BATCH, LINE, text.alias("text"), reason.alias("reason")), f"{out}/unreadable")
    readable = placed.where(reason.isNull()).withColumns(typed).select(*schema.names)
    return Landing(land_by_file(readable, f"{out}/lines", schema), spark.read.parquet(f"{out}/unreadable"))
