"""Named tables in one folder, and selecting landed lines by file kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schema import BATCH


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines_of_kind(lines: DataFrame, manifest: DataFrame, *kinds: str) -> DataFrame:
    """Lines whose file is of one of ``kinds`` in the file manifest.

    A semi join against the manifest: the manifest has one row per landed
    file, so Spark broadcasts it once its file size is under the broadcast
    threshold and the lines are never shuffled.
    """
    files = manifest.filter(F.col("kind").isin(list(kinds))).select(BATCH)
    return lines.join(files, BATCH, "left_semi")
