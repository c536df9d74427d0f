"""Land customer file lines into Bronze as a stream, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schema import BATCH, LINE_SCHEMA
from strata.sources.workspace import workspace


def read_landing(
    spark: SparkSession, path: str, schema, files_per_step: int | None = None, base: str | None = None
) -> DataFrame:
    """A stream of the Parquet files landing under ``path``.

    ``path`` may be a folder, a file or a glob such as
    ``landing/customers_*.parquet``; every matching file, or every file in
    a matching folder, is read once. ``base`` is the folder the glob starts
    from when it can match single files.
    """
    reader = spark.readStream.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    if files_per_step:
        reader = reader.option("maxFilesPerTrigger", files_per_step)
    return reader.parquet(path)


def stream_bronze(
    spark: SparkSession,
    path: str,
    bronze: str,
    checkpoint: str,
    files_per_step: int | None = None,
    available_now: bool = True,
    base: str | None = None,
):
    """Start appending landed customer lines to the Bronze table at ``bronze``.

    The file sink logs each committed step next to the data and the
    checkpoint records the files consumed, so after any stop and restart
    every input line is in Bronze exactly once. Bronze is partitioned by
    file id, as batch landing writes it. Returns the running query.
    """
    lines = read_landing(spark, path, LINE_SCHEMA, files_per_step, base)
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(BATCH)
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after streaming every landed customer line of ``folder`` into it.

    The ``customer_batches`` files of ``folder`` are the landing stream.
    """
    root = workspace(spark, "stream-bronze")
    query = stream_bronze(
        spark,
        f"{folder.rstrip('/')}/customer_batches*.parquet",
        f"{root}/bronze",
        f"{root}/checkpoint",
        base=folder,
    )
    query.awaitTermination()
    return read_bronze(spark, f"{root}/bronze")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze written by the stream: committed lines only, in the declared column order."""
    return spark.read.schema(LINE_SCHEMA).parquet(path).select(*LINE_SCHEMA.names)
