"""Find documents with equal texts by progressive refinement.

Texts are equal when they are identical after lower-casing A-Z. Cheap keys go
first: the length, then a hash of the first bytes. Only documents that share
both with another one have their whole text read and hashed. Only counts and
ids are kept per group, so a text that fills a third of the table needs no
special care.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.workspace import workspace

#: Characters at the start of a text that the second step hashes.
PREFIX_CHARS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.arrow_udf(T.StringType())
def text_sha256(texts: pa.Array) -> pa.Array:
    """Lowercase hex SHA-256 of each text in UTF-8 after lower-casing A-Z; NULL counts as empty."""
    return pa.array([hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").lower()).hexdigest() for t in texts])


def shared_texts(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text that several documents have: text_sha256, keep_id (their largest id) and group_size.

    NULL texts equal empty ones, and rows that repeat an id count one by one. Other columns are not read.
    """
    spark, path = documents.sparkSession, workspace(documents.sparkSession, "text-digests")
    start = F.translate(F.substring("text", 1, PREFIX_CHARS), _UPPER, _LOWER)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    keyed = rows.select("id", "text", F.octet_length("text").alias("length"), F.xxhash64(start).alias("start"))
    # A length that one text has gives no pair of length and start twice, so one aggregate takes both steps.
    shared = keyed.groupBy("length", "start").count().where("count > 1").select("length", "start")
    survivors = keyed.join(shared, ["length", "start"], "left_semi")
    survivors.select("id", text_sha256("text").alias("text_sha256")).write.parquet(path)
    groups = spark.read.parquet(path).groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.where("group_size > 1")


def judge_texts(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256. Of equal texts the largest id is kept.

    A NULL id is smaller than any other. Rows that repeat both id and text are kept or dropped together.
    """
    groups = shared_texts(documents, id_column=id_column, text_column=text_column)
    digests = documents.select(F.col(id_column).alias("id"), text_sha256(text_column).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )
