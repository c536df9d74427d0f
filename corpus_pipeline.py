"""Prepare a text corpus for training: five stages, each written and read again before the next.

Toxic documents go, lines that earlier documents have go, one document of each
group of near-duplicates stays, documents that hold benchmark items go, and the
rest is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, line_templates, pieces, queries, similar_sets, toxicity
from strata.sources.tables import read_table
from strata.sources.workspace import workspace


ROW = "__row"


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose rows ``rejected`` doesn't return; it gets ``ROW``, which tells rows apart by id and text.

    So a document without an id, or with one that another text has too, is judged by its own text.
    """
    rows = docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.join(rejected(rows).select(ROW), ROW, "left_anti").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model doesn't call toxic."""
    model = queries.toxicity_model(spark, sf_dir)
    return without(docs, lambda rows: toxicity.score_toxicity(rows, model, id_column=ROW).where("predicted = 1"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template an earlier document has; n_chars follows the text."""
    return line_templates.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    A hash of the text, always negative, stands for a missing id. Rows that repeat an id stay or go together.
    """
    rows = docs.withColumn(ROW, F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))))
    copies = similar_sets.similar_groups(rows, id_column=ROW).where(F.col("component_id") != F.col(ROW)).select(ROW)
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return without(docs, lambda rows: decontaminate.find_leaks(rows, benchmark, id_column=ROW))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece numbers of each document."""
    return pieces.encode_documents(docs, queries.vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_similar),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, base = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
