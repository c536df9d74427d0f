"""The operators applied to the tables of a folder, each to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, language_scores, line_templates, pieces, similar_sets, token_counts, toxicity, url_filter
from strata.llm.url_filter import ALLOW, BLOCK, HostRule
from strata.sources.tables import read_table
from strata.sources.workspace import workspace

#: Verdicts for whole hosts and languages of the crawl, which go before the vocabulary.
HOST_RULES = (
    HostRule(ALLOW, "com/"),
    HostRule(BLOCK, "example.com/en/"),
    HostRule(ALLOW, "www.example.com/en/"),
    HostRule(BLOCK, "net/es/"),
    HostRule(BLOCK, "net/fr/"),
)


def vocabulary_file(name: str) -> bytes:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), HOST_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.judge_texts(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece piece numbers."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model, fitted on labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    path = workspace(spark, "labelled-texts")
    toxicity.sample_labelled(read_table(spark, folder, "documents"), labels).write.parquet(path)
    return toxicity.fit_toxicity(spark.read.parquet(path))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items; clean documents have no row."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that earlier documents have."""
    return line_templates.drop_repeated_lines(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar_sets.similar_groups(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good, rather than like the whole corpus."""
    documents = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    # The labels grow with the corpus, so they are never broadcast; hashing their ids spares sorting the texts.
    texts = documents.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    return language_scores.score_documents(texts, target_column="good")
