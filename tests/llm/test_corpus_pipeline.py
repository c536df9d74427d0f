"""The stages of corpus preparation, each on documents with missing and repeated ids."""

import os

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def left_by(stage, spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_benchmark_documents_go_by_their_own_text(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first().text
    clean = [(None, " ".join(prose(1, 80))), (1, " ".join(prose(2, 80))), (2, None), (None, "")]
    leaked = [(None, f"read this {item} again"), (1, item), (3, item)]
    assert left_by("decontamination", spark, folder, [*clean, *leaked]) == sorted(clean, key=repr)
    assert left_by("decontamination", spark, folder, []) == []


def test_one_of_each_group_stays(spark, folder):
    text, other = prose(3, 200), " ".join(prose(4, 50))
    near = " ".join([*text[:100], "edited", *text[101:]])
    rows = [(5, " ".join(text)), (4, near), (8, other), (9, other), (None, " ".join(prose(5, 50))), (None, None), (7, "")]
    assert left_by("near_duplicates", spark, folder, rows) == sorted([rows[1], rows[2], *rows[4:]], key=repr)
    missing = [(None, " ".join(text)), (4, near)]
    assert len(left_by("near_duplicates", spark, folder, missing)) == 1


def test_toxic_documents_go_without_an_id_too(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").join(toxic, "doc_id").orderBy("doc_id").limit(20).collect()]
    clean = [(None, " ".join(prose(6, 80))), (1, " ".join(prose(7, 80))), (None, None)]
    left = left_by("toxicity", spark, folder, [*clean, *((None if k % 2 else 1, t) for k, t in enumerate(texts))])
    assert set(clean) <= set(left) and len(left) <= len(clean) + 2
