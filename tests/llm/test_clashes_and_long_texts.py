"""Columns whose names the operators use themselves, texts made to be slow, and what each pipeline stage keeps."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm.line_dedup import apply_line_bitmaps, repeated_line_bitmaps
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.personal_data import personal_data_in
from shoplens.llm.quality import judge_documents
from shoplens.llm.secrets import scan_versions, secrets_in
from shoplens.llm.store import kept_names
from shoplens.llm.training_order import write_training_order

LINE = "this line of forty characters or more stands in all the texts"


def test_kept_names():
    assert kept_names(["a", "Mix", "mix_1"], ["mix"]) == {"a": "a", "Mix": "Mix_2", "mix_1": "mix_1"}


@pytest.mark.parametrize(
    "text",
    ["a dot" + " " * 200_000, " " * 200_000, "a at" + " " * 200_000 + "b", "( " * 100_000, "jane at " + "a" * 200_000, "one " * 50_000],
)
def test_personal_data_in_long_texts(text):
    start = time.process_time()
    personal_data_in(text)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("text", ["eyJ-" * 50_000, "eyJabcdefghijkl." * 20_000, "://a:" * 50_000])
def test_secrets_in_long_texts(text):
    start = time.process_time()
    secrets_in(text)
    assert time.process_time() - start < 3


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with columns named like those that the operators add."""
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [f"{LINE}\n" + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    texts = [*good, good[0] + " more", "too short", "same words again " * 30]
    rows = [(i, t, "en", f"s{i % 2}", len(t), i, i, i, i) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, mix int, judged int, n_dropped int, secrets int"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_clashing_columns_survive(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, found in (
        ("mix", mixed_documents(docs)),
        ("judged", judge_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))),
        ("n_dropped", apply_line_bitmaps(docs, repeated_line_bitmaps(docs))),
        ("secrets", scan_versions(docs, str(tmp_path / "ledger"))),
    ):
        assert found.columns == [f"{c}_1" if c == name else c for c in docs.columns] + [name]
        assert found.where(F.col(f"{name}_1") == F.col("doc_id")).count() == docs.count()


def test_what_each_stage_keeps(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "encoding":
            assert docs.columns == before.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "line dedup":
            assert [r.doc_id for r in docs.where(F.col("text").contains(LINE)).collect()] == [60]
            assert docs.where("n_chars <> char_length(text)").isEmpty()
    assert kept["quality rules"] == kept["line dedup"] == set(range(61))
    assert kept["near copies"] == set(range(60))
    assert kept["mixing"] < kept["near copies"] and kept["encoding"] == kept["mixing"]


def test_token_ids_that_do_not_fit(spark, tmp_path):
    tokens = spark.createDataFrame([([70_000],)], "token_ids array<int>")
    with pytest.raises(Exception, match="does not fit into 16 bits"):
        write_training_order(tokens, str(tmp_path), end_id=1)
