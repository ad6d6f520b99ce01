"""Prepare a document table for training a language model, in five stages.

Each stage reads what the one before wrote.  All but the last return the
columns of ``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import read_vocabulary, round_trip
from shoplens.llm.line_dedup import apply_line_bitmaps, repeated_line_bitmaps
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.near_texts import near_text_groups
from shoplens.llm.quality import judge_documents
from shoplens.llm.store import without
from shoplens.operators.relational import without_listed
from shoplens.sources.tables import stored, table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the trees learned from ``labels``."""
    judged = judge_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return without(judged.where("judged.kept"), docs.columns, "judged")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines found in five documents or more from all but one; ``n_chars`` follows the text.

    A document that loses all its lines stays, with an empty text.
    """
    kept = apply_line_bitmaps(docs, repeated_line_bitmaps(docs))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return without(kept.withColumn("n_chars", n_chars), docs.columns, "n_dropped")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group linked by a Jaccard similarity of 0.8 over 5-word shingles.

    Documents without words and those without an id are in no group and stay.
    """
    groups = stored(near_text_groups(docs), "pipeline/groups")
    return without_listed(docs, "doc_id", groups.where("doc_id <> component_id"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw half of the words, evening out sources, languages and topics."""
    return without(mixed_documents(docs).where("mix.drawn"), docs.columns, "mix")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return docs.select("doc_id", "lang", "source", round_trip(read_vocabulary()).alias("trip")).select("doc_id", "lang", "source", "trip.*")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
