"""Quality rules: which documents are worth training on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.boosted_trees import Trees, fit_trees, tree_scores
from shoplens.llm.store import beside
from shoplens.llm.words import SPACES, blocks, window_hashes, word_bounds, word_hashes
from shoplens.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_distinct_words", "n_upper", "n_digits", "n_marks", "n_lines"]
#: What the trees see, and whether more of it may only count against a document (1), for it (-1), or either way (0).
FEATURES = {
    "n_symbols / chars": 1,
    "n_dup_lines / n_lines": 1,
    "n_repeat_words / n_words": 1,
    "n_distinct_words / n_words": -1,
    "n_upper / chars": 1,
    "n_digits / chars": 0,
    "n_marks / n_words": 0,
    "chars / n_words": 0,
    "log(1 + n_words)": 0,
    "n_words / n_lines": 0,
}


def text_counts(text: str = "text"):
    """A struct column of ``COUNTS`` and ``MORE_COUNTS`` for every whole text; NULL and empty texts count 0.

    Words are runs without white space.  ``word_chars``: characters in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in runs of eight words
    found more than once in the text, the first time included; ``n_marks``:
    characters of ``.,;:!?``.
    """
    return _counts(text)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS + MORE_COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c) for c in _counted(texts).T.copy()], COUNTS + MORE_COUNTS)


def _counted(texts: pa.Array) -> np.ndarray:
    """The counts of each text, a column for each of ``COUNTS`` and ``MORE_COUNTS``."""
    kinds = np.zeros((5, 256), bool)  # bytes that begin a character in a word; symbols; capitals; digits; marks
    kinds[0] = (np.arange(256) & 0xC0) != 0x80
    kinds[0, list(SPACES)] = False
    for kind, members in zip(kinds[1:], (b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b".,;:!?")):
        kind[list(members)] = True
    out = np.zeros((len(texts), len(COUNTS + MORE_COUNTS)), np.int64)
    for row, data, offsets in blocks(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=False)
        windows = window_hashes(words, 8)
        total = np.zeros((5, len(data) + 1), np.int32)
        np.cumsum(kinds[:, data], axis=1, out=total[:, 1:])
        chars, symbols, upper, digits, marks = np.diff(total[:, offsets], axis=1)
        for i in range(len(offsets) - 1):
            a, b = first[i], first[i + 1]
            lines = data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n")
            full = [line for line in lines if line.strip(SPACES)]
            out[row + i] = (
                b - a, chars[i], symbols[i], len(full) - len(set(full)), _repeated(windows[a : max(a, b - 7)]),
                len(np.unique(words[a:b])), upper[i], digits[i], marks[i], len(full),
            )
    return out


def _repeated(windows: np.ndarray) -> int:
    """Words covered by runs of eight words that occur twice or more."""
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(windows) + 8, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    edges[twice] += 1
    edges[twice + 8] -= 1
    return int(np.count_nonzero(edges.cumsum()))


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features, a column each, from rows of counts."""
    named = pd.DataFrame(counts, columns=COUNTS + MORE_COUNTS)
    named = named.assign(chars=named["word_chars"].clip(lower=1), n_words=named["n_words"].clip(lower=1), n_lines=named["n_lines"].clip(lower=1))
    return np.column_stack([named.eval(feature, engine="python").to_numpy(float) for feature in FEATURES])


def learn_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, clean_loss: float = 0.001
) -> tuple[Trees, float]:
    """Trees for the probability that a document is poor, and the limit above which it goes.

    ``docs`` has (id, text); ``labels`` has (id, quality): 1 good, 0 poor; rows with
    NULLs are ignored, and an id with both counts as poor.  The trees learn from
    ``sample_rows`` labelled documents at most, drawn by a hash of the id.  A fifth of
    them is held back to set the limit: at most ``clean_loss`` of the good ones may lie
    above it, and it is 0.5 or more.
    """
    known = labels.where("id is not null and quality is not null").groupBy("id").agg(F.min("quality").alias("quality"))
    drawn = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    rows = docs.join(drawn, "id").select("id", "quality", text_counts("text").alias("counts")).select("id", "quality", "counts.*").toPandas()
    rows = rows.sort_values("id")
    x = features(rows[COUNTS + MORE_COUNTS].to_numpy(np.int64))
    poor = (rows["quality"].to_numpy() == 0).astype(float)
    held = np.arange(len(x)) % 5 == 0
    trees = fit_trees(x[~held], poor[~held], np.array(list(FEATURES.values())))
    good = tree_scores(trees, x[held & (poor == 0)])
    return trees, max(0.5, float(np.quantile(good, 1 - clean_loss)) if len(good) else 0.5)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``judged``: counts, ``base_failed``, ``poor`` (a probability) and ``kept``.

    Plain rules come first: a document fails with fewer than 20 words, or with
    more than 30 % of its words in repeated runs of eight.  The rest is judged
    by boosted trees over its counts, learned from ``labels`` (``id_col``,
    quality); without usable labels they reject nothing.  NULL and empty texts
    fail.  Each row is judged by itself, so repeated rows get the same verdict.
    A column of ``docs`` called ``judged`` is kept under another name
    (:func:`~shoplens.llm.store.kept_names`).
    """
    trees, limit = learn_quality(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), labels.select(F.col(id_col).alias("id"), "quality")
    )

    # one function counts and scores: two would take a Python worker each for every task
    @F.arrow_udf(", ".join([*(f"{c} long" for c in COUNTS + MORE_COUNTS), "poor double"]))
    def scored(texts: pa.Array) -> pa.Array:
        counts = _counted(texts)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(tree_scores(trees, features(counts)))], [*COUNTS, *MORE_COUNTS, "poor"])

    judged = beside(docs, "judged").withColumn("judged", scored(text_col))
    failed = F.expr("judged.n_words < 20 or 100 * judged.n_repeat_words > 30 * judged.n_words")
    fields = [*(f"judged.{c}" for c in COUNTS + MORE_COUNTS), failed.alias("base_failed"), "judged.poor"]
    judged = judged.withColumn("judged", F.struct(*fields))
    return judged.withColumn("judged", F.col("judged").withField("kept", ~F.col("judged.base_failed") & (F.col("judged.poor") <= limit)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, judged after the quality labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    judged = judge_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return judged.select("doc_id", *[f"judged.{c}" for c in COUNTS], "judged.base_failed", "judged.kept", "judged.poor")
