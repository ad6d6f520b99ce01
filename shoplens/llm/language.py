"""Which language a text is written in."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.words import blocks, mix
from shoplens.sources.tables import table_path

BUCKETS = 4096
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    embedding: np.ndarray  # bucket x dimension
    output: np.ndarray  # dimension x language
    bias: np.ndarray
    sharpness: float  # of the softmax, so that scores equal the share of right answers
    least: float  # score below which an answer is not to be relied on


def subword_shares(texts: pa.Array) -> np.ndarray:
    """Shares of hashed subwords (2 to 4 bytes, A-Z in lower case) in each whole text.

    Digits, marks and white space all count as one space, so word ends are subwords too.
    """
    fold = np.arange(256, dtype=np.uint64)
    fold[:128] = 32
    for first in (65, 97):
        fold[first : first + 26] = np.arange(97, 123)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, data, offsets in blocks(texts):
        letters = fold[data]
        code = letters
        for n in (2, 3, 4):
            if len(data) < n:
                break
            code = code[:-1] * np.uint64(257) + letters[n - 1 :]
            bucket = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                out[row + i] += np.bincount(bucket[a : max(a, b - n + 1)], minlength=BUCKETS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def fit_languages(x: np.ndarray, languages: np.ndarray, dimensions: int = 16, rounds: int = 30, seed: int = 7) -> LanguageModel:
    """Learn subword embeddings and a linear softmax on their average by stochastic gradient descent.

    A fifth of each language's rows is held back: on it the softmax is sharpened or
    softened until its scores fit, and the score is found from which 99 % of
    the answers are right.  Without rows the model knows no language.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    output, bias = np.zeros((dimensions, len(names))), np.zeros(len(names))
    if not names:
        return LanguageModel(names, embedding, output, bias, 1.0, 1.0)
    target = np.searchsorted(names, languages)
    order = np.argsort(target, kind="stable")
    held = np.zeros(len(x), bool)
    held[order] = (np.arange(len(x)) - np.searchsorted(target[order], target[order])) % 5 == 4
    x = x * np.float32(np.sqrt(BUCKETS))  # shares are small: bring the averages to the embeddings' scale
    known = np.flatnonzero(~held)
    for step in range(rounds):
        rate = 1.0 * (1 - step / rounds)
        for rows in np.array_split(rng.permutation(known), max(1, len(known) // 32)):
            average = x[rows] @ embedding
            error = _softmax(average @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = x[rows].T @ (error @ output.T)
            output -= rate * (average.T @ error)
            bias -= rate * error.sum(axis=0)
            embedding -= rate * back
    embedding *= np.sqrt(BUCKETS)
    x = x / np.float32(np.sqrt(BUCKETS))
    test = np.flatnonzero(held)
    if not len(test):
        return LanguageModel(names, embedding, output, bias, 1.0, 0.0)
    logits = x[test] @ embedding @ output + bias
    choices = np.geomspace(0.1, 10, 41)
    losses = [-np.log(_softmax(logits * s)[np.arange(len(test)), target[test]] + 1e-12).mean() for s in choices]
    sharpness = float(choices[int(np.argmin(losses))])
    scores = _softmax(logits * sharpness)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == target[test]
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(test) + 1))
    return LanguageModel(names, embedding, output, bias, sharpness, float(best[order][good[-1]]) if len(good) else 1.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def learn_languages(known: DataFrame, language_rows: int = 750) -> LanguageModel:
    """A model from (id, text, lang), learned from ``language_rows`` rows of each language at most, drawn by a hash of the id.

    Rows with a NULL are not used.
    """
    usable = known.where("id is not null and text is not null and lang is not null").select("id", "lang").dropDuplicates(["id"])
    place = F.pmod(F.xxhash64("id"), F.lit(2**53)) / F.lit(float(2**53))
    # twice the rows needed are ranked, not all rows of a large language
    few = usable.join(F.broadcast(usable.groupBy("lang").count()), "lang").where(place * F.col("count") <= 2 * language_rows)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "id"))
    drawn = F.broadcast(few.withColumn("rank", rank).where(F.col("rank") <= language_rows).select("id", "lang"))

    @F.arrow_udf("binary")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in subword_shares(texts)], pa.binary())

    rows = known.select("id", "text").where("text is not null").join(drawn, "id").select("id", "lang", shares("text").alias("x")).toPandas()
    rows = rows.drop_duplicates("id").sort_values("id")
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, BUCKETS)
    return fit_languages(x, rows["lang"].to_numpy(str))


def predicted_language(model: LanguageModel, text: str = "text"):
    """A struct column (lang, score, reliable) for every whole text.

    ``score`` estimates how likely the answer is right; ``reliable`` is false
    where it lies under the model's limit.  NULL texts and texts without any
    letter are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double, reliable: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts) if model.languages else 0, 512):
            part = texts.slice(start, 512)
            scores = _softmax((subword_shares(part) @ model.embedding @ model.output + model.bias) * model.sharpness)
            for i, (text, row) in enumerate(zip(part, scores)):
                if text.is_valid and any(map(str.isalpha, text.as_py())):
                    langs[start + i], best[start + i] = model.languages[int(row.argmax())], min(1.0, row.max())
        reliable = (best >= model.least) & (best > 0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(best), pa.array(reliable)], ["lang", "score", "reliable"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents' ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")
