"""Mixing documents so that sources, languages and topics get their shares."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import beside
from shoplens.llm.words import blocks, word_bounds, word_hashes
from shoplens.sources.tables import stored, table_path

GROUPS = ["source", "lang", "topic"]
BUCKETS = 1024
#: Shares and centres are whole numbers of this length: their sums and products are exact, in any order.
LENGTH = 1 << 20
ROWS = 256


def word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shares of hashed words in each whole text, each text's row of length ``LENGTH``; and its number of words."""
    out, total = np.zeros((len(texts), BUCKETS)), np.zeros(len(texts), np.int64)
    for row, data, offsets in blocks(texts):
        starts, ends, first = word_bounds(data, offsets)
        bucket = (word_hashes(data, starts, ends, lower=True) % np.uint64(BUCKETS)).astype(np.int64)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            out[row + i], total[row + i] = np.bincount(bucket[a:b], minlength=BUCKETS), b - a
    return _whole(out), total


def _whole(rows: np.ndarray) -> np.ndarray:
    return np.rint(rows * (LENGTH / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)))


def packed_shares(text: str = "text") -> Column:
    """A struct column (shares, n_words) for every whole text; ``shares`` holds bucket and share of the words it has."""

    @F.arrow_udf("struct<shares: binary, n_words: long>")
    def packed(texts: pa.Array) -> pa.Array:
        shares, sizes, words = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), ROWS):
            x, words[start : start + ROWS] = word_shares(texts.slice(start, ROWS))
            row, bucket = np.nonzero(x)
            shares.append((bucket << 21 | x[row, bucket].astype(np.int64)).astype(np.uint32))
            sizes.append(np.bincount(row, minlength=len(x)) * 4)
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(shares))])
        return pa.StructArray.from_arrays([column, pa.array(words)], ["shares", "n_words"])

    return packed(text)


def _unpacked(shares: pa.Array) -> np.ndarray:
    shares = shares.cast(pa.large_binary())
    ends = np.frombuffer(shares.buffers()[1], np.int64)[shares.offset : shares.offset + len(shares) + 1] // 4
    values = np.frombuffer(shares.buffers()[2] or b"", np.uint32, count=int(ends[-1]))[ends[0] :]
    x = np.zeros((len(shares), BUCKETS))
    x[np.repeat(np.arange(len(shares)), np.diff(ends)), values >> 21] = values & ((1 << 21) - 1)
    return x


class Topics(NamedTuple):
    centres: np.ndarray
    usual: dict[str, np.ndarray]  # mean word shares by language, "" for all

    def nearness(self, x: np.ndarray, langs: list[str]) -> np.ndarray:
        """How near each row, less what is usual in its language, is to each centre."""
        offsets = {lang: self.centres @ usual for lang, usual in self.usual.items()}
        return x @ self.centres.T - np.stack([offsets.get(lang, offsets[""]) for lang in langs])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str], pa.RecordBatch]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield _unpacked(part["shares"]), part["lang"].to_pylist(), part


def _sums(words: DataFrame, group: Callable[[np.ndarray, list[str]], tuple[list, np.ndarray]]) -> dict[str, np.ndarray]:
    """Sum of the rows in each group of all documents, with their number at the end.

    ``group`` gives the group of each row and the row to add.  Each partition
    adds up its own rows, Spark these sums.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(BUCKETS + 1))
        for x, langs, _ in _parts(batches):
            names, x = group(x, langs)
            names, own = np.unique(np.array(names, str), return_inverse=True)
            held = np.equal.outer(np.arange(len(names)), own).astype(float)
            for name, total, count in zip(names.tolist(), held @ x, held.sum(axis=1)):
                sums[name] += np.append(total, count)
        for name, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(total[bucket].astype(np.int64))], ["name", "bucket", "total"])

    rows = words.select("lang", "shares").mapInArrow(added, "name string, bucket long, total long")
    out = defaultdict(lambda: np.zeros(BUCKETS + 1))
    for name, own in rows.groupBy("name", "bucket").agg(F.sum("total").alias("total")).toPandas().groupby("name"):
        out[name][own["bucket"]] = own["total"]
    return out


def _less_usual(x: np.ndarray, langs: list[str], usual: dict[str, np.ndarray]) -> np.ndarray:
    return x - np.stack([usual.get(lang, usual[""]) for lang in langs])


def _first_centres(words: DataFrame, usual: dict[str, np.ndarray], topics: int) -> np.ndarray:
    """Documents to start from, drawn from all, the likelier the less the ones before are like them.

    Candidates are drawn in two passes, the second time among documents unlike those of the
    first; the centres are then drawn from the candidates, one by one.
    """
    drawn = 8 * topics

    def waits(x: np.ndarray, luck: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Who waits least is drawn: exponential waits, shorter for rows unlike ``chosen``."""
        near = np.maximum(x @ chosen.T, 0).max(axis=1, initial=0)
        apart = (x * x).sum(axis=1) - near**2
        return np.where(apart > 1e-6, luck / np.maximum(apart, 1e-6), np.inf)

    def lengths_of_one(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    candidates, luck = np.zeros((0, BUCKETS)), np.zeros(0)
    for number in (1, 2):

        def unlike(batches: Iterator[pa.RecordBatch], known: np.ndarray = lengths_of_one(candidates)) -> Iterator[pa.RecordBatch]:
            for x, langs, part in _parts(batches):
                x = _less_usual(x, langs, usual) / LENGTH
                wait = waits(x, part["luck"].to_numpy(), known)
                first = np.argsort(wait, kind="stable")[:drawn]
                first = first[np.isfinite(wait[first])]
                rows = [pa.array(wait[first]), pa.array([x[i].tobytes() for i in first], pa.binary()), part["luck"].take(pa.array(first))]
                yield pa.RecordBatch.from_arrays(rows, ["wait", "x", "luck"])

        chance = -F.log((F.pmod(F.xxhash64("shares", F.lit(number)), F.lit(2**53)) + 1) / F.lit(float(2**53 + 1)))
        offered = words.select("lang", "shares", chance.alias("luck")).mapInArrow(unlike, "wait double, x binary, luck double")
        found = offered.orderBy("wait", "x").limit(drawn).collect()
        candidates = np.concatenate([candidates, *(np.frombuffer(r["x"])[None] for r in found)])
        luck = np.append(luck, [r["luck"] for r in found])
    centres = np.zeros((0, BUCKETS))
    while len(centres) < topics and len(candidates):
        wait = waits(candidates, luck, lengths_of_one(centres))
        if not np.isfinite(wait.min()):
            break
        centres = np.concatenate([centres, candidates[[wait.argmin()]]])
    return _whole(centres) if len(centres) else np.zeros((1, BUCKETS))


def learn_topics(words: DataFrame, topics: int = 8, tolerance: float = 0.02, prior: float = 2.0) -> Topics:
    """Groups of documents with like words: k-means on what sets their words apart from others in their language.

    Learned from all rows of ``words`` (lang, shares), until no centre moves by more than
    ``tolerance`` of its length.  What is usual in a language is the mean of its documents and
    of ``prior`` more that are like all documents, so that a few documents do not
    make a language of their own.
    """
    sums = _sums(words, lambda x, langs: (langs, x))
    every = sum(sums.values(), np.zeros(BUCKETS + 1))
    every = every[:-1] / max(every[-1], 1)
    usual = {lang: np.rint((total[:-1] + prior * every) / (total[-1] + prior)) for lang, total in sums.items() if lang} | {"": np.rint(every)}
    found, moved = Topics(_first_centres(words, usual, topics), usual), np.inf
    while moved > tolerance:

        def nearest(x: np.ndarray, langs: list[str], found: Topics = found) -> tuple[np.ndarray, np.ndarray]:
            return found.nearness(x, langs).argmax(axis=1), _less_usual(x, langs, usual)

        sums = _sums(words, nearest)
        centres = np.stack([_whole(sums[str(k)][None, :-1])[0] if str(k) in sums else c for k, c in enumerate(found.centres)])
        moved = np.linalg.norm(centres - found.centres, axis=1).max() / LENGTH
        found = Topics(centres, usual)
    return found


def topic_of(topics: Topics, shares: str | Column = "shares", lang: str | Column = "lang") -> Column:
    """The topic of every row of packed shares."""

    @F.arrow_udf("int")
    def assigned(shares: pa.Array, langs: pa.Array) -> pa.Array:
        found = np.zeros(len(shares), np.int32)
        for start in range(0, len(shares), ROWS):
            found[start : start + ROWS] = topics.nearness(_unpacked(shares.slice(start, ROWS)), langs.slice(start, ROWS).to_pylist()).argmax(axis=1)
        return pa.array(found)

    return assigned(shares, lang)


def _group(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 5e-4) -> DataFrame:
    """Give each cell the probability with which its documents are drawn (iterative proportional fitting).

    ``cells`` has the columns of ``targets`` and ``tokens``; ``targets`` has for each of these
    columns its values and the ``tokens`` that are wanted of them.  A probability is a
    product of a factor for each value of the cell, 1 at most; where that leaves a target out of
    reach, all of it is taken.  The first column may have any number of values: each pass scales
    the cells of each of its values to their target, where they lie.  The sums of all
    others, such as languages and topics, are few; the driver scales their factors in turn.  The
    passes end when the drawn tokens miss their targets by ``tolerance`` of all, or when a pass
    brings them less than 3 % nearer.
    """
    first, *others = targets
    goals = {c: {r[0]: r[1] for r in targets[c].select(c, "tokens").collect()} for c in others}
    grouped = cells.groupBy(first).agg(F.collect_list(F.struct(*others, "tokens")).alias("cells"))
    grouped = stored(grouped.join(targets[first].select(first, F.col("tokens").alias("wanted")), first), "mixing/cells")
    factors = {c: dict.fromkeys(goals[c], 1.0) for c in others}

    def scaled(factors: dict[str, dict]):
        """Every cell with its probability once the cells of each ``first`` value meet their target."""

        def probabilities(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for value, own, wanted in zip(frame[first], frame["cells"], frame["wanted"]):
                    tokens = np.array([c["tokens"] for c in own])
                    weight = np.array([math.prod(factors[column][c[column]] for column in others) for c in own])
                    full = np.zeros(len(own), bool)
                    while True:  # cells that reach 1 leave their share to the rest
                        rest = (tokens * weight)[~full].sum()
                        scale = max(wanted - tokens[full].sum(), 0.0) / rest if rest else 0.0
                        more = ~full & (weight * scale >= 1)
                        if not more.any():
                            break
                        full |= more
                    chance = np.where(full, 1.0, weight * scale)
                    yield pd.DataFrame({first: value, **{c: [x[c] for x in own] for c in others}, "tokens": tokens, "probability": chance})

        kinds = ", ".join(f"`{c}` {cells.schema[c].dataType.simpleString()}" for c in targets)
        return grouped.mapInPandas(probabilities, f"{kinds}, tokens double, probability double")

    before = math.inf
    while True:
        sums = scaled(factors).groupBy(*others).agg(F.sum(F.col("tokens") * F.col("probability")).alias("drawn")).toPandas()
        drawn = {c: sums.groupby(c)["drawn"].sum().to_dict() for c in others}
        missed = sum(abs(n - goals[c].get(v, 0)) for c in others for v, n in drawn[c].items()) / max(sums["drawn"].sum(), 1e-9)
        if missed <= tolerance or missed > 0.97 * before:
            return stored(scaled(factors), "mixing/probabilities")
        before = missed
        for column in others:
            now = sums["drawn"].groupby(sums[column]).sum()
            steps = {v: goals[column].get(v, 0) / n if n > 0 else 1.0 for v, n in now.items()}
            factors[column] |= {v: factors[column].get(v, 1.0) * s for v, s in steps.items()}
            sums["drawn"] *= sums[column].map(steps)


def mixed_documents(docs: DataFrame, keep: float = 0.5, evenness: float = 0.7, seed: int = 1, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``mix``: topic, n_words, probability and ``drawn``.

    About ``keep`` of all words are to be drawn.  Of these, each source, language
    and topic gets a share that follows its words to the power of ``evenness``:
    1 keeps the corpus as it is, 0 gives all the same.  A document is drawn if a
    hash of its id and ``seed`` lies below its probability, so repeated rows
    share their fate, and rows without an id share one too.  NULL sources and languages are
    groups of their own; documents without words are drawn with the probability of
    their group.  A column of ``docs`` called ``mix`` is kept under another name
    (:func:`~shoplens.llm.store.kept_names`).
    """
    return mix_shares(beside(docs, "mix").withColumn("mix", packed_shares()), keep, evenness, seed, id_col)


def mix_shares(docs: DataFrame, keep: float = 0.5, evenness: float = 0.7, seed: int = 1, id_col: str = "doc_id") -> DataFrame:
    """The same for documents whose texts have been counted: ``mix`` holds their :func:`packed_shares`."""
    docs = stored(docs, "mixing/words")
    words = docs.select(*map(_group, GROUPS[:2]), "mix.*")
    topics = learn_topics(words)
    sized = words.select(*GROUPS[:2], topic_of(topics).alias("topic"), "n_words")
    cells = stored(sized.groupBy(*GROUPS).agg(F.sum("n_words").cast("double").alias("tokens")), "mixing/cells")
    targets = {}
    for column in GROUPS:
        sums = cells.groupBy(column).agg(F.sum("tokens").alias("tokens"))
        total = sums.agg(F.sum("tokens").alias("every"), F.sum(F.pow("tokens", F.lit(evenness))).alias("tempered"))
        share = F.expr("try_divide(every, tempered)") * F.pow("tokens", F.lit(evenness)) * keep
        targets[column] = sums.join(F.broadcast(total)).select(column, F.coalesce(share, F.lit(0.0)).alias("tokens"))
    drawn = rake(cells, targets).select(*[F.col(c).alias(f"__{c}") for c in GROUPS], F.col("probability").alias("__probability"))
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    # never NULL: else the join would first filter by it, and find every topic twice, in a Python worker each
    placed = docs.withColumn("__own", F.coalesce(topic_of(topics, "mix.shares", _group("lang")), F.lit(0)))
    met = (_group("source") == F.col("__source")) & (_group("lang") == F.col("__lang")) & (F.col("__own") == F.col("__topic"))
    mix = F.struct(F.col("__topic").alias("topic"), "mix.n_words", F.col("__probability").alias("probability"), (chance < F.col("__probability")).alias("drawn"))
    return placed.join(drawn, met).select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"], mix.alias("mix"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its source, language, topic and words, the probability of drawing it, and whether it is drawn."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "lang", packed_shares().alias("mix"))
    return mix_shares(docs).select("doc_id", "source", "lang", "mix.topic", "mix.n_words", "mix.probability", "mix.drawn")
