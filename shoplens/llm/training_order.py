"""Token sequences in training order, as binary shards that can be read from any point."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import encoded_arrays, read_vocabulary
from shoplens.llm.words import mix
from shoplens.sources.tables import fresh_dir, stored, table_path

WRITTEN = "slot long, shard long, byte_offset long, n_tokens int, sha256 string"


def permuted(index: np.ndarray, total: int, seed: int, rounds: int = 4) -> np.ndarray:
    """Where each of the numbers 0 to ``total`` - 1 goes in a shuffle fixed by ``seed``.

    A keyed Feistel network permutes the numbers of an even count of bits that
    holds ``total``; a number that lands beyond ``total`` is sent through again
    until it does not.  Nothing but the number itself is needed to find its place.
    """
    half = max(1, -(-max(1, total - 1).bit_length() // 2))
    mask, keys = np.uint64(2**half - 1), mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed << 8))
    out = index.astype(np.uint64)
    beyond = np.ones(len(out), bool)
    while beyond.any():
        left, right = out[beyond] >> np.uint64(half), out[beyond] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[beyond] = left << np.uint64(half) | right
        beyond = out >= total
    return out.astype(np.int64)


def write_training_order(
    tokens: DataFrame,
    folder: str,
    end_id: int,
    length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 1,
    encode: Callable[[Iterator[pa.Array]], Iterator[pa.Array]] = iter,
) -> DataFrame:
    """Write the token arrays in the only column of ``tokens`` as shuffled sequences of ``length`` tokens.

    The column may hold something else, such as texts, from which ``encode``
    makes token arrays, a stream of Arrow arrays at a time.

    Texts are joined, each followed by ``end_id``, and cut into sequences; what is
    left at the end of a task is filled up with ``end_id``.  Every sequence gets a
    slot in the training order, a permutation of all fixed by ``seed``.  File
    ``shard-N.bin`` holds the slots from N * ``shard_sequences`` on, each with
    ``length`` unsigned 16-bit little-endian numbers, so slot s begins at byte
    (s % ``shard_sequences``) * 2 * ``length`` of shard s // ``shard_sequences``.

    Returns a row (slot, shard, byte_offset, n_tokens, sha256) for each sequence;
    ``n_tokens`` leaves out the filling.  NULL arrays are left out, empty ones give
    an ``end_id`` alone; an id above 65,535 is an error.  A shard is written under a name of its own and
    then renamed, so a repeated task leaves whole files only.
    """
    cut = tokens.mapInArrow(_sequences(encode, end_id, length), "part int, number long, n_tokens int, tokens binary")
    cut = stored(cut, "training_order/sequences")
    parts = cut.groupBy("part").agg(F.count("*").alias("own")).toPandas().sort_values("part")  # a row for each task
    total = int(parts["own"].sum())
    before = dict(zip(parts["part"], (parts["own"].cumsum() - parts["own"]).astype(int)))

    @F.arrow_udf("long")
    def slot(part: pa.Array, number: pa.Array) -> pa.Array:
        index = np.array([before[p] for p in part.to_pylist()], np.int64) + number.to_numpy(zero_copy_only=False)
        return pa.array(permuted(index, total, seed))

    placed = cut.withColumn("slot", slot("part", "number")).withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    ranges = placed.select("shard", "slot", "n_tokens", "tokens").repartitionByRange(max(1, -(-total // shard_sequences)), "shard")
    written = ranges.sortWithinPartitions("slot").mapInPandas(_shards(folder, length, shard_sequences), WRITTEN)
    return stored(written, "training_order/written")


def _sequences(encode: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], end_id: int, length: int):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, number, part = np.zeros(0, np.uint16), 0, TaskContext.get().partitionId()

        def batch(tokens: np.ndarray, used: int) -> pa.RecordBatch:
            count = len(tokens) // length
            sizes = np.minimum(length, used - np.arange(count) * length).astype(np.int32)
            rows = [pa.compress(row.tobytes(), "zstd", asbytes=True) for row in tokens.reshape(count, length).astype("<u2")]
            numbers = np.arange(number, number + count)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part, np.int32)), pa.array(numbers), pa.array(sizes), pa.array(rows, pa.binary())],
                ["part", "number", "n_tokens", "tokens"],
            )

        for lists in encode(rows.column(0) for rows in batches):
            lists = lists.drop_null()
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            if ids.max(initial=0) > 65_535:
                raise ValueError(f"token id {ids.max()} does not fit into 16 bits")
            left = np.concatenate([left, np.insert(ids.astype(np.uint16), ends, end_id)])
            whole = len(left) // length * length
            yield batch(left[:whole], whole)
            left, number = left[whole:].copy(), number + whole // length
            pa.default_memory_pool().release_unused()
        if len(left):
            yield batch(np.append(left, np.full(length - len(left), end_id, np.uint16)), len(left))

    return sequences


def _shards(folder: str, length: int, shard_sequences: int):
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, root = fs.FileSystem.from_uri(folder)
        place.create_dir(root)
        shard, file, name = None, None, ""

        def close() -> None:
            if file:
                file.close()
                place.move(name, f"{root}/shard-{shard}.bin")

        for rows in batches:
            rows["tokens"] = [pa.decompress(t, 2 * length, "zstd", asbytes=True) for t in rows["tokens"]]
            for number, own in rows.groupby("shard", sort=True):
                if number != shard:
                    close()
                    shard, name = number, f"{root}/writing-{uuid.uuid4().hex}"
                    file = place.open_output_stream(name)
                for tokens in own["tokens"]:
                    file.write(tokens)
            offsets = rows["slot"] % shard_sequences * 2 * length
            digests = [hashlib.sha256(t).hexdigest() for t in rows["tokens"]]
            yield rows[["slot", "shard"]].assign(byte_offset=offsets, n_tokens=rows["n_tokens"], sha256=digests)
        close()

    return shards


def read_training_order(folder: str, slot: int = 0, length: int = 2048, shard_sequences: int = 4096) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, read in order: what a training run that stopped there goes on with."""
    place, root = fs.FileSystem.from_uri(folder)
    while place.get_file_info(path := f"{root}/shard-{slot // shard_sequences}.bin").type == fs.FileType.File:
        with place.open_input_file(path) as file:
            file.seek(slot % shard_sequences * 2 * length)
            while row := file.read(2 * length):
                yield np.frombuffer(row, "<u2")
                slot += 1
        if slot % shard_sequences:
            return


def training_order(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as token sequences in training order, written to shards in a new shared folder."""
    vocabulary = read_vocabulary(vocabulary_path)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("text")
    folder, end_id = fresh_dir(spark, "training_order/shards"), vocabulary.special["<|endoftext|>"]
    return write_training_order(docs, folder, end_id, encode=partial(encoded_arrays, vocabulary=vocabulary))
