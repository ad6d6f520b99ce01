"""Packing documents into token sequences of one length, next to documents with like words."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_tokens import ByteTokens, joined, text_blocks
from shoplens.llm.words import mix
from shoplens.sources.tables import stored, table_path

BUCKETS, AXES, BITS = 256, 4, 15


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of coordinates of ``bits`` bits) on the Hilbert curve through all cells.

    Cells that follow each other on the curve are neighbours in the grid.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper, swapped = axis >> bit & 1 == 1, (x[0] ^ axis) & below
            axis ^= np.where(upper, 0, swapped)
            x[0] ^= np.where(upper, below, swapped)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= (x[-1] >> bit & 1) * ((1 << bit) - 1)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(counts: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, each a row of counts of hashed tokens.

    The roots of the counts, scaled to length 1, are projected to a few axes
    fixed by a seed, so documents with like words get keys near each other.
    """
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(BUCKETS, AXES)))[0]
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.clip((vectors @ axes + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1), BITS)


def _encoded(vocabulary: str, end_id: int):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, row = ByteTokens(vocabulary, special=True), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                docs = len(texts)
                tokens, starts = joined([*tokenizer.encode(t), end_id] for t in texts)
                buckets = np.repeat(np.arange(docs), np.diff(starts)) * BUCKETS + mix(tokens.astype(np.uint64)).astype(np.int64) % BUCKETS
                keys = curve_keys(np.bincount(buckets, minlength=docs * BUCKETS).reshape(docs, BUCKETS))
                packed = [pa.compress(tokens[a:b].astype("<u4").tobytes(), "zstd", asbytes=True) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, docs), pa.array(row + np.arange(docs)), pa.array(keys), pa.array(np.diff(starts)), pa.array(packed, pa.binary())],
                    ["id", "row", "key", "n_tokens", "tokens"],
                )
                row += docs

    return encoded


def _packed(length: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, left = TaskContext.get().partitionId() << 32, deque()

        def cut(size: int) -> list[tuple]:
            """The next ``size`` tokens as one sequence: a row for each piece."""
            nonlocal sequence
            rows, offset = [], 0
            while offset < size:
                key, start, tokens, total = left.popleft()
                if len(tokens) > size - offset:
                    left.appendleft((key, start + size - offset, tokens[size - offset :], total))
                    tokens = tokens[: size - offset]
                rows.append((key, start, len(tokens), tokens.tobytes(), total, sequence, offset))
                offset += len(tokens)
            sequence += 1
            return rows

        waiting, ids = 0, pa.null()
        for batch in batches:
            rows, ids = [], batch.schema.field("id").type
            for key, total, tokens in zip(*(batch[c].to_pylist() for c in ("id", "n_tokens", "tokens"))):
                left.append((key, 0, np.frombuffer(pa.decompress(tokens, 4 * total, "zstd", asbytes=True), "<u4"), total))
                waiting += total
                while waiting >= length:
                    rows += cut(length)
                    waiting -= length
            yield _rows(rows, ids)
        # what is left over is cut at powers of two, which need no padding
        yield _rows([row for bit in range(waiting.bit_length() - 1, -1, -1) if waiting >> bit & 1 for row in cut(1 << bit)], ids)

    return packed


def _rows(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    types = [ids, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and pack them into sequences of ``length`` tokens (a power of two) without padding.

    ``vocabulary`` is described at :class:`~shoplens.llm.byte_tokens.ByteTokens`.  Each text is
    followed by ``end_id``; NULL and empty texts have only that.  Texts are ordered
    along a Hilbert curve through the space of their words (:func:`curve_keys`), so
    a sequence holds documents with like words.  They are cut where a
    sequence is full; what remains at the end of a task becomes shorter
    sequences whose lengths are powers of two.

    Returns a row for each piece of a text: the id, ``start`` (tokens of the text
    before it), ``length``, ``tokens`` (unsigned little-endian 32-bit ids),
    ``doc_tokens`` (of the whole text), ``sequence_id`` and ``offset`` there.
    Rows with the same id or a NULL id are texts of their own.  Other columns
    of ``docs`` are not looked at.  Store the result before
    using it twice: sequences get other numbers when it is computed again.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    encoded = stored(texts.mapInArrow(_encoded(vocabulary, end_id), f"id {kind}, row long, key long, n_tokens long, tokens binary"), "packing/encoded")
    # "row" splits documents with equal words over several ranges
    ordered = encoded.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("id", "n_tokens", "tokens")
    pieces = ordered.mapInArrow(
        _packed(length), f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
    return pieces.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's token ids.

    The vocabulary is by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), file.read(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
