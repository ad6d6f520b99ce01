"""Which tokens of two tokenizers stand for the same bytes of a text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.byte_tokens import ByteTokens, joined, text_blocks
from shoplens.sources.tables import stored, table_path

ALIGNED = (
    "id {id}, n_a long, n_b long, n_groups long, n_links long, block long, groups_sha256 string, links binary, "
    "pairs array<struct<number: int, pair: long, docs: long>>"
)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where two tokenizations of the same bytes can be cut together, as rows (tokens of a, tokens of b) before each cut.

    ``a`` and ``b`` hold the byte at which each token ends; both end alike.  The
    tokens are divided at a common end near the middle, found by bisection, and
    so are both halves.  What has no common end inside stays whole.  All
    intervals of one depth are searched together.
    """
    todo, cuts = np.array([(0, len(a), 0, len(b))] if len(a) else [], np.int64).reshape(-1, 4), [np.zeros((0, 2), np.int64)]
    while len(todo):
        first, last = todo[:, 0], todo[:, 1] - 1  # the last end is common anyway
        place, found = np.full(len(todo), -1), np.full(len(todo), -1)
        searched, away = np.flatnonzero(last > first), 0
        while len(searched):
            i = (first[searched] + last[searched]) // 2 + (away + 1) // 2 * (1 if away % 2 else -1)
            inside = (i >= first[searched]) & (i < last[searched])
            j = np.searchsorted(b, a[np.where(inside, i, 0)])
            common = inside & (b[j] == a[np.where(inside, i, 0)])
            place[searched[common]], found[searched[common]] = i[common] + 1, j[common] + 1
            away += 1
            searched = searched[~common & (away <= last[searched] - first[searched])]
        cut = found >= 0
        cuts.append(todo[~cut][:, [1, 3]])
        a0, a1, b0, b1 = todo[cut].T
        todo = np.stack([a0, place[cut], b0, found[cut], place[cut], a1, found[cut], b1], 1).reshape(-1, 4)  # in order, which bisection likes
    cuts = np.concatenate(cuts)
    return cuts[np.argsort(cuts[:, 0])]


class Aligned(NamedTuple):
    """Tokens of a run of texts, one behind the other, and how they belong together."""

    ids: tuple[np.ndarray, np.ndarray]  # of both vocabularies
    starts: tuple[np.ndarray, np.ndarray]  # each text's first token, with the end appended
    ends: tuple[np.ndarray, np.ndarray]  # bytes at which tokens end
    cuts: np.ndarray  # tokens of both before each shared cut

    def groups(self) -> Iterator[memoryview]:
        """Each text's groups as text, such as ``12|7,8;3,4|9``."""
        a_cuts, b_cuts = self.cuts.T
        places, codes = [], []
        for k, (cut, other, table) in enumerate(((a_cuts, np.append(0, b_cuts[:-1]), 0), (b_cuts, a_cuts, 2))):
            sizes = np.diff(cut, prepend=0)
            places.append(np.arange(len(self.ids[k])) + np.repeat(other, sizes))
            last = np.zeros(len(self.ids[k]), np.int64)
            last[cut - 1] = 1
            codes.append(self.ids[k].astype(np.int64) * 4 + table + last)
        written = np.zeros(sum(map(len, codes)), np.int64)
        for place, code in zip(places, codes):
            written[place] = code
        code, own = pc.unique(pa.array(written)).to_numpy(), pc.dictionary_encode(pa.array(written)).indices
        words = pa.array([f"{c >> 2}{',|,;'[c & 3]}" for c in code.tolist()], pa.large_string()).take(own)
        ends = np.frombuffer(words.buffers()[1], np.int64) if len(words) else np.zeros(1, np.int64)
        data, bounds = memoryview(words.buffers()[2] or b""), ends[self.starts[0] + self.starts[1]]
        for start, end in zip(bounds, bounds[1:]):
            yield data[start : max(start, end - 1)]  # without the last semicolon

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that have bytes in common (id of a * 2**32 + id of b), and each text's first."""
        size = int(self.ends[0][-1]) + 1 if len(self.ends[0]) else 1
        either = np.zeros(size, bool)
        token = []
        for ends in self.ends:
            either[ends] = True
        ends = np.flatnonzero(either)  # between two neighbouring ends, one token of each kind meet
        for ids, own in zip(self.ids, self.ends):
            is_end = np.zeros(size, bool)
            is_end[own] = True
            is_end = is_end[ends]
            token.append(ids[np.cumsum(is_end) - is_end].astype(np.int64))
        text_ends = np.append(0, self.ends[0])[self.starts[0]]
        return token[0] << 32 | token[1], np.searchsorted(ends, text_ends, "right")


class Aligner:
    """Encodes texts with two vocabularies and aligns the tokens; see :func:`align_tokens`."""

    def __init__(self, bytes_vocabulary: str, piece_model: bytes) -> None:
        self.a, self.b = ByteTokens(bytes_vocabulary, special=False), SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        tables = self.a.bytes, {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        self.tables = [pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary()) for table in tables]
        self.sizes = [pc.binary_length(table).to_numpy() for table in self.tables]

    def align(self, texts: list[str]) -> Aligned:
        both = [self.a.encode(" " + t) if t else [] for t in texts], self.b.encode(texts, num_threads=1)
        (a, a_starts), (b, b_starts) = map(joined, both)
        wanted = "".join(" " + t for t in texts if t).encode()
        if any(self._bytes(k, ids) != wanted for k, ids in enumerate((a, b))):
            for i, text in enumerate(texts):
                if any(self._bytes(k, ids[i]) != f" {text}".encode() for k, ids in enumerate(both)):
                    both[0][i], both[1][i] = [], []
            (a, a_starts), (b, b_starts) = map(joined, both)
        ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        return Aligned((a, b), (a_starts, b_starts), ends, shared_cuts(*ends))

    def _bytes(self, k: int, ids: list[int] | np.ndarray) -> bytes:
        return (self.tables[k].take(pa.array(ids, pa.int64())).buffers()[2] or pa.py_buffer(b"")).to_pybytes()


def token_groups(bytes_vocabulary: str, piece_model: bytes, text: str = "text") -> Column:
    """The aligned groups of each text as a string such as ``12|7,8;3,4|9``: ids of both vocabularies, in order.

    Texts that :func:`align_tokens` gives no tokens have an empty string.
    """

    @F.arrow_udf("string")
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(bytes_vocabulary, piece_model)
        for texts in batches:
            yield pa.array([str(g, "ascii") for _, block in text_blocks(texts) for g in aligner.align(block).groups()], pa.string())

    return groups(text)


def _aligned(bytes_vocabulary: str, piece_model: bytes):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(bytes_vocabulary, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                docs, found = len(texts), aligner.align(texts)
                links, starts = found.links()
                links = pa.array(links).dictionary_encode()
                pairs, links = links.dictionary, links.indices.to_numpy().astype("<u4")
                held, mark = np.zeros((2, len(pairs)), np.int64)
                for start, end in zip(starts, starts[1:]):
                    own, places = links[start:end], np.arange(end - start)
                    mark[own] = places
                    held[own[mark[own] == places]] += 1  # each pair once
                numbers = pa.array(np.arange(len(pairs), dtype=np.int32))
                entries = pa.StructArray.from_arrays([numbers, pairs, pa.array(held)], ["number", "pair", "docs"])
                packed = [pa.compress(links[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(starts, starts[1:])]
                digests = [hashlib.sha256(g).hexdigest() if len(g) else "" for g in found.groups()]
                groups = np.diff(np.searchsorted(found.cuts[:, 0], found.starts[0], "right"))
                # the first row also carries the pairs of the block
                lists = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * docs, pa.int32()), entries)
                counts = [pa.array(n) for n in (*map(np.diff, found.starts), groups, np.diff(starts), np.full(docs, block))]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, docs), *counts, pa.array(digests, pa.string()), pa.array(packed, pa.binary()), lists],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "block", "groups_sha256", "links", "pairs"],
                )
                block += 1

    return aligned


def _counted(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look up the links of a block's documents in the counts of the block's pairs."""
    number = pairs["number"].to_numpy()
    count, best = np.zeros((2, int(number.max(initial=-1)) + 1), np.int64)
    count[number], best[number] = pairs["docs"].to_numpy(), pairs["best"].to_numpy()
    links = [np.frombuffer(pa.decompress(x, 4 * n, "zstd", asbytes=True), "<u4") for x, n in zip(docs["links"].to_pylist(), docs["n_links"].to_pylist())]
    for name, values in (("n_best", best), ("count_sum", count)):
        docs = docs.append_column(name, pa.array([int(values[x].sum()) for x in links], pa.int64()))
    return docs.drop_columns(["links", "block"])


def align_tokens(
    docs: DataFrame, bytes_vocabulary: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens that two vocabularies make of each text, and say how usual each link is.

    Vocabulary a is described at :class:`~shoplens.llm.byte_tokens.ByteTokens`; b is the content of a
    ``sentencepiece`` BPE model which puts a space before each text, as is done for a.
    Special tokens in texts are plain text.  The groups are cut wherever tokens of both
    end at the same byte (:func:`shared_cuts`).  Tokens that have bytes in common are linked; a link
    counts for as many documents as hold a link of the same two ids.

    Returns for each row of ``docs`` the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that count for the most documents of all with that id of a),
    ``count_sum`` (what all links count for) and ``groups_sha256``, a digest of :func:`token_groups`.
    Texts that are NULL or empty, or that b changes, have no tokens: zeros and ''.  Repeated
    rows and those without an id count as documents too.  Other columns are not looked at.

    Links are counted in blocks of documents first, so the shuffles carry a row for each pair
    of ids in a block, however many documents hold it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    aligned = stored(texts.mapInArrow(_aligned(bytes_vocabulary, piece_model), ALIGNED.format(id=kind)), "alignment/blocks")
    pairs = aligned.select("block", F.inline("pairs"))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    looked_up = pairs.drop("docs").join(counts, "pair").select(F.col("block").alias("of"), "number", "docs", "best")
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    out = aligned.select(*columns, "block", "links").groupBy("block").cogroup(looked_up.groupBy("of")).applyInArrow(_counted, schema)
    return out.withColumnRenamed("id", id_col)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def token_alignment(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """All documents with the alignment of their tokens between two public vocabularies."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = align_tokens(docs, *read_vocabularies(vocabulary_dir))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
