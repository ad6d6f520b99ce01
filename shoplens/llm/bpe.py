"""Byte-pair encoding of whole text columns, and decoding.

The vocabulary is a JSON file of the ``tokenizers`` library with a BPE model
over bytes and word ends, whose texts are normalised (NFC, lower case) and cut
into words by a pattern.  The driver reads it once; it travels with the job.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import table_path


class Vocabulary(NamedTuple):
    tokens: list[str]  # by id
    special: dict[str, int]  # texts that are one token each, wherever they stand
    words: str  # pattern of a word
    first_ids: np.ndarray  # id of each byte
    last_ids: np.ndarray  # id of each byte at a word's end
    pairs: np.ndarray  # left id * len(tokens) + right id, ascending
    ranks: np.ndarray  # order of merging, for each of pairs
    merges: np.ndarray  # left id, right id and joined id, by rank


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = json.load(file)
    model, end = content["model"], content["model"]["end_of_word_suffix"]
    ids = model["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    # bytes are written as the character of the same number if that is visible, else as the next from 256 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    letters = [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
    pairs = merges[:, 0] * len(tokens) + merges[:, 1]
    order = np.argsort(pairs)
    return Vocabulary(
        tokens,
        {t["content"]: t["id"] for t in content["added_tokens"]},
        next(p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"),
        np.array([ids[c] for c in letters]),
        np.array([ids[c + end] for c in letters]),
        pairs[order],
        order,
        merges,
    )


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words`` in a row, and where each word's begin (with the end appended).

    All words lie in one row of symbols, at first their bytes.  An index holds
    for every pair that may be joined the positions where it occurs, under the
    pair's rank.  The lowest rank is taken out, joined at all its positions at
    once, and the pairs with the new neighbours are entered.
    """
    if not words:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    data = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in data], dtype=np.int64)
    text = np.frombuffer(b"".join(data), np.uint8)
    n = len(text)
    symbol = np.append(vocabulary.first_ids[text], -1).astype(np.int32)
    symbol[ends - 1] = vocabulary.last_ids[text[ends - 1]]
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    after[ends - 1] = n  # n: nothing
    before[np.append(0, ends[:-1])] = n

    places: dict[int, list[np.ndarray]] = defaultdict(list)

    def enter(left: np.ndarray) -> list[int]:
        """Enter the pairs that begin at ``left``; ranks that are new in the index."""
        wanted = symbol[left].astype(np.int64) * len(vocabulary.tokens) + symbol[after[left]]
        at = np.minimum(np.searchsorted(vocabulary.pairs, wanted), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[at] == wanted
        ranks = vocabulary.ranks[at[known]]
        order = np.argsort(ranks, kind="stable")
        ranks, left = ranks[order], left[known][order]
        begin = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else np.zeros(0, int)
        fresh = []
        for rank, a, b in zip(ranks[begin].tolist(), begin.tolist(), [*begin[1:].tolist(), len(ranks)]):
            if rank not in places:
                fresh.append(rank)
            places[rank].append(left[a:b])
        return fresh

    active = enter(np.flatnonzero(after[:n] < n))
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        left_id, right_id, joined = vocabulary.merges[rank]
        left = np.concatenate(places.pop(rank))
        left = left[(symbol[left] == left_id) & (symbol[after[left]] == right_id)]
        if left_id == right_id:  # of a run of equal symbols, the first and second are joined, the third and fourth, ...
            left = np.unique(left)
            run = np.append(True, after[left[:-1]] != left[1:])
            start = np.maximum.accumulate(np.where(run, np.arange(len(left)), 0))
            left = left[(np.arange(len(left)) - start) % 2 == 0]
        if not len(left):
            continue
        right = after[left]
        behind = after[right]
        symbol[left], symbol[right] = joined, -1
        after[left] = behind
        before[behind] = left
        ahead = before[left]
        for fresh in enter(np.concatenate([ahead[ahead < n], left[behind < n]])):
            heapq.heappush(active, fresh)
    kept = symbol[:n] >= 0
    return symbol[:n][kept], np.append(0, np.cumsum(kept)[ends - 1]).astype(np.int64)


def encoded_arrays(
    texts: Iterable[pa.Array], vocabulary: Vocabulary, block_bytes: int = 4 << 20, known_words: int = 400_000
) -> Iterator[pa.ListArray]:
    """Token ids of the texts in ``texts``, in their order; NULL and empty texts have none.

    Texts of ``block_bytes`` at most, or a single longer one, are encoded together and returned
    as one array: each different piece between spaces is cut into words once.
    Encoded words are kept for the next texts until there are more than
    ``known_words``.
    """
    cut = regex.compile(vocabulary.words + r"|\n")
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def words_of(pieces: str) -> list[str]:
        """Words of pieces that are set apart by line feeds, which stay."""
        if special and any(s in pieces for s in vocabulary.special):
            parts = special.split(pieces)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else normal_words(part))]
        return normal_words(pieces)

    def normal_words(text: str) -> list[str]:
        # lower() writes a capital sigma at a word's end in another way than alone
        return cut.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    number = _numbering()  # of each word known so far; word w has ids[starts[w] : starts[w] + sizes[w]]
    ids, starts, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encoded(block: pa.Array) -> pa.ListArray:
        nonlocal ids, starts, sizes
        if len(number) > known_words:
            number.clear()
            ids, starts, sizes = ids[:0].copy(), starts[:0].copy(), sizes[:0].copy()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(block, ""), "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary), "\n")[0].as_py() + "\n"
        known = len(number)
        gap = number["\n"]
        own = np.fromiter(map(number.__getitem__, words_of(lines)), np.int32)
        more, ends = encode_words([*islice(number, known, None)], vocabulary)
        starts, sizes, ids = np.append(starts, ends[:-1] + len(ids)), np.append(sizes, np.diff(ends)), np.append(ids, more)
        for word, i in vocabulary.special.items():
            if number.get(word, -1) >= known:
                starts[number[word]], sizes[number[word]] = len(ids), 1
                ids = np.append(ids, np.int32(i))
        sizes[gap] = 0
        piece_ends = np.append(0, np.cumsum(sizes[own])[own == gap])
        piece_sizes, chosen = np.diff(piece_ends), pieces.indices.to_numpy()
        found = _gathered(_gathered(ids, starts, sizes, own), piece_ends[:-1], piece_sizes, chosen)
        text_ends = np.append(0, np.cumsum(piece_sizes[chosen]))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(found))

    for batch in texts:
        before = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(before, before[start] + block_bytes, "right")) - 1)
            yield encoded(batch.slice(start, end - start))
            start = end


def decoded_array(ids: pa.ListArray, tokens: pa.StringArray) -> pa.StringArray:
    """The tokens of each list of ids, joined by spaces (what a vocabulary without a decoder gives back)."""
    parts = [pa.array([], pa.string())]
    for start in range(0, len(ids), 256):  # the single tokens take far more room than the joined text
        part = ids.slice(start, 256)
        offsets = pc.subtract(part.offsets, part.offsets[0])
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(part.flatten())), " "))
    return pa.concat_arrays(parts)


def token_ids(vocabulary: Vocabulary, text: str = "text", block_bytes: int = 4 << 20) -> Column:
    """Token ids of a text column as array<int>; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoded_arrays(batches, vocabulary, block_bytes):
            yield ids
            pa.default_memory_pool().release_unused()

    return encode(text)


def decoded_text(vocabulary: Vocabulary, ids: str = "token_ids") -> Column:
    """The text that an array<int> column of token ids decodes to."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.string())
        for rows in batches:
            yield decoded_array(rows, tokens)
            pa.default_memory_pool().release_unused()

    return decode(ids)


def round_trip(vocabulary: Vocabulary, text: str = "text", block_bytes: int = 4 << 20) -> Column:
    """``token_ids`` of a text column and the text ``decoded`` from them, as a struct.

    One Python worker does both, so the ids are handed over once.
    """

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.string())
        for ids in encoded_arrays(batches, vocabulary, block_bytes):
            yield pa.StructArray.from_arrays([ids, decoded_array(ids, tokens)], ["token_ids", "decoded"])
            pa.default_memory_pool().release_unused()

    return encode_and_decode(text)


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """The chosen stretches of ``values``, one after the other; places are worked out for ``at_once`` stretches, as they take more room than the values."""
    parts = [values[:0]]
    for first in range(0, len(chosen), at_once):
        some = chosen[first : first + at_once]
        size = sizes[some]
        parts.append(values[np.arange(size.sum()) + np.repeat(starts[some] - np.cumsum(size) + size, size)])
    return np.concatenate(parts)


def _numbering() -> dict[str, int]:
    """A dictionary that gives every new key the next number."""
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document its number of tokens, and digests of its token ids and of the text decoded from them."""
    vocabulary = read_vocabulary(vocabulary_path)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", round_trip(vocabulary).alias("trip"))
    return docs.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
