"""Byte-level BPE of whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """Encodes texts as the ``tokenizers`` library does with ``vocabulary``, the content of its file.

    The file must have a BPE model over bytes whose ids follow the order of merging.
    ``tiktoken`` does the work, several times as fast; only texts that its
    pattern search gives up on (millions of spaces in a row) are left to ``tokenizers``.
    With ``special``, special tokens in texts get their own id; else they are plain text.
    """

    def __init__(self, vocabulary: str, special: bool) -> None:
        content = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]} if special else {}
        # bytes are written as the character of the same number if that is visible, else as the next from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        added = {t["content"] for t in content["added_tokens"]}
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in content["model"]["vocab"].items() if token not in added}
        self.fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens=self.special)
        self.vocabulary, self.slow = vocabulary, None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            if self.slow is None:
                self.slow = Tokenizer.from_str(self.vocabulary)
                self.slow.no_truncation()
                self.slow.encode_special_tokens = not self.special
            return self.slow.encode(text, add_special_tokens=False).ids


def text_blocks(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``max_bytes`` (a longer text stands alone) with their first row; NULL is ''."""
    row, held, size = 0, [], 0
    for i, text in enumerate(texts.to_pylist()):
        if held and size + len(text or "") > max_bytes:
            yield row, held
            row, held, size = i, [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield row, held


def joined(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and where each begins (with the end appended)."""
    arrays = [np.array(x, np.uint32) for x in lists]
    return np.concatenate([np.zeros(0, np.uint32), *arrays]), np.cumsum([0, *map(len, arrays)])
