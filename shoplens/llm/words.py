"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8 and never part
of a longer character, so texts are handled as the bytes of an Arrow column:
words are found by one comparison over all bytes and hashed with running sums.
Hashes have 64 bits; equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Hashing takes about 40 bytes for each byte of a block, in every Python worker.
BLOCK_BYTES = 1 << 19


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes`` (a longer text stands alone).

    Yields the first row's index, the run's bytes, and the rows' offsets in them;
    a NULL text counts as an empty one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (with the total appended)."""
    in_word = np.ones(len(data) + 1, bool)
    in_word[-1] = False
    is_space = np.zeros(256, bool)
    is_space[list(SPACES)] = True
    in_word[:-1] = ~is_space[data]
    begins = in_word[:-1].copy()
    begins[1:] &= ~in_word[:-2]
    ends = in_word[:-1] & ~in_word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = in_word[inner]
    ends[inner - 1] = in_word[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` makes A-Z equal to a-z."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    base = 0xD1342543DE82EF95
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * powers_of(base, len(data)), out=sums[1:])
    # the bytes of a word at s weigh base**s times what they weigh at 0: divide by it, modulo 2**64
    return mix((sums[ends] - sums[starts]) * powers_of(pow(base, -1, 2**64), len(data))[starts])


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; entry i covers words i to i+n-1."""
    total = max(0, len(words) - n + 1)
    out = np.full(total, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + total])
    return out


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles as sorted hashes, A-Z in lower case.

    A text of fewer words has its whole word sequence as only shingle, and a
    text without words (or NULL) has none.
    """
    for _, data, offsets in blocks(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        windows = window_hashes(words, n)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n:
                found = np.sort(windows[a : b - n + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
