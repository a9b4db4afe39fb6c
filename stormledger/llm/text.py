"""Whole-batch text handling on NumPy arrays: words, word hashes and word n-grams.

A batch of texts is one byte buffer with the offset of each text, as Arrow
stores it, so words of many texts are found and hashed in a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_RADIX = np.uint64(0x9E3779B97F4A7C13)  # odd, so that powers can be inverted
_GRAM = np.uint64(0xC2B2AE3D27D4EB4F)


def utf8_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of the texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 500,
                size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with few rows and, unless one text is longer, few bytes, which bounds a task's memory."""
    for batch in batches:
        ends, at = np.cumsum(np.diff(utf8_buffer(batch.column(column))[1])), 0
        while at < batch.num_rows:
            begun = ends[at - 1] if at else 0
            to = max(at + 1, min(at + rows, int(np.searchsorted(ends, begun + size, "right"))))
            yield batch.slice(at, to - at)
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_ascii(buf: np.ndarray) -> np.ndarray:
    """A-Z become a-z; all other bytes stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[buf]


def byte_set(members: bytes) -> np.ndarray:
    """A table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_RADIX), -1, 1 << 64))
    up, down = np.full(n, _RADIX), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class PrefixHashes:
    """64-bit hashes of any byte ranges of a buffer, from one cumulative sum."""

    _letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def __init__(self, buf: np.ndarray):
        self._up, self._down = _powers(max(1 << 21, 1 << int(len(buf)).bit_length()))
        self._sum = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum(self._letters[buf] * self._up[:len(buf)], out=self._sum[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sum[ends] - self._sum[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch in text order: byte range, text number, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # len(texts) + 1 offsets into the arrays above


def find_words(buf: np.ndarray, at: np.ndarray, separators: bytes = SPACES) -> Words:
    """Maximal runs of bytes outside ``separators``, never across two texts."""
    inside = ~byte_set(separators)[buf]
    cuts = at[(at > 0) & (at < len(buf))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, at)
    return Words(start, end, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def word_ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``n`` words; a text with fewer words gives its whole sequence."""
    counts = np.diff(words.first)
    total = len(hashes)
    grams = np.zeros(max(0, total - n + 1), np.uint64)
    for i in range(n):
        grams = grams * _GRAM + hashes[i:i + len(grams)]
    whole = words.text[:len(grams)] == words.text[n - 1:] if len(grams) else np.zeros(0, bool)
    found, of = [mix(grams[whole])], [words.text[:len(grams)][whole]]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        h = np.zeros(len(short), np.uint64)
        for i in range(size):
            h = h * _GRAM + hashes[words.first[short] + i]
        found.append(mix(h + np.uint64(size)))
        of.append(short)
    return np.concatenate(found), np.concatenate(of)


def ngram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every text, with A-Z read as a-z."""
    buf, at = utf8_buffer(column)
    buf = lower_ascii(buf)
    words = find_words(buf, at)
    grams, of = word_ngrams(words, PrefixHashes(buf).of(words.start, words.end), n)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(len(at)))
    grams = grams[order]
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
