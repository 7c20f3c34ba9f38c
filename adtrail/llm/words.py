"""Words and word n-grams of Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend on the bytes alone, so every task on
every machine gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Texts are worked on in runs of about this many bytes, which bounds the scratch memory.
RUN_BYTES = 2_000_000

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, offsets of the texts in them); NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, part) of about ``limit`` bytes; a longer text is one part."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, column.slice(first, end - first)
        first = end


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The slices of a text column as (first row, end, bytes, offsets)."""
    for first, part in slices(column, limit):
        yield first, first + len(part), *text_bytes(part)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of each word, its end, words per text); a word never runs into the next text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets) - 1, np.int64)
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans must not be empty, overlap or go back."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(values, first))


def ngram_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the ``size`` words from each word on, whether they lie in one text)."""
    n = len(words)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(1)
    for k in range(size):
        factor = factor * _BASE if k else factor
        total[: n - k] += words[k:] * factor
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    return mix(total), left >= size


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other letters stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
