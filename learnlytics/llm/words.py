"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
The texts of an Arrow batch are handled together, without a Python loop over
texts or words. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2 ** 64)


def _fold_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    for low, high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        table[low:high + 1] = 0
    return table


FOLD = _fold_table()


@dataclass
class Words:
    """``hashes`` of all words in order; text ``t`` has those from ``first[t]`` to ``first[t + 1]``.

    ``at`` is the byte at which each word begins, counted through all texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    at: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(length, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """The words of each text."""
    data, offsets = text_bytes(texts)
    folded = FOLD[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), at)
    # A power of two as length: few different tables, so they are found in the cache.
    power, inverse = _powers(1 << int(len(data) - 1).bit_length() if len(data) > 1 else 1)
    sums = np.add.reduceat(folded * power[:len(data)], at)
    return Words(mix(sums * inverse[at]), np.searchsorted(at, offsets), at)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single lower-case words, equal to those that ``split_words`` gives."""
    return split_words(pa.array(words, pa.string())).hashes


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 4 << 20, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of at most ``rows`` rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
