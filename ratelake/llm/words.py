"""Words and word windows of whole Arrow batches, hashed with numpy.

A word is a run of characters other than space and the ASCII controls 9-13. Those are single bytes in UTF-8,
so words are found on the bytes of the batch's text buffer, for all its documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once. A document is never split, so a longer one is handled alone.
SLICE_BYTES = 2_000_000

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_RANDOM = np.random.default_rng(20_011)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``limit`` text bytes, and at most ``rows`` rows."""
    if not batch.num_rows:
        return
    at, _ = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, first + rows) if rows else last
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts (one more than texts) and the bytes they point into."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def multipliers(n: int) -> np.ndarray:
    """A random odd number for each place in a word or paragraph. They follow no rule, or texts that do would hash alike."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


@dataclass
class Words:
    """Words of a slice of documents: their byte ranges and the first word of each document.

    ``inside`` tells for each byte whether it belongs to words.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    inside: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        low, high = self.start[0], self.end[-1]
        data = self.data[low:high]
        length = self.end - self.start
        place = np.arange(high - low) - np.repeat(self.start - low, np.diff(np.append(self.start, high)))
        value = (_BYTE_LOWER if lower else _BYTE)[data] * multipliers(int(place.max()) + 1)[place]
        value[~self.inside[data]] = 0
        return mix(np.add.reduceat(value, self.start - low) + length.astype(np.uint64))

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on; fewer where the document ends before."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(hashes))
        total = np.minimum(left, width).astype(np.uint64)
        for k in range(min(width, len(hashes))):
            part = hashes[k:] * _PLACE[k]
            part[left[: len(part)] <= k] = 0
            total[: len(part)] += part
        return mix(total)


def find_words(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> Words:
    """Words of each text; a null text has none. ``in_word`` tells for each byte whether it belongs to words."""
    at, data = text_bytes(texts)
    low, high = int(at[0]), int(at[-1])
    inside = in_word[data[low:high]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[(at > low) & (at < high)] - low
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(begins) + low
    return Words(data, start, np.flatnonzero(ends) + low + 1, np.searchsorted(start, at), in_word)
