"""Words and word sequences of many texts at once, as 64-bit hashes in numpy.

A word is a longest run of bytes other than space and the control characters
9 to 13; UTF-8 text splits at the same places by bytes as by characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """One hash per half-open range of ``codes``: equal ranges, equal hashes."""
    up, down = powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts: byte ranges, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def sequences(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of word ranges [start, end)."""
        return _range_hashes(self.hashes, starts, ends, _WORD_POWERS)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words that lies in one text."""
        counts = np.diff(self.first)
        many = np.maximum(counts - n + 1, 0)
        starts = np.arange(many.sum()) + np.repeat(self.first[:-1] - np.cumsum(many) + many, many)
        return starts, self.sequences(starts, starts + n)


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split and hash every text of a string array; a null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        data = np.zeros(0, np.uint8)
    else:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - (offsets[0] if len(offsets) else 0)
    solid = ~SPACES[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _range_hashes((_LOWER_CODES if fold_case else _BYTE_CODES)[data], starts, ends, _BYTE_POWERS)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``chunk_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.binary_length(batch.column(text)).fill_null(0)).astype(np.int64)
        group = np.cumsum(sizes) // chunk_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(low, high - low)
