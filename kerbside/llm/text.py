"""Word and byte hashes of whole texts, computed per Arrow batch with numpy.

Texts of a batch are handled as one byte array in slices of limited size,
so memory stays bounded whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_GAP = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = FOLDED_CODES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    return made[0], made[1]


class ByteHashes:
    """Hashes of any byte ranges of one array, from running sums."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        power, self.inverse = _powers(1 << max(19, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, so that what is made of each stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text offsets of successive groups of texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word's number for each text and the end."""
    gap = _SPACE[data]
    start, end = ~gap, ~gap
    start[1:] &= gap[:-1]
    end[:-1] &= gap[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    start[heads], end[tails] = ~gap[heads], ~gap[tails]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles, A-Z folded.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    for _, data, offsets in slices(column):
        starts, ends, first = words(data, offsets)
        hashes = ByteHashes(data, FOLDED_CODES).of(starts, ends) + (ends - starts).astype(np.uint64)
        joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            joined = mixed(joined + hashes[k: k + len(joined)])
        joined = joined.view(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(joined[a: b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mixed(np.array([whole]) + h)[0]
                yield np.array([whole], np.uint64).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
