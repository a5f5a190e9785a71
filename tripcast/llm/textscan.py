"""Vectorised scans of Arrow text columns: words, hashes and shingle sets of whole texts.

Texts are read as UTF-8 bytes in slices of about a megabyte, so memory stays bounded whatever the
size of an Arrow batch; a single longer text makes a slice of its own. A null text reads as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
# Shingle hashes keep 52 bits: with 12 bits for the row of a slice they share one sortable integer.
HASH_BITS = 52

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < size:
        factors = np.full(size + size // 4, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Slice(NamedTuple):
    """Rows first..first+rows-1 of a column: their bytes, and each row's offsets into them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Slice]:
    """Cut a text or binary column into slices of at most ``limit`` bytes (one row at least)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield Slice(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers data[:i]."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], the same wherever equal bytes stand."""
    inverse = powers(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts]
               ^ (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words(part: Slice, lower: bool = True) -> Words:
    """Words (runs free of ASCII white space) of a slice, with A-Z read as a-z if ``lower``."""
    data, offsets = part.data, part.offsets
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    sums = prefix_hash(_LOWER[data] if lower else data)
    return Words(starts, ends, row, span_hash(sums, starts, ends))


class ShingleSets(NamedTuple):
    """The distinct shingles of each row: (row << 52 | hash), ascending, and each row's bounds."""

    keys: np.ndarray
    bounds: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & np.uint64((1 << HASH_BITS) - 1)

    @property
    def row(self) -> np.ndarray:
        return (self.keys >> np.uint64(HASH_BITS)).astype(np.int64)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingle_sets(part: Slice, width: int) -> ShingleSets:
    """Distinct ``width``-word shingles per row; fewer words make one shingle, none an empty set."""
    found = words(part)
    count = len(found.row)
    per_row = np.bincount(found.row, minlength=part.rows)
    ends = np.cumsum(per_row)
    # A window starts at each word that has width-1 followers, or at the first word of a short text.
    left = ends[found.row] - np.arange(count)
    short = (per_row < width)[found.row] & (left == per_row[found.row])
    starts = np.flatnonzero((left >= width) | short)
    total = np.zeros(len(starts), np.uint64)
    for step in range(width):
        at = starts + step
        real = step < left[starts]
        value = np.where(real, found.hashes[np.minimum(at, max(count - 1, 0))], np.uint64(0))
        total = mix(total * _BASE + value + np.uint64(step + 1))
    keys = (found.row[starts].astype(np.uint64) << np.uint64(HASH_BITS)
            | total >> np.uint64(64 - HASH_BITS))
    keys = np.unique(keys)
    edges = np.arange(part.rows, dtype=np.uint64) << np.uint64(HASH_BITS)
    return ShingleSets(keys, np.append(np.searchsorted(keys, edges), len(keys)))
