"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Splitting and hashing work on blocks of about a megabyte, so their memory
doesn't depend on how many rows Arrow hands over.  A text is never divided
between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Lower case for A-Z; every other byte is left alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates: all but space and \x09-\x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of letters: a-z, A-Z and every non-ASCII byte.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next block."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES * 2), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= BLOCK_BYTES * 4:
            _powers[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range (the splitmix64 finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts.

    Yields the first row, the texts' bytes end to end, and where each text
    starts in them (one more entry than texts).  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of a block: start and end byte, hash, and how many words precede each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    before: np.ndarray


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Words are the longest runs of bytes marked in ``inside`` within one text.

    ``cuts`` marks bytes at which a new word begins in any case.
    """
    edge = np.zeros(len(data) + 1, bool)
    if cuts is not None:
        edge[:-1] = cuts
    edge[offsets] = True
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside
    start = np.flatnonzero(marked[1:] & (edge | ~marked[:-1]))
    end = np.flatnonzero(marked[:-1] & (edge | ~marked[1:]))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_MULTIPLIER, len(data)), out=total[1:])
    value = (total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start]
    return Words(start, end, mix(value), np.searchsorted(start, offsets))
