"""Words and hashes of whole Arrow text columns, computed with numpy.

Everything works on the UTF-8 bytes of a column at once, so a task spends no
time per word in Python.  Words are runs of bytes other than space and
``\\t\\n\\v\\f\\r``; no byte inside a longer UTF-8 character has those values.
Hashes depend on content alone and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)  # any odd number has an inverse modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1_000_000

#: Whether a byte is part of words: of those between white space, and of plain ones.
WORD_BYTES = np.array([[b not in b" \t\n\v\f\r" for b in range(256)],
                       [b > 127 or chr(b).isalnum() for b in range(256)]])

_powers: dict[np.uint64, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a text column: byte range in ``data``, row of the column, hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1 modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text stands alone."""
    total = np.cumsum(np.diff(utf8(column)[1]))
    at = 0
    while at < len(column):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield at, to
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the n+1 offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words(column: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """All words of the column in order.

    ``fold_case`` lowers A-Z before hashing.  With ``plain``, ASCII characters
    other than letters and digits separate words too.
    """
    data, offsets = utf8(column)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = WORD_BYTES[int(plain)][data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, span_keys(data, start, inside))


def span_keys(data: np.ndarray, start: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A hash of the bytes from each start to the next one, leaving out those not counted."""
    if not len(start):
        return np.zeros(0, np.uint64)
    value = data.astype(np.uint64) + np.uint64(1)
    if counted is not None:
        value *= counted
    value *= powers(BASE, len(data))
    return mix(np.add.reduceat(value, start) * powers(INVERSE, len(data))[start])


def gram_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes, by its first word."""
    if len(keys) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * powers(BASE, len(keys)), out=total[1:])
    return mix((total[n:] - total[:-n]) * powers(INVERSE, len(keys))[:len(keys) - n + 1])


def row_bounds(row: np.ndarray, n_rows: int) -> np.ndarray:
    """Where the items of each row begin, with the end of the last: n+1 positions."""
    return np.searchsorted(row, np.arange(n_rows + 1))
