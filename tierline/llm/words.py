"""Word and shingle hashes of Arrow text columns, computed on their bytes with numpy.

A word is a run of bytes other than ASCII white space, compared without ASCII case.  The
hash of a word is taken from prefix sums over the whole block, so the cost per byte does
not depend on the words' lengths and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse modulo 2^64, up to ``n``."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, rows: int = 1 << 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column, of at most ``rows`` rows each: the first row, the rows' byte
    offsets (one more than rows) and the bytes.  Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        stop = min(stop, row + rows)
        yield row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]]
        row = stop


def words(offsets: np.ndarray, data: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word of a block: its hash, row, first byte and the byte after its last.
    ``between`` tells of each byte value whether it parts words."""
    if not len(data):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    space = between[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(offsets, starts, "right") - 1, starts, ends


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of ``size`` words.  A row with fewer words has one run: all
    of them."""
    n = len(hashes)
    if not n:
        return hashes, rows
    total, whole = hashes * np.uint64(3), np.ones(n, bool)
    for k in range(1, size):
        same = np.zeros(n, bool)
        same[: n - k] = rows[k:] == rows[: n - k]
        step = np.zeros(n, np.uint64)
        step[: n - k] = (hashes[k:] + np.uint64(k)) * np.uint64(pow(_BASE, k + 1, 2**64))
        total += np.where(same, step, np.uint64(0))
        whole = same
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    keep = whole | first
    return mix(total[keep]), rows[keep]
