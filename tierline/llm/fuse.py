"""Binary fuse filters: static membership filters of about nine bits a key.

A filter never misses a key it was built from and takes about one in 256 other keys for
one of its own.  Built and asked with numpy, whole arrays of keys at a time.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from tierline.llm.words import mix

_HEAD = struct.Struct("<QII")


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots, one in each of three neighbouring segments, and its print."""
    h = mix(keys + np.uint64(seed))
    low = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    slots = np.stack([low, (low + np.uint64(length)) ^ ((h >> np.uint64(18)) & mask), (low + np.uint64(2 * length)) ^ (h & mask)])
    return slots.astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of 64-bit ``keys``; repeated keys count once."""
    keys = np.unique(np.asarray(keys).astype(np.int64).view(np.uint64))
    n = len(keys)
    length = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    slots_wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(slots_wanted / length) - 2)
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, length, segments)
        if (order := _peel(slots, (segments + 2) * length)) is not None:
            table = np.zeros((segments + 2) * length, np.uint8)
            for key, slot in reversed(order):
                # The key's own slot is still 0 here, so it takes what the other two lack.
                table[slot] = prints[key] ^ table[slots[0, key]] ^ table[slots[1, key]] ^ table[slots[2, key]]
            return _HEAD.pack(seed, length, segments) + table.tobytes()
        segments += segments // 20 + (seed % 4 == 0)
    raise RuntimeError("no seed gives a filter for these keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots) so that each key has a slot that no later round uses; None if
    some keys have none."""
    keys = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.bincount(slots.ravel(), np.tile(keys, 3), minlength=size).astype(np.int64)  # sum of the keys in a slot
    left, order, free = len(keys), [], np.flatnonzero(count == 1)
    while len(free):
        key, first = np.unique(held[free], return_index=True)
        order.append((key, free[first]))
        left -= len(key)
        touched = slots[:, key]
        np.subtract.at(count, touched, 1)
        np.subtract.at(held, touched, np.tile(key, (3, 1)))
        free = np.unique(touched)
        free = free[count[free] == 1]
    return None if left else order


def contains(table: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter ``table``."""
    seed, length, segments = _HEAD.unpack_from(table)
    slots, prints = _places(np.asarray(keys).astype(np.int64).view(np.uint64), seed, length, segments)
    table = np.frombuffer(table, np.uint8, offset=_HEAD.size)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
