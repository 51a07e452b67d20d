"""A filter of fixed size for keys that a later join needs.

Rows that no key names are dropped before they are shuffled.  The filter may let others pass,
but it never drops a row whose key it was given.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and at most (16 MB, whatever the number of keys).
BITS_PER_KEY, MOST_BITS = 16, 1 << 27
_PIECE = 1 << 15  # bits in one of Spark's bitmaps


def places(keys: DataFrame) -> tuple[Callable[[Column], Column], Callable[[pa.Array], np.ndarray]]:
    """The filter in two steps, for functions that take Arrow batches: the place of a key, and
    whether places are taken.  Such a function can drop rows itself, so that its tasks need no
    second Python worker for a filter before it."""
    name = F.col(f"`{keys.columns[0]}`")
    bits = _PIECE
    while bits < min(MOST_BITS, keys.count() * BITS_PER_KEY):
        bits *= 2
    place = lambda key: F.pmod(F.xxhash64(key.cast("long")), F.lit(bits))
    at = place(name) + 1  # Spark counts the positions of a bitmap from 1
    pieces = keys.where(name.isNotNull()).groupBy(F.bitmap_bucket_number(at).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for piece, own in pieces.collect():  # at most MOST_BITS together
        table[(piece - 1) * _PIECE // 8 : piece * _PIECE // 8] = np.frombuffer(own, np.uint8)

    def taken(at: pa.Array) -> np.ndarray:
        at = at.to_numpy(zero_copy_only=False)
        return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return place, taken


def sieve(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for columns of whole numbers: false only for nulls and for values that the first
    column of ``keys`` lacks."""
    place, taken = places(keys)

    @F.arrow_udf("boolean")
    def known(at: pa.Array) -> pa.Array:
        return pa.array(taken(at))

    return lambda key: key.isNotNull() & known(place(key))
