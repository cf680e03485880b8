"""Repeatable pseudo-random draws.

``rand(seed)`` depends on how rows are split into partitions. These draws hash the seed, a
row identifier and a stream number instead, so the same seed gives the same values however
the work is split, and independent streams give independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def uniform(seed: int, row_id: Column, stream: int) -> Column:
    """A double uniform in [0, 1) from 53 bits of xxhash64(seed, stream, row_id)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(stream).cast("bigint"), row_id.cast("bigint"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(_MANTISSA))


def uniform_int(low: int, n: int, seed: int, row_id: Column, stream: int) -> Column:
    """An integer uniform in [low, low + n)."""
    return (F.lit(low) + F.floor(uniform(seed, row_id, stream) * F.lit(n))).cast("bigint")
