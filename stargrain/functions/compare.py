"""Change detection between an old and a new value of the same attribute."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Column, new: Column, null_safe: bool = False) -> Column:
    """True when the value changed.

    By default this is SQL ``<>``: a NULL on either side counts as unchanged. With
    ``null_safe`` a change to or from NULL is a change and two NULLs are equal. Case and
    spacing always count, since nothing is normalised.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_differs(pairs: list[tuple[Column, Column]], null_safe: bool = False) -> Column:
    """True when any (old, new) pair differs; False for an empty list."""
    if not pairs:
        return F.lit(False)
    return reduce(lambda acc, c: acc | c, [differs(o, n, null_safe) for o, n in pairs])
