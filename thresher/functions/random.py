"""Portable, partition-independent pseudo-random draws.

A draw is a pure function of a seed string and a row key: the first eight hex
digits of ``md5(seed ':' key)`` read as an unsigned 32-bit integer and divided
by 2^32.  The same rows therefore get the same draws however the data is
partitioned, on any number of executors, and after a lost task is retried.
Put the operator and column name into the seed so different draws stay
independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: str | Column, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) keyed by ``seed`` and the given key columns."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    digest = F.md5(F.concat_ws(":", seed_col, *[k.cast("string") for k in key_cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)

