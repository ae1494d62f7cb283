"""Keyed hashes that make splits, shuffles and coin flips reproducible.

``keyed_hash(prefix, id)`` is the first 8 hex digits of ``md5(prefix || id)``
read as an unsigned 32-bit integer. It depends only on the key, never on row
order or partitioning, so every split and random draw is the same on any
cluster layout and can be restated in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def keyed_hash(prefix: str | Column, id_col: str | Column) -> Column:
    """Unsigned 32-bit hash of ``prefix`` followed by the decimal id."""
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(pre, ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fraction_threshold(fraction: float) -> int:
    """Hash threshold below which a share ``fraction`` of keys fall."""
    return int(fraction * HASH_RANGE)
