"""Repeatable hashing: SHA-256 prefixes and keyed uniform draws that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha_prefix(col: Column, n: int) -> Column:
    return F.substring(F.sha2(col.cast("string"), 256), 1, n)


def keyed_uniform(seed: int, *parts: Column | str) -> Column:
    """A uniform value in [0, 1) from SHA-256 of ``seed:part1:part2...``, repeatable on any engine."""
    key = F.concat_ws(":", F.lit(str(seed)), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    # 13 hex digits = 52 bits, exact in a double.
    return F.conv(F.substring(F.sha2(key, 256), 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def keyed_rank(seed: int, key: Column) -> Column:
    """A repeatable pseudo-random sort key for a row key."""
    return F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
