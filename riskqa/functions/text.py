"""Text formatting for evidence lines and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dash(col: Column) -> Column:
    """Null or empty text shows as ``-``."""
    s = col.cast("string")
    return F.when(s.isNull() | (s == ""), F.lit("-")).otherwise(s)


def key_values(pairs: list[tuple[str, Column]]) -> Column:
    """``k1=v1 k2=v2 ...`` with nulls and empty text as ``-``."""
    return F.concat_ws(" ", *[F.concat(F.lit(f"{k}="), dash(v)) for k, v in pairs])
