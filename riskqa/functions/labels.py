"""Label standardization.

``canonical_label`` is the strict mapping used by profiling and evaluation;
``lenient_label`` is the forgiving mapping used by the readiness gates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskqa import specs

# (?U) makes \s match every Unicode white space, such as no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs and no-break spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def canonical_label(col: Column, spellings: dict | None = None, missing=specs.MISSING_LABEL_TEXTS) -> Column:
    """``high_risk``, ``low_risk``, ``invalid``, or null when the label is missing."""
    spellings = spellings or specs.CANONICAL_SPELLINGS
    s = strip_text(col)
    expr = F.when(col.isNull() | F.lower(s).isin(*missing), F.lit(None).cast("string"))
    for raw, label in spellings.items():
        expr = expr.when(s == F.lit(raw), F.lit(label))
    return expr.otherwise(F.lit("invalid"))


def lenient_label(col: Column) -> Column:
    """Strip and lower-case; map the loose class spellings; null becomes ``nan``; others stay."""
    s = F.lower(strip_text(col))
    return (
        F.when(col.isNull(), F.lit("nan"))
        .when(s.isin(*specs.LENIENT_POSITIVE), F.lit(specs.POSITIVE))
        .when(s.isin(*specs.LENIENT_NEGATIVE), F.lit(specs.NEGATIVE))
        .otherwise(s)
    )


def is_class(col: Column) -> Column:
    """True when the value is one of the two classes (null-safe false)."""
    return F.coalesce(col.isin(*specs.CLASSES), F.lit(False))


def flip_label(col: Column) -> Column:
    """Swap the two classes; other values pass through."""
    return (
        F.when(col == F.lit(specs.POSITIVE), F.lit(specs.NEGATIVE))
        .when(col == F.lit(specs.NEGATIVE), F.lit(specs.POSITIVE))
        .otherwise(col)
    )
