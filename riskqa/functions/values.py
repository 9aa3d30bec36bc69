"""Numeric coercion, missing-value tests and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_double(col: Column) -> Column:
    """Double with NaN turned into null, so that comparisons never see NaN."""
    c = col.cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(col: Column, dtype: str) -> Column:
    """Null, or NaN for floating columns."""
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def parse_decimal_text(col: Column) -> Column:
    """Parse text that is a plain decimal number; anything else (``1d``, ``NaN``, ``abc``) is null."""
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    """Percentage, 0 on an empty denominator."""
    return safe_div(num, den) * F.lit(100.0)


def clamp(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def half_up(col: Column, digits: int) -> Column:
    """Round half away from zero (``round`` on doubles)."""
    return F.round(col, digits)


def fixed(col: Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, rounding half up."""
    return F.format_string(f"%.{digits}f", F.round(col.cast("double"), digits))
