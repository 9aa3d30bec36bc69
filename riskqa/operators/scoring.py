"""Rule-based risk scores: transparent, column-arithmetic stand-ins for a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.values import clamp


def hinge_score(df: DataFrame, terms=specs.HINGE_TERMS, base: float = specs.HINGE_BASE) -> DataFrame:
    """Base plus weighted one-sided excesses; null, NaN or zero inputs take the feature default."""
    total = F.lit(base)
    for name, default, sign, pivot, scale, weight in terms:
        x = F.col(name).cast("double")
        x = F.when(x.isNull() | F.isnan(x) | (x == 0), F.lit(default)).otherwise(x)
        excess = F.lit(sign) * (x - F.lit(pivot))
        total = total + F.greatest(excess, F.lit(0.0)) / F.lit(scale) * F.lit(weight)
    return df.withColumn("score", F.round(clamp(total, specs.SCORE_FLOOR, specs.SCORE_CEILING), 4))


def component_score(df: DataFrame, terms=specs.COMPONENT_TERMS, base: float = specs.COMPONENT_BASE) -> DataFrame:
    """Base plus weighted two-sided clipped terms (each kept unrounded); null or NaN take the default."""
    total = F.lit(base)
    named = {}
    for name, default, sign, pivot, scale, weight in terms:
        x = F.col(name).cast("double")
        x = F.when(x.isNull() | F.isnan(x), F.lit(default)).otherwise(x)
        excess = F.lit(sign) * (x - F.lit(pivot))
        term = clamp(excess, 0.0, scale) / F.lit(scale) * F.lit(weight)
        named[f"{name}_term"] = term
        total = total + term
    out = df.withColumn("score", F.round(clamp(total, specs.SCORE_FLOOR, specs.SCORE_CEILING), 4))
    return out.withColumns(named)
