"""Changes in how features go together, whatever happens to each feature on its own."""

from __future__ import annotations

from itertools import combinations
from math import erfc, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.values import clean_double
from riskqa.operators.ordering import running_sums
from riskqa.session import materialize

SIDES = ("baseline", "current")
# Rows of a block; tables with few rows have smaller blocks, so that each side has about ``LEAST_BLOCKS``.
BLOCK_ROWS, LEAST_BLOCKS, SMALLEST_BLOCK = 100, 20, 10
# Blocks that are ranked together.
BLOCKS_AT_ONCE = 100
# Shapes compared per feature: rising, bent, and waved.
SHAPES = np.arange(1, 4)
LIMIT = 0.001


def ordered_ranks(block: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Ranks from 0 to 1 within each block, equal values sharing their mean rank, of rows ordered by block and value."""
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    ties = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (values[1:] != values[:-1])])
    count, sizes = np.diff(ties, append=len(block)), np.diff(starts, append=len(block))
    own = np.searchsorted(starts, ties, side="right") - 1
    return np.repeat((ties - starts[own] + count / 2) / sizes[own], count)


def block_shapes(rows: pd.DataFrame, key: str) -> pd.DataFrame:
    """Per block and feature pair, the means of the products of both features' shapes, from ranks within the block.

    ``rows`` are those of many blocks of one side, so that numpy works on thousands of rows at a time.
    """
    rows = rows.sort_values(["block", key])  # sums do not depend on how the rows arrive
    block, found = rows["block"].to_numpy(), []
    values = {f: rows[f].to_numpy(float) for f in specs.FEATURES}
    order = {f: np.lexsort((v, block)) for f, v in values.items()}
    for a, b in combinations(specs.FEATURES, 2):
        known = ~(np.isnan(values[a]) | np.isnan(values[b]))
        if not known.any():
            continue
        shapes = []
        for f in (a, b):
            at = order[f][known[order[f]]]
            own = np.empty((len(rows), len(SHAPES)))
            own[at] = np.sqrt(2) * np.cos(np.pi * SHAPES * ordered_ranks(block[at], values[f][at])[:, None])
            shapes.append(own[known])
        starts = np.flatnonzero(np.r_[True, np.diff(block[known]) != 0])
        sizes = np.diff(starts, append=known.sum())
        products = (shapes[0][:, :, None] * shapes[1][:, None, :]).reshape(-1, len(SHAPES) ** 2)
        means = np.add.reduceat(products, starts) / sizes[:, None]
        found.append(pd.DataFrame({"feature_a": a, "feature_b": b, "side": rows["side"].iloc[0], "shapes": list(means[sizes > 1])}))
    return pd.concat(found) if found else pd.DataFrame(columns=["feature_a", "feature_b", "side", "shapes"])


def two_sided_p(t: float, freedom: float) -> float:
    """The p-value of Student's t by Wallace's approximation."""
    return erfc((8 * freedom + 1) / (8 * freedom + 3) * sqrt(freedom * log(1 + t * t / freedom)) / sqrt(2))


def p_value(n: list, mean: list, variance: list) -> float:
    """Welch's test for each shape product; each argument holds both sides' figures per product.

    The least of the p-values is multiplied by their number, and by two as means over small blocks are not quite normal.
    """
    least = 1.0
    for (n1, n2), (m1, m2), (v1, v2) in zip(n, mean, variance, strict=True):
        if min(n1, n2) < 2:
            continue
        own, other = v1 / n1, v2 / n2
        if own + other > 0:
            freedom = (own + other) ** 2 / (own**2 / (n1 - 1) + other**2 / (n2 - 1))
            least = min(least, two_sided_p((m1 - m2) / sqrt(own + other), freedom))
        elif m1 != m2:
            least = 0.0
    return min(1.0, 2 * least * len(n))


def dependence_change(rows: DataFrame, smaller_side: int, key: str) -> DataFrame:
    """``feature_a``, ``feature_b`` and ``p_value``: whether both depend on each other alike on both sides.

    Rows are dealt into blocks by a hash of ``key`` and ranked within them, so blocks are independent of each other and no order
    over the whole table is needed. Blocks have the same size on both sides, so that ranks in small blocks err alike.
    """
    size = min(BLOCK_ROWS, max(SMALLEST_BLOCK, smaller_side // LEAST_BLOCKS))
    blocks = rows.groupBy("side").count().withColumn("blocks", F.greatest(F.round(F.col("count") / size), F.lit(1)).cast("long")).drop("count")
    dealt = rows.join(F.broadcast(blocks), "side").withColumn("block", F.pmod(F.xxhash64(key), "blocks")).drop("blocks")
    together = dealt.groupBy("side", F.floor(F.col("block") / BLOCKS_AT_ONCE))
    shapes = together.applyInPandas(lambda own: block_shapes(own, key), "feature_a string, feature_b string, side string, shapes array<double>")
    pair = ["feature_a", "feature_b"]
    moments = shapes.select(*pair, "side", F.posexplode("shapes").alias("shape", "value")).groupBy(*pair, "shape").agg(*[
        how(F.when(F.col("side") == s, F.col("value"))).alias(f"{name}_{s}") for s in SIDES for name, how in (("n", F.count), ("mean", F.avg), ("variance", F.var_samp))
    ])

    def test(own: pd.DataFrame) -> pd.DataFrame:
        figures = [own[[f"{name}_{s}" for s in SIDES]].to_numpy() for name in ("n", "mean", "variance")]
        return own[pair].head(1).assign(p_value=p_value(*figures))

    return moments.groupBy(*pair).applyInPandas(test, "feature_a string, feature_b string, p_value double")


def rank_correlations(pairs: DataFrame) -> DataFrame:
    """Spearman's correlation and the row count per pair and side; ``pairs`` has ``feature_a``, ``feature_b``, ``side``, ``a`` and ``b``."""
    by = ["feature_a", "feature_b", "side"]
    cells = materialize(pairs.groupBy(*by, "a", "b").agg(F.count(F.lit(1)).alias("n")))
    sums = cells.groupBy(*by).agg(F.sum("n").alias("rows"))
    centred = cells
    for v in ("a", "b"):
        counts = cells.groupBy(*by, v).agg(F.sum("n").alias("own"))
        upto = running_sums(counts, by, F.col(v), {"upto": F.col("own")})
        ranks = upto.join(sums, by).select(*by, v, (F.col("upto") - (F.col("own") + F.col("rows")) / 2).alias(f"rank_{v}"))
        centred = centred.join(ranks, [*by, v])
    total = lambda x, y: F.sum(F.col("n") * F.col(f"rank_{x}") * F.col(f"rank_{y}"))
    return centred.groupBy(*by).agg(F.sum("n").alias("rows"), F.try_divide(total("a", "b"), F.sqrt(total("a", "a") * total("b", "b"))).alias("correlation"))


def detect_joint_drift(rows: DataFrame, key: str = "record_id", features=specs.FEATURES) -> DataFrame:
    """One row per two features: rows and rank correlation on each side, ``p_value`` and whether their dependence ``drifted``.

    ``rows`` has ``key``, ``side`` and the features; rows without a side are left out.
    """
    clean = materialize(rows.filter(F.col("side").isin(*SIDES)).select(key, "side", *[clean_double(F.col(f)).alias(f) for f in features]))
    both = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in combinations(features, 2)]
    found = rank_correlations(clean.select("side", F.inline(F.array(*both))).filter("a is not null and b is not null"))
    pair = ["feature_a", "feature_b"]
    wide = found.groupBy(*pair).agg(*[
        F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for c in ("rows", "correlation") for s in SIDES
    ])
    counts = dict(clean.groupBy("side").count().collect())
    tested = dependence_change(clean, min(counts.get(s, 0) for s in SIDES), key)
    grid = rows.sparkSession.createDataFrame(list(combinations(features, 2)), "feature_a string, feature_b string")
    out = grid.join(wide, pair, "left").join(tested, pair, "left").withColumn("p_value", F.coalesce("p_value", F.lit(1.0)))
    return out.select(
        *pair, *[F.coalesce(f"{s}_rows", F.lit(0)).cast("long").alias(f"{s}_rows") for s in SIDES],
        *[f"{s}_correlation" for s in SIDES], "p_value", (F.col("p_value") < LIMIT).alias("drifted"),
    )
