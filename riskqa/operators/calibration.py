"""Probabilities from scores: the rising function of the score that fits the labels best (isotonic regression)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators.ordering import default_buckets, with_range_bucket
from riskqa.session import materialize

_POOLED = "run_name string, score double, rows long, positives long, block double, calibrated double"


def _pool(part: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours, by score, until the share of positives rises from each block to the next."""
    part = part.sort_values("score")
    starts, rows, positives = [], [], []
    for start, (n, p) in enumerate(zip(part["rows"].tolist(), part["positives"].tolist())):
        while starts and positives[-1] * n >= p * rows[-1]:
            start, n, p = starts.pop(), n + rows.pop(), p + positives.pop()
        starts.append(start)
        rows.append(n)
        positives.append(p)
    sizes = np.diff([*starts, len(part)])
    return part[["run_name", "score", "rows", "positives"]].assign(
        block=np.repeat(part["score"].to_numpy()[starts], sizes),
        calibrated=np.repeat([p / n for n, p in zip(rows, positives)], sizes),
    )


def calibrate_scores(scored: DataFrame, label: str = "label", score: str = "clean_score") -> DataFrame:
    """Per run and distinct score: its rows, its positives and the calibrated probability. Rows need a class and a score.

    Neighbours are merged within ranges of the score first, each in its own task; merging can stop there and go on between
    ranges without changing the result. The blocks left of a run then go through one task. Their shares of positives all
    differ within a range, so that they stay far fewer than the rows: of ``n`` rows in a range at most about ``n ** (2/3)``.
    """
    positive = F.when(F.col(label) == specs.POSITIVE, 1).otherwise(0)
    counts = scored.groupBy("run_name", F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(positive).cast("long").alias("positives"))
    ranged = with_range_bucket(materialize(counts), "score", default_buckets(counts))
    pooled = materialize(ranged.groupBy("run_name", ranged.columns[-1]).applyInPandas(_pool, _POOLED).drop("calibrated"))
    blocks = pooled.groupBy("run_name", F.col("block").alias("score")).agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    final = blocks.groupBy("run_name").applyInPandas(_pool, _POOLED).select(
        F.col("run_name").alias("_run"), F.col("score").alias("_block"), "calibrated")
    same = F.col("run_name").eqNullSafe(F.col("_run")) & (F.col("block") == F.col("_block"))
    return pooled.join(final, same).select("run_name", "score", "rows", "positives", "calibrated")
