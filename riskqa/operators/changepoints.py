"""When signals changed their level: the cheapest way to cut each into stretches of constant mean."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
# A cut has to save this many times the signal's variance, per natural logarithm of its number of values.
CUT_COST = 3.0
STRETCHES = "signal string, started_at timestamp, value_count bigint, mean double, change double"


def hourly_sums(rows: DataFrame, time: Column, signals: dict[str, Column]) -> DataFrame:
    """Per clock hour and signal: ``n``, ``mean``, ``spread`` (squared differences from the mean), ``low`` and ``high``.

    Null, NaN and infinite values and rows without a time are left out. All signals come from one pass over the rows.
    """
    finite = {s: F.when(F.abs(v.cast("double")) < math.inf, v.cast("double")) for s, v in signals.items()}
    hours = rows.select(F.floor(F.unix_seconds(time) / HOUR).alias("hour"), *[v.alias(s) for s, v in finite.items()]).filter("hour is not null")
    parts = lambda s: F.struct(
        F.lit(s).alias("signal"), F.count(s).alias("n"), F.avg(s).alias("mean"), (F.var_pop(s) * F.count(s)).alias("spread"),
        F.min(s).alias("low"), F.max(s).alias("high"),
    )
    summed = hours.groupBy("hour").agg(*[parts(s).alias(s) for s in signals])
    return summed.select("hour", F.inline(F.array(*signals))).filter("n > 0")


def cheapest_cuts(n: np.ndarray, mean: np.ndarray, spread: np.ndarray, cut_cost: float) -> list[int]:
    """Where the stretches of the cheapest cutting begin.

    The best cutting up to an hour ends with one last stretch after a best cutting. A start that costs more than the whole
    cutting so far can never be best again and is dropped, which leaves few starts to compare.
    """
    count, total, squares = (np.append(0.0, np.cumsum(v)) for v in (n, n * mean, spread + n * mean * mean))
    best, came_from = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int)
    best[0] = -cut_cost
    starts = np.array([0])
    for end in range(1, len(n) + 1):
        apart = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (count[end] - count[starts])
        cost = best[starts] + np.maximum(apart, 0)
        at = int(np.argmin(cost))
        best[end], came_from[end] = cost[at] + cut_cost, starts[at]
        starts = np.append(starts[cost <= best[end]], end)
    cuts = [len(n)]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[:0:-1]


def signal_stretches(hours: pd.DataFrame) -> pd.DataFrame:
    """The stretches of one signal from its hourly sums."""
    hours = hours.sort_values("hour")
    n, own = hours["n"].to_numpy(float), hours["mean"].to_numpy()
    middle = np.average(own, weights=n)
    mean = own - middle  # small numbers keep their digits when squared
    variance = (hours["spread"].sum() + (n * mean * mean).sum()) / n.sum()
    constant = hours["low"].min() == hours["high"].max()
    begins = [0] if constant else cheapest_cuts(n, mean, hours["spread"].to_numpy(), CUT_COST * variance * math.log(n.sum()))
    counts = np.add.reduceat(n, begins)
    level = np.add.reduceat(n * mean, begins) / counts
    return pd.DataFrame({
        "signal": hours["signal"].iloc[0], "started_at": pd.to_datetime(hours["hour"].to_numpy()[begins] * HOUR, unit="s", utc=True),
        "value_count": counts.astype("int64"), "mean": level + middle, "change": np.append(np.nan, np.diff(level)),
    })


def find_level_changes(hours: DataFrame) -> DataFrame:
    """One row per stretch of each signal, from the rows of ``hourly_sums``: a task gets one row per hour that has values."""
    found = hours.groupBy("signal").applyInPandas(signal_stretches, STRETCHES)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
