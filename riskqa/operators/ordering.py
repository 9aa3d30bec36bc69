"""Order-dependent computations without a single-task global window.

A window ordered over a whole table (or over one huge group) runs in one task.
Here the order key is cut into ranges at cut points taken once from an
approximate quantile pass and fixed as literals; each (group, range) is
ordered in its own task; the totals of earlier ranges, a table of at most
groups x ranges rows, are joined back as offsets. The result is exact
whatever the cut points: they only decide how evenly the work spreads.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_ord_key"
_BUCKET = "_ord_bucket"


def default_buckets(df: DataFrame) -> int:
    """One range per shuffle partition: the cluster's configured parallelism."""
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def cut_points(df: DataFrame, col: str, buckets: int, rel_err: float = 0.001) -> list[float]:
    """Up to ``buckets - 1`` increasing cut points of a numeric column (one aggregation pass)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, rel_err)
    return sorted({float(c) for c in cuts if c is not None and not math.isnan(c) and not math.isinf(c)})


def with_range_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``_ord_bucket``, the index of the key's range among fixed cut points."""
    cuts = cut_points(df, key, buckets)
    if not cuts:
        return df.withColumn(_BUCKET, F.lit(0.0))
    splits = [-math.inf] + cuts + [math.inf]
    return Bucketizer(splits=splits, inputCol=key, outputCol=_BUCKET, handleInvalid="keep").transform(df)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join that matches null keys too; with no keys, joins on a constant."""
    if not keys:
        left, right, keys = left.withColumn("_one", F.lit(1)), right.withColumn("_one", F.lit(1)), ["_one"]
        return _null_safe_join(left, right, keys).drop("_one")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def running_sums(
    df: DataFrame,
    partition_by: list[str],
    order_by: Column,
    sums: dict[str, Column],
    tie_breakers: list[Column] | None = None,
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add, for each name in ``sums``, the inclusive running sum of its column in
    ``order_by`` order (then ``tie_breakers``) within ``partition_by``.

    ``order_by`` must be numeric. Rows tied on the whole order share no
    guaranteed order; callers pass a unique order where position matters.
    """
    buckets = buckets or default_buckets(df)
    key = (-order_by if descending else order_by).cast("double")
    base = df.withColumn(_KEY, key)
    for name, col in sums.items():
        base = base.withColumn(f"_v_{name}", col)
    base = with_range_bucket(base, _KEY, buckets)

    totals = base.groupBy(*partition_by, _BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    w_prev = Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by,
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}") for n in sums],
    )

    # The double key only picks the range; large whole numbers keep their exact order inside it
    exact = order_by.desc_nulls_first() if descending else order_by.asc_nulls_first()
    orders = [exact] + list(tie_breakers or [])
    w_run = Window.partitionBy(*partition_by, _BUCKET).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = base.select("*", *[F.sum(f"_v_{n}").over(w_run).alias(f"_r_{n}") for n in sums])
    if partition_by:
        joined = _null_safe_join(running, offsets, list(partition_by) + [_BUCKET])
    else:  # one offset per range: no second shuffle of the rows
        joined = _null_safe_join(running, F.broadcast(offsets), [_BUCKET])
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_r_{n}") + F.col(f"_o_{n}")).alias(n) for n in sums],
    )
    return out


def positions(
    df: DataFrame,
    order_by: str,
    partition_by: list[str] | None = None,
    name: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """0-based position of each row by a unique numeric key, within ``partition_by``."""
    out = running_sums(df, list(partition_by or []), F.col(order_by), {"_cnt": F.lit(1)}, buckets=buckets)
    return out.withColumn(name, (F.col("_cnt") - 1).cast("long")).drop("_cnt")


def exact_quantiles(
    long_df: DataFrame,
    group_by: list[str],
    value: str,
    probs: list[float],
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks (``percentile``'s definition).

    Values are first collapsed to (group, value, count), so the work grows with
    distinct values, then ranked by ``running_sums``. Returns one row per group
    with columns ``q0, q1, ...`` in the order of ``probs``; null for a group
    with no values is not produced (the group is absent).
    """
    v = F.col(value)
    counts = long_df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(counts, list(group_by), v, {"_cum": F.col("_c")}, buckets=buckets)
    tot = counts.groupBy(*group_by).agg(F.sum("_c").alias("_n"))
    j = _null_safe_join(cum, tot, list(group_by))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    ex = j.select("*", F.posexplode(probs_arr).alias("_pi", "_p"))
    h = F.col("_p") * (F.col("_n") - 1)
    lo = F.floor(h)
    hi = F.ceil(h)
    start = F.col("_cum") - F.col("_c")
    covers_lo = (start <= lo) & (lo < F.col("_cum"))
    covers_hi = (start <= hi) & (hi < F.col("_cum"))
    picked = ex.filter(covers_lo | covers_hi).groupBy(*group_by, "_pi").agg(
        F.max(F.when(covers_lo, v)).alias("_vlo"),
        F.max(F.when(covers_hi, v)).alias("_vhi"),
        F.first(h).alias("_h"),
    )
    q = F.col("_vlo") + (F.col("_h") - F.floor(F.col("_h"))) * (F.col("_vhi") - F.col("_vlo"))
    wide = picked.groupBy(*group_by).pivot("_pi", list(range(len(probs)))).agg(F.first(q))
    return wide.select(*group_by, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
