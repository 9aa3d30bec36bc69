"""Dataset preparation: standardize, clean, split by exact sizes, and derive robustness copies.

Row position matters here (splits, planted faults, heads), and Spark tables
have no row order, so every operator takes a unique key to order by. Global
positions come from ``ordering.positions``: ranges of the key are ordered in
parallel and offset by the sizes of earlier ranges, never in one task.
"""

from __future__ import annotations

from itertools import accumulate
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.hashing import keyed_uniform
from riskqa.functions.labels import canonical_label, flip_label, is_class
from riskqa.functions.times import parse_record_time
from riskqa.functions.values import clamp, clean_double
from riskqa.operators.ordering import exact_quantiles, positions, running_sums

# Split names and fractions, cut in this order; the rest goes to ``train``.
SPLITS = (("evaluation", 0.10), ("validation", 0.15), ("test", 0.10), ("holdout", 0.10))

# Ranges of the shuffle key whose rows are counted to find where a split ends.
SPLIT_RANGES = 4096

# Planted faults: (position modulus, column, action).
DEGRADE_HEART_RATE_EVERY = 20
DEGRADE_OXYGEN_EVERY = 25
DEGRADE_LABEL_EVERY = 30
OXYGEN_OUTLIER = 135.0


def standardize_dataset(df: DataFrame, renames: dict | None = None, features=specs.FEATURES) -> DataFrame:
    """Rename raw columns, map the label to its canonical value, parse the record time (bad text to null),
    and turn NaN features into null."""
    out = df.withColumnsRenamed(renames or specs.RENAMES)
    cols = {specs.LABEL: canonical_label(F.col(specs.LABEL)), "timestamp": parse_record_time(F.col("timestamp"))}
    cols.update({f: clean_double(F.col(f)) for f in features if f in out.columns})
    return out.withColumns(cols)


def filter_valid_rows(df: DataFrame, ranges: dict, features=specs.FEATURES, label: str = specs.LABEL) -> DataFrame:
    """Keep rows with a class label, every feature present, and every ruled column present and in range.

    NaN is in no range, as Spark holds it greater than any number.
    """
    cond = is_class(F.col(label))
    for f in features:
        if f not in ranges:  # a null is in no range either
            cond = cond & F.col(f).isNotNull()
    for c, (lo, hi) in ranges.items():
        if c in df.columns:
            v = F.col(c).cast("double")
            cond = cond & (v >= F.lit(lo)) & (v <= F.lit(hi))
    return df.filter(cond)


def _hash_order(seed: int, key: str):
    return keyed_uniform(seed, F.col(key).cast("string"))


def split_dataset(df: DataFrame, key: str = "record_id", seed: int = 42, splits=SPLITS, rest: str = "train",
                  name: str = "dataset") -> DataFrame:
    """Exact split sizes ``floor(n * fraction)`` in a repeatable keyed-shuffle order; the rest to ``rest``.

    Rows are counted per range of the shuffle key. Only the ranges in which a split ends are put in order; all other rows
    belong to one split as a whole and stay where they are.
    """
    ranged = df.withColumn("_h", _hash_order(seed, key)).withColumn("_range", F.floor(F.col("_h") * SPLIT_RANGES))
    sizes = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}  # at most SPLIT_RANGES rows
    before = [0, *accumulate(sizes.get(r, 0) for r in range(SPLIT_RANGES))]
    ends = list(accumulate(floor(before[-1] * fraction) for _, fraction in splits))
    at = [next((r for r in range(SPLIT_RANGES) if end < before[r + 1]), SPLIT_RANGES) for end in ends]

    def named(rows: DataFrame, place, limits: list[int]) -> DataFrame:
        choice = F.lit(rest)
        for (split, _), limit in reversed(list(zip(splits, limits))):
            choice = F.when(place < limit, F.lit(split)).otherwise(choice)
        return rows.select(*df.columns, choice.alias(name))

    ends_here = F.col("_range").isin(*at)
    start = F.coalesce(*(F.when(F.col("_range") == r, F.lit(before[r])) for r in at), F.lit(0))
    order = F.row_number().over(Window.partitionBy("_range").orderBy("_h", key))
    return named(ranged.filter(~ends_here), F.col("_range"), at).unionByName(
        named(ranged.filter(ends_here).withColumn("_pos", start + order - 1), F.col("_pos"), ends))


def degrade_dataset(df: DataFrame, order_by: str = "record_id", label: str = specs.LABEL) -> DataFrame:
    """Robustness copy by 0-based position: heart rate null every 20th row, oxygen 135 every 25th,
    label flipped every 30th; row 0 gets all three."""
    p = positions(df, order_by, name="_p")
    return p.withColumns(
        {
            "heart_rate": F.when(F.col("_p") % DEGRADE_HEART_RATE_EVERY == 0, F.lit(None).cast("double")).otherwise(F.col("heart_rate")),
            "oxygen_saturation": F.when(F.col("_p") % DEGRADE_OXYGEN_EVERY == 0, F.lit(OXYGEN_OUTLIER)).otherwise(F.col("oxygen_saturation")),
            label: F.when(F.col("_p") % DEGRADE_LABEL_EVERY == 0, flip_label(F.col(label))).otherwise(F.col(label)),
        }
    ).drop("_p")


def stack_datasets(named: dict[str, DataFrame], name_col: str = "dataset") -> DataFrame:
    """Union-all of named tables with a column naming each row's table; columns a table lacks are null.
    The base of two-sided comparisons (baseline and current, splits side by side)."""
    out = None
    for name, df in named.items():
        tagged = df.withColumn(name_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("stack_datasets needs at least one table")
    return out


def project_requests(df: DataFrame, n: int, order_by: str = "record_id", features=specs.FEATURES) -> DataFrame:
    """The key and feature columns of the first ``n`` rows by ``order_by`` (a bounded top-k)."""
    return df.orderBy(order_by).limit(n).select(order_by, *features)


def derive_invalid_requests(df: DataFrame, n: int = 2000, order_by: str = "record_id", features=specs.FEATURES) -> DataFrame:
    """Feature rows of the first ``n`` records: even positions lose heart rate, odd ones get oxygen 135."""
    head = project_requests(df, n, order_by, features)
    p = positions(head, order_by, name="_p", buckets=1)
    return p.withColumns(
        {
            "heart_rate": F.when(F.col("_p") % 2 == 0, F.lit(None).cast("double")).otherwise(F.col("heart_rate")),
            "oxygen_saturation": F.when(F.col("_p") % 2 == 1, F.lit(OXYGEN_OUTLIER)).otherwise(F.col("oxygen_saturation")),
        }
    ).drop("_p")


# Uniform noise ranges per feature (low, high); unlisted features use DEFAULT_NOISE.
NOISE = {"heart_rate": (-5.0, 15.0), "oxygen_saturation": (-3.0, 1.0)}
DEFAULT_NOISE = (-1.0, 1.0)


def perturb_features(df: DataFrame, bounds: dict, seed: int = 7, key: str = "record_id", features=specs.FEATURES,
                     noise: dict | None = None) -> DataFrame:
    """Add repeatable uniform noise per (seed, key, feature), clamp to the bounds and round to 2 decimals."""
    noise = {**NOISE, **(noise or {})}
    cols = {}
    for f in features:
        lo, hi = noise.get(f, DEFAULT_NOISE)
        u = keyed_uniform(seed, F.col(key).cast("string"), f)
        v = clean_double(F.col(f))
        x = v + F.lit(lo) + F.lit(hi - lo) * u
        if f in bounds:
            x = clamp(x, bounds[f][0], bounds[f][1])
        cols[f] = F.when(v.isNotNull(), F.round(x, 2))
    return df.withColumns(cols)


def ordered_split(df: DataFrame, fraction: float = 0.7, minimum: int = 4, order_by: str = "record_id") -> DataFrame:
    """The first ``max(minimum, floor(fraction * n))`` rows by ``order_by`` train, the rest test."""
    p = positions(df, order_by, name="_p")
    n = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    cut = F.greatest(F.lit(minimum), F.floor(F.col("_n") * F.lit(fraction)))
    j = p.withColumn("_one", F.lit(1)).join(n, "_one")
    return j.withColumn("split", F.when(F.col("_p") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("_one", "_n", "_p")


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Exactly ``n`` rows without replacement in keyed-hash order; all rows when ``n <= 0`` or the table is smaller."""
    if n <= 0:
        return df
    hashed = df.withColumn("_h", _hash_order(seed, key))
    ranked = running_sums(hashed, [], F.col("_h"), {"_pos": F.lit(1)}, tie_breakers=[F.col(key)])
    return ranked.filter(F.col("_pos") <= n).drop("_h", "_pos")


def quantile_slice(df: DataFrame, n: int = 25, seed: int = 42, key: str = "record_id",
                   high: tuple = ("heart_rate", 0.55), low: tuple = ("oxygen_saturation", 0.45)) -> DataFrame:
    """``n`` rows with ``high[0]`` at or above its ``high[1]`` quantile and ``low[0]`` at or below its
    ``low[1]`` quantile, chosen by keyed hash; with fewer matches, the first ``n`` rows by key."""
    if n <= 0:
        return df.limit(0)
    hc, hq = high
    lc, lq = low
    long = df.select(F.explode(F.array(
        F.struct(F.lit(hc).alias("c"), clean_double(F.col(hc)).alias("v")),
        F.struct(F.lit(lc).alias("c"), clean_double(F.col(lc)).alias("v")),
    )).alias("x")).select("x.*")
    # Both cut-offs from one ranking of the two columns' values.
    q = exact_quantiles(long, ["c"], "v", [hq, lq])
    cut = q.agg(F.max(F.when(F.col("c") == hc, F.col("q0"))).alias("_qh"),
                F.max(F.when(F.col("c") == lc, F.col("q1"))).alias("_ql")).withColumn("_one", F.lit(1))
    flagged = df.withColumn("_one", F.lit(1)).join(cut, "_one").withColumn(
        "_match", F.coalesce((clean_double(F.col(hc)) >= F.col("_qh")) & (clean_double(F.col(lc)) <= F.col("_ql")), F.lit(False))
    )
    m = flagged.agg(F.sum(F.col("_match").cast("long")).alias("_m")).withColumn("_one", F.lit(1))
    matched = sample_rows(flagged.filter("_match"), n, seed, key)
    fallback = df.orderBy(key).limit(n).withColumn("_one", F.lit(1))
    picked = matched.select(*df.columns, "_one").join(m.filter(F.col("_m") >= n), "_one")
    backup = fallback.join(m.filter(F.col("_m") < n), "_one")
    return picked.select(*df.columns).unionByName(backup.select(*df.columns))


# Regression-case sizes: accepted holdout rows, accepted shifted rows, rejected rows.
REGRESSION_SIZES = (("holdout_valid", 25), ("holdout_shifted", 25), ("invalid_input", 20))


def regression_cases(holdout: DataFrame, order_by: str = "record_id", sizes=REGRESSION_SIZES, seed: int = 42,
                     label: str = specs.LABEL, features=specs.FEATURES) -> DataFrame:
    """Release regression cases from holdout rows, by 0-based position in ``order_by`` order.

    The first rows are accepted cases as they are; from the rows after them, a
    high-heart-rate, low-oxygen slice (``quantile_slice``) gives shifted cases
    that must still be accepted; from the rows after both, ``derive_invalid_requests``
    plants a missing heart rate or an impossible oxygen value, so those cases
    must be rejected. Invalid cases keep only the key, features and label.
    Each part is a fixed-size head or sample, so the result has at most
    ``sum(sizes)`` rows whatever the holdout's size.
    """
    (valid_name, n_valid), (shifted_name, n_shifted), (invalid_name, n_invalid) = sizes
    cols = holdout.columns
    p = positions(holdout, order_by, name="_pos")
    valid = p.filter(F.col("_pos") < n_valid).select(*cols).withColumns(
        {"case_type": F.lit(valid_name), "expected_contract": F.lit("pass"), "_part": F.lit(0)})
    shifted = quantile_slice(p.filter(F.col("_pos") >= n_valid).select(*cols), n_shifted, seed, order_by).withColumns(
        {"case_type": F.lit(shifted_name), "expected_contract": F.lit("pass"), "_part": F.lit(1)})
    tail = p.filter(F.col("_pos") >= n_valid + n_shifted).select(*cols)
    broken = derive_invalid_requests(tail, n_invalid, order_by, features)
    labels = tail.select(order_by, label)
    invalid = broken.join(F.broadcast(labels.join(broken.select(order_by), order_by, "left_semi")), order_by, "left")
    invalid = invalid.withColumns({"case_type": F.lit(invalid_name), "expected_contract": F.lit("fail"), "_part": F.lit(2)})
    cases = valid.unionByName(shifted).unionByName(invalid, allowMissingColumns=True)
    # At most sum(sizes) rows, so one ordered task is bounded.
    w = Window.orderBy("_part", order_by)
    return cases.withColumn("case_id", (F.row_number().over(w) - 1).cast("long")).select(
        "case_id", *cols, "case_type", "expected_contract")
