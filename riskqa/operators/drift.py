"""Input and prediction drift between a baseline and a current side.

Features are unpivoted to (side, feature, value) so one aggregation serves all
features; histogram edges come from one min/max pass and are joined back as a
table of at most features x bins rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.values import DECIMAL_TEXT, clean_double


def long_values(df: DataFrame, features=specs.FEATURES, side: str = "period") -> DataFrame:
    """(side, feature, value) for non-null, non-NaN feature values."""
    present = [f for f in features if f in df.columns]
    structs = [F.struct(F.lit(f).alias("feature"), clean_double(F.col(f)).alias("value")) for f in present]
    long = df.select(F.col(side).alias("side"), F.explode(F.array(*structs)).alias("v")).select("side", "v.*")
    return long.filter(F.col("value").isNotNull())


def _feature_grid(spark, features) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")


def feature_mean_shift(long: DataFrame, features=specs.FEATURES) -> DataFrame:
    """Per feature: side means (0 without values), delta and delta over the absolute baseline mean."""
    means = long.groupBy("feature").agg(
        F.coalesce(F.avg(F.when(F.col("side") == "baseline", F.col("value"))), F.lit(0.0)).alias("baseline_mean"),
        F.coalesce(F.avg(F.when(F.col("side") == "current", F.col("value"))), F.lit(0.0)).alias("current_mean"),
    )
    grid = _feature_grid(long.sparkSession, list(features))
    m = grid.join(means, "feature", "left").select(
        "feature", "_order",
        F.coalesce("baseline_mean", F.lit(0.0)).alias("baseline_mean"),
        F.coalesce("current_mean", F.lit(0.0)).alias("current_mean"),
    )
    delta = F.col("current_mean") - F.col("baseline_mean")
    ratio = F.when(F.col("baseline_mean") == 0, delta).otherwise(delta / F.abs(F.col("baseline_mean")))
    return m.select("feature", "baseline_mean", "current_mean", delta.alias("delta"), ratio.alias("ratio"), "_order")


def _edges(lo, hi, bins: int) -> list:
    """Equal-width edge expressions, the last pinned to ``hi``."""
    return [lo + (hi - lo) * F.lit(i / bins) for i in range(bins)] + [hi]


def _bin_of(value, edges: list) -> F.Column:
    """Index of ``[edge_i, edge_i+1)`` (last closed), by explicit comparison with the edges."""
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + F.when(value >= e, F.lit(1)).otherwise(F.lit(0))
    return idx


def feature_histograms(long: DataFrame, features=specs.FEATURES, bins: int = 5) -> DataFrame:
    """Equal-width bins over the combined range of both sides, with per-side counts (0 when empty)."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = long.sparkSession
    rng = long.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    grid = _feature_grid(spark, list(features)).join(rng, "feature", "left")
    lo = F.when(F.col("_min").isNull(), F.lit(0.0)).when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min").isNull(), F.lit(float(bins))).when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    edges = grid.select("feature", "_order", F.array(*_edges(lo, hi, bins)).alias("edges"))
    e = [F.col("edges")[i] for i in range(bins + 1)]
    # The edges have one row per feature, so the values need no shuffle on it
    counted = long.join(F.broadcast(edges), "feature").select("feature", "side", _bin_of(F.col("value"), e).alias("bin"))
    counts = counted.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "baseline").alias("baseline_count"),
        F.count_if(F.col("side") == "current").alias("current_count"),
    )
    cells = edges.select(
        "feature", "_order",
        F.inline(F.array(*[F.struct(F.lit(i).alias("bin"), e[i].alias("lower"), e[i + 1].alias("upper")) for i in range(bins)])),
    )
    label = F.concat(F.format_string("%.2f", F.round("lower", 2)), F.lit("~"), F.format_string("%.2f", F.round("upper", 2)))
    return cells.join(counts, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"), label.alias("label"), "lower", "upper",
        F.coalesce("baseline_count", F.lit(0)).cast("long").alias("baseline_count"),
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
        "_order",
    )


def detect_input_drift(shift: DataFrame, hist: DataFrame, ratio_limit: float = 0.1,
                       distance_limit: float | None = 0.25) -> DataFrame:
    """Total variation distance of bin shares and the shifted flag (ratio or distance over its limit)."""
    tot = hist.groupBy("feature").agg(F.sum("baseline_count").alias("_bt"), F.sum("current_count").alias("_ct"))
    h = hist.join(tot, "feature")
    dist = h.groupBy("feature").agg(
        # Null, and so 0 in the end, where a side has no values
        (F.sum(F.abs(F.try_divide("baseline_count", "_bt") - F.try_divide("current_count", "_ct"))) / 2).alias("distance")
    )
    out = shift.join(dist, "feature", "left").withColumn("distance", F.coalesce("distance", F.lit(0.0)))
    shifted = F.abs(F.col("ratio")) >= F.lit(ratio_limit)
    if distance_limit is not None:
        shifted = shifted | (F.col("distance") >= F.lit(distance_limit))
    return out.select("feature", "ratio", "distance", shifted.alias("shifted"), "_order")


def baseline_profile(long: DataFrame, bins: int = 5) -> DataFrame:
    """From the baseline side alone: per feature with values, mean, frozen edges and bin counts.
    A constant feature spans ``[v, v + 1]``."""
    base = long.filter(F.col("side") == "baseline")
    stats = base.groupBy("feature").agg(F.avg("value").alias("mean"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_min") + 1).otherwise(F.col("_max"))
    edges = stats.select("feature", "mean", F.array(*_edges(F.col("_min"), hi, bins)).alias("edges"))
    e = [F.col("edges")[i] for i in range(bins + 1)]
    counts = base.join(F.broadcast(edges.select("feature", "edges")), "feature").groupBy("feature", _bin_of(F.col("value"), e).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = edges.select(
        "feature", "mean",
        F.inline(F.array(*[F.struct(F.lit(i).alias("bin"), e[i].alias("lower"), e[i + 1].alias("upper")) for i in range(bins)])),
    )
    return cells.join(counts, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean"
    )


def request_feature_values(events: DataFrame) -> DataFrame:
    """(feature, value) from the feature maps of valid events; values that are not decimal numbers are ignored."""
    valid = events.filter(F.col("validation_failure") == F.lit(False))
    kv = valid.select(F.explode("features").alias("feature", "raw"))
    return kv.filter(F.col("raw").rlike(DECIMAL_TEXT)).select("feature", F.trim("raw").try_cast("double").alias("value"))


def drift_against_profile(values: DataFrame, profile: DataFrame, compat: bool = False) -> DataFrame:
    """Per profiled feature: mean delta against the profile mean, and counts on the frozen bins plus
    underflow (-1) and overflow (n) bins. ``compat=True`` folds underflow into the last bin and
    drops overflow, as the original service counted."""
    frozen = profile.groupBy("feature").agg(
        F.first("mean").alias("mean"),
        F.min("lower").alias("_lo"),
        F.max("upper").alias("_hi"),
        F.sort_array(F.collect_list(F.struct("bin", "lower", "upper"))).alias("_bins"),
    )
    nbins = F.size("_bins")
    j = values.join(F.broadcast(frozen.select("feature", "_lo", "_hi", "_bins")), "feature")
    v = F.col("value")
    inner = F.aggregate(
        F.col("_bins"), F.lit(0),
        lambda acc, b: acc + F.when((b["bin"] > 0) & (v >= b["lower"]), F.lit(1)).otherwise(F.lit(0)),
    )
    if compat:
        idx = F.when(v < F.col("_lo"), nbins - 1).when(v > F.col("_hi"), F.lit(None)).otherwise(inner)
    else:
        idx = F.when(v < F.col("_lo"), F.lit(-1)).when(v > F.col("_hi"), nbins).otherwise(inner)
    counts = j.select("feature", idx.alias("bin")).filter(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    means = values.groupBy("feature").agg(F.avg("value").alias("_vmean"))
    grid = frozen.select("feature", "mean", F.size("_bins").alias("_n"), F.explode(F.sequence(F.lit(-1), F.size("_bins"))).alias("bin"))
    if compat:
        grid = grid.filter((F.col("bin") >= 0) & (F.col("bin") < F.col("_n")))
    out = grid.join(counts, ["feature", "bin"], "left").join(means, "feature", "left")
    return out.select(
        "feature", F.col("bin").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.when(F.col("_vmean").isNull(), F.lit(0.0)).otherwise(F.col("_vmean") - F.col("mean")).alias("mean_delta"),
    )
