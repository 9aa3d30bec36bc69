"""Where a training run is weak, and whether it beats another run by more than chance."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.values import clean_double, safe_div
from riskqa.operators.evaluate import average_ranks
from riskqa.operators.ordering import exact_quantiles
from riskqa.session import materialize

# Chi-squared with one degree of freedom, 5% level.
CRITICAL = 3.841


def compare_with_baseline(scored: DataFrame, threshold: float, baseline: str = "baseline-forest") -> DataFrame:
    """McNemar's test of each run against the baseline run, over the records that both scored.

    ``scored`` has run_name, record_id, score_id, label (a class) and clean_score (a number). Of several scores of a record
    by one run, the one with the highest score_id counts.
    """
    right = (F.col("clean_score") >= threshold) == (F.col("label") == specs.POSITIVE)
    last = scored.groupBy("run_name", "record_id").agg(F.max_by(right, "score_id").alias("right"))
    base = last.filter(F.col("run_name") == baseline).select("record_id", F.col("right").alias("base"))
    both = last.filter(F.col("run_name") != baseline).join(base, "record_id")
    r, b = F.col("right"), F.col("base")
    counts = both.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(b & r).alias("both_right"), F.count_if(b & ~r).alias("baseline_only"),
        F.count_if(~b & r).alias("challenger_only"), F.count_if(~b & ~r).alias("both_wrong"),
    )
    lost, won = (F.col(c).cast("double") for c in ("baseline_only", "challenger_only"))
    tested = counts.withColumn("statistic", safe_div((lost - won) * (lost - won), lost + won))
    verdict = F.when(F.col("statistic") <= CRITICAL, "undecided").when(won > lost, "better").otherwise("worse")
    return tested.withColumn("verdict", verdict)


def feature_medians(records: DataFrame, features=specs.FEATURES) -> dict[str, float]:
    """The exact median of each feature that has numbers."""
    values = records.select(F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), clean_double(F.col(f)).alias("value")) for f in features))))
    return {r["feature"]: r["q0"] for r in exact_quantiles(values, ["feature"], "value", [0.5]).collect()}  # a row per feature


def find_weak_slices(scored: DataFrame, medians: dict[str, float], threshold: float, min_positives: int = 30,
                     gap: float = 0.05) -> DataFrame:
    """Precision and recall of each run in every slice by one or two features, and its recall against the run's overall.

    A slice holds the records at or below (``low``) or above (``high``) the median of its features. ``scored`` has run_name,
    label (a class), clean_score (a number) and the features; a record without a feature is in none of its slices. ``weak``
    slices have at least ``min_positives`` positives and a recall lower than overall by more than ``gap``.
    """
    def side(f: str):
        value = clean_double(F.col(f))
        return F.when(value <= medians[f], f"{f}=low").when(value > medians[f], f"{f}=high")

    features = list(medians)
    actual, predicted = F.col("label") == specs.POSITIVE, F.col("clean_score") >= threshold
    # Rows are counted per combination of sides first, so that slices multiply only these few
    cells = scored.groupBy("run_name", *(side(f).alias(f) for f in features)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(actual).alias("positives"),
        F.count_if(predicted).alias("predicted"), F.count_if(actual & predicted).alias("hits"),
    )
    sums = [F.sum(c).alias(c) for c in ("rows", "positives", "predicted", "hits")]
    overall = cells.groupBy("run_name").agg(safe_div(F.sum("hits"), F.sum("positives")).alias("overall"))
    slices = [F.col(f) for f in features] + [F.concat(a, F.lit(","), b) for a, b in combinations(features, 2)]
    per = cells.select("*", F.explode(F.array_compact(F.array(*slices))).alias("slice")).groupBy("run_name", "slice").agg(*sums)
    recall = safe_div(F.col("hits"), F.col("positives"))
    found = per.join(overall, "run_name").select(
        "run_name", "slice", "rows", "positives", safe_div(F.col("hits"), F.col("predicted")).alias("precision"), recall.alias("recall"),
        (recall - F.col("overall")).alias("recall_gap"),
    )
    return found.withColumn("weak", (F.col("positives") >= min_positives) & (F.col("recall_gap") < -gap))


def compare_auroc(scored: DataFrame) -> DataFrame:
    """For every two runs, both AUROC values on the records they share, and whether they differ by more than chance (DeLong).

    ``scored`` holds evaluable rows with ``run_name``, ``record_id``, ``score_id``, ``label`` and ``clean_score``. A record's
    placement under a run is the share of the other class that the run ranks on the right side of it: its rank among all records
    less its rank in its own class. The spread of the differences between placements gives the standard error.
    """
    latest = scored.groupBy("run_name", "record_id", "label").agg(F.max_by("clean_score", "score_id").alias("clean_score"))
    own = materialize(latest)
    first = own.withColumnsRenamed({"run_name": "first_run", "clean_score": "first"})
    second = own.select("record_id", F.col("run_name").alias("second_run"), F.col("clean_score").alias("second"))
    runs = ["first_run", "second_run"]
    shared = materialize(first.join(second, "record_id").filter("first_run < second_run"))
    totals = shared.groupBy(*runs).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("label") == specs.POSITIVE).alias("positives"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("clean_score")) for s in ("first", "second")])
    ranked = average_ranks(average_ranks(shared.select(*runs, "record_id", "label", F.inline(sides)), [*runs, "side"], name="rank_in_all"), [*runs, "side", "label"], name="rank_in_class")
    # One row per run pair, score and class says how many of the other class lie below
    below = F.col("rank_in_all") - F.col("rank_in_class")
    sign = F.when(F.col("side") == "first", 1).otherwise(-1)
    both = ranked.groupBy(*runs, "record_id", "label").agg(
        F.sum(F.when(F.col("side") == "first", below)).alias("first"), F.sum(below * sign).alias("less"),
    )
    high = F.col("label") == specs.POSITIVE
    sums = both.groupBy(*runs).agg(
        F.sum(F.when(high, F.col("first"))).alias("first"), F.sum(F.when(high, F.col("less"))).alias("less"),
        F.var_samp(F.when(high, F.col("less"))).alias("of_positives"), F.var_samp(F.when(~high, F.col("less"))).alias("of_negatives"),
    )
    p = F.col("positives").cast("double")
    n = F.col("records") - p
    out = totals.join(sums, runs).withColumns({
        "first_auroc": F.try_divide("first", p * n), "difference": F.try_divide("less", p * n),
        # Counts of the other class become shares of it
        "standard_error": F.sqrt(F.try_divide("of_positives", p * n * n) + F.try_divide("of_negatives", n * p * p)),
    }).withColumn("second_auroc", F.col("first_auroc") - F.col("difference"))
    clear = F.abs("difference") > 1.96 * F.col("standard_error")
    verdict = F.when(clear & (F.col("difference") > 0), "first").when(clear, "second").otherwise("undecided")
    return out.select(*runs, "records", "positives", "first_auroc", "second_auroc", "difference", "standard_error", verdict.alias("verdict"))
