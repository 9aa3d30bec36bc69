"""Binary-classifier evaluation over scored tables, grouped by run, period or any key.

AUROC uses the Mann-Whitney form on per-score counts, so ties share their mean
rank and the work grows with distinct scores. Average precision needs each
positive's rank in (score descending, tie-breaker ascending) order; it is
computed in two levels: running totals over distinct scores, and positions
inside each tie group ranked by the tie-breaker. Both levels use
``ordering.running_sums``, so neither a large group nor a heavily tied score
is ordered in a single task.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.labels import canonical_label, is_class
from riskqa.functions.values import clean_double, safe_div
from riskqa.operators.ordering import exact_quantiles, running_sums

METRICS = ("accuracy", "precision", "recall", "f1", "auroc", "pr_auc")


def labeled_scores(scored: DataFrame, vitals: DataFrame, label: str = specs.RAW_LABEL) -> DataFrame:
    """Scored rows joined to their records: canonical label, clean score and record time text."""
    rec = vitals.select("record_id", F.col(label).alias("_raw_label"), F.col("timestamp").alias("record_time"))
    return scored.join(rec, "record_id", "left").select(
        *scored.columns,
        canonical_label(F.col("_raw_label")).alias("label"),
        clean_double(F.col("score")).alias("clean_score"),
        "record_time",
    )


def evaluable(df: DataFrame, label: str = "label", score: str = "clean_score") -> DataFrame:
    """Rows with a class label and a non-null, non-NaN score."""
    s = clean_double(F.col(score))
    return df.filter(is_class(F.col(label)) & s.isNotNull())


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def confusion_counts(df: DataFrame, by: list[str], threshold: float, label: str = "label",
                     score: str = "clean_score") -> DataFrame:
    pos = F.col(label) == F.lit(specs.POSITIVE)
    pred = F.col(score) >= F.lit(threshold)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(pos & pred).alias("tp"),
        _count_if(~pos & pred).alias("fp"),
        _count_if(pos & ~pred).alias("fn"),
        _count_if(~pos & ~pred).alias("tn"),
    )


def average_ranks(df: DataFrame, by: list[str], score: str = "clean_score", name: str = "rank",
                  buckets: int | None = None) -> DataFrame:
    """1-based ascending rank of each row's score within its group; tied scores share their mean rank.

    Ranks come from running counts over distinct scores, joined back on
    (group, score): the ranking work grows with distinct scores, and a score
    held by a huge share of rows is one row on the ranked side, so the join
    splits it rather than ordering it in one task.
    """
    counted = df.filter(F.col(score).isNotNull()).groupBy(*by, score).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_sums(counted, list(by), F.col(score), {"_cum": F.col("_cnt")}, buckets=buckets)
    mean_rank = (F.col("_cum") - F.col("_cnt")) + (F.col("_cnt") + 1) / F.lit(2.0)
    ranks = ranked.select(*by, score, mean_rank.alias(name))
    return df.join(ranks, [*by, score], "left")


def auroc(df: DataFrame, by: list[str], label: str = "label", score: str = "clean_score",
          buckets: int | None = None) -> DataFrame:
    """Exact AUROC per group with tied scores sharing their mean rank; null when a class is absent."""
    pos = F.col(label) == F.lit(specs.POSITIVE)
    per_score = df.groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("_cnt"), _count_if(pos).alias("_pos")
    )
    ranked = running_sums(per_score, list(by), F.col(score), {"_cum": F.col("_cnt")}, buckets=buckets)
    mean_rank = (F.col("_cum") - F.col("_cnt")) + (F.col("_cnt") + 1) / F.lit(2.0)
    sums = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") * mean_rank).alias("_rank_sum"),
        F.sum("_pos").cast("double").alias("_p"),  # their products overflow a long from about 3 billion rows on
        F.sum(F.col("_cnt") - F.col("_pos")).cast("double").alias("_n"),
    )
    value = (F.col("_rank_sum") - F.col("_p") * (F.col("_p") + 1) / F.lit(2.0)) / (F.col("_p") * F.col("_n"))
    return sums.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), value).alias("auroc"))


def average_precision(df: DataFrame, by: list[str], tie_breaker: str, label: str = "label",
                      score: str = "clean_score", buckets: int | None = None) -> DataFrame:
    """Mean over positives of precision at their rank (score descending, ``tie_breaker`` ascending)."""
    pos = (F.col(label) == F.lit(specs.POSITIVE)).cast("long")
    rows = df.select(*by, score, tie_breaker, pos.alias("_is_pos"))
    per_score = rows.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_cnt"), F.sum("_is_pos").alias("_pos"))
    above = running_sums(
        per_score, list(by), F.col(score), {"_cum_cnt": F.col("_cnt"), "_cum_pos": F.col("_pos")},
        descending=True, buckets=buckets,
    ).select(
        *by, score,
        (F.col("_cum_cnt") - F.col("_cnt")).alias("_above_cnt"),
        (F.col("_cum_pos") - F.col("_pos")).alias("_above_pos"),
    )
    within = running_sums(
        rows, list(by) + [score], F.col(tie_breaker),
        {"_r": F.lit(1), "_rp": F.col("_is_pos")}, buckets=buckets,
    ).filter(F.col("_is_pos") == 1)
    joined = within.join(above, list(by) + [score])
    precision_at = (F.col("_above_pos") + F.col("_rp")) / (F.col("_above_cnt") + F.col("_r"))
    totals = df.groupBy(*by).agg(_count_if(F.col(label) == F.lit(specs.POSITIVE)).alias("_p"))
    ap = joined.groupBy(*by).agg(F.sum(precision_at).alias("_sum"))
    return totals.join(ap, list(by), "left").select(
        *by, F.when(F.col("_p") > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_p")).alias("pr_auc")
    )


def rates(c: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts."""
    precision = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *by, "rows", "tp", "fp", "fn", "tn",
        safe_div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_div(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def binary_metrics(df: DataFrame, by: list[str], threshold: float = specs.OPERATING_THRESHOLD,
                   tie_breaker: str = "score_id", label: str = "label", score: str = "clean_score",
                   buckets: int | None = None) -> DataFrame:
    """Counts, accuracy, precision, recall, F1, AUROC and average precision per group.

    Rows without a class label or with a null or NaN score are dropped first.
    """
    ev = evaluable(df, label, score)
    counts = rates(confusion_counts(ev, by, threshold, label, score), by)
    au = auroc(ev, by, label, score, buckets)
    ap = average_precision(ev, by, tie_breaker, label, score, buckets)
    return counts.join(au, by, "left").join(ap, by, "left")


def confusion_matrix(df: DataFrame, by: list[str], threshold: float = specs.OPERATING_THRESHOLD) -> DataFrame:
    """Per group, the four (actual, predicted) cells, 0 when empty."""
    c = confusion_counts(evaluable(df), by, threshold)
    cells = [
        (specs.POSITIVE, specs.POSITIVE, "tp"),
        (specs.POSITIVE, specs.NEGATIVE, "fn"),
        (specs.NEGATIVE, specs.POSITIVE, "fp"),
        (specs.NEGATIVE, specs.NEGATIVE, "tn"),
    ]
    return c.select(
        *by,
        F.inline(
            F.array(
                *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("count")) for a, p, k in cells]
            )
        ),
    )


# Thresholds measured in one pass; each adds expressions to the plan.
THRESHOLDS_PER_SCAN = 200


def threshold_sweep(df: DataFrame, by: list[str], thresholds: list[float]) -> DataFrame:
    """Per group and threshold: precision, recall, FP, FN and predicted-positive count and percent.

    Every ``THRESHOLDS_PER_SCAN`` thresholds are measured in one aggregate over one scan.
    """
    return reduce(DataFrame.union, (_swept(df, by, part) for part in list(batched(thresholds, THRESHOLDS_PER_SCAN)) or [()]))


def _swept(df: DataFrame, by: list[str], thresholds: tuple[float, ...]) -> DataFrame:
    ev = evaluable(df)
    pos = F.col("label") == F.lit(specs.POSITIVE)
    s = F.col("clean_score")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        pred = s >= F.lit(t)
        aggs += [
            _count_if(pos & pred).alias(f"tp_{i}"),
            _count_if(~pos & pred).alias(f"fp_{i}"),
            _count_if(pos & ~pred).alias(f"fn_{i}"),
        ]
    wide = ev.groupBy(*by).agg(*aggs)
    structs = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp_{i}"), F.col(f"fp_{i}"), F.col(f"fn_{i}")
        structs.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                safe_div(tp, tp + fp).alias("precision"),
                safe_div(tp, tp + fn).alias("recall"),
                fp.alias("fp"),
                fn.alias("fn"),
                (tp + fp).alias("predicted_positive"),
                (safe_div(tp + fp, F.col("rows")) * 100).alias("predicted_positive_pct"),
            )
        )
    return wide.select(*by, F.inline(F.array(*structs)))


def compare_evaluations(metrics: DataFrame, by: list[str], side: str = "period",
                        drops: dict | None = None) -> DataFrame:
    """Current-minus-baseline metric deltas per group present on both sides, with notes in fixed order."""
    drops = {"recall_drop": 0.05, "precision_drop": 0.05, **(drops or {})}
    cols = list(METRICS) + ["fp", "fn"]
    aggs = [F.count(F.lit(1)).alias("_sides")]
    for c in cols:
        for sname in ("baseline", "current"):
            v = F.col(c)
            if c in ("auroc", "pr_auc"):
                v = F.coalesce(v, F.lit(0.0))
            aggs.append(F.max(F.when(F.col(side) == sname, v)).alias(f"{sname}_{c}"))
    both = metrics.filter(F.col(side).isin("baseline", "current")).groupBy(*by).agg(*aggs).filter(F.col("_sides") == 2)
    deltas = {
        f"{c}_delta": (F.col(f"current_{c}") - F.col(f"baseline_{c}")).cast("long" if c in ("fp", "fn") else "double")
        for c in cols
    }
    out = both.select(*by, *[v.alias(k) for k, v in deltas.items()])
    notes = F.array_compact(
        F.array(
            F.when(F.col("recall_delta") < -drops["recall_drop"], F.lit("recall_drop")),
            F.when(F.col("precision_delta") < -drops["precision_drop"], F.lit("precision_drop")),
            F.when(F.col("fn_delta") > 0, F.lit("false_negatives_rose")),
            F.when(F.col("fp_delta") > 0, F.lit("false_positives_rose")),
        )
    )
    return out.select(
        *by, "accuracy_delta", "precision_delta", "recall_delta", "f1_delta", "auroc_delta", "pr_auc_delta",
        "fp_delta", "fn_delta", notes.alias("notes"),
    )


def score_summary(df: DataFrame, by: list[str], threshold: float = specs.OPERATING_THRESHOLD,
                  probs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per group and period: mean and exact percentiles of scores, prediction counts, plus delta rows."""
    s = F.col("clean_score")
    valid = df.filter(s.isNotNull() & F.col("period").isNotNull())
    keys = list(by) + ["period"]
    stats = valid.groupBy(*keys).agg(
        F.avg(s).alias("mean"),
        _count_if(s >= F.lit(threshold)).alias("high_risk"),
        _count_if(s < F.lit(threshold)).alias("low_risk"),
    )
    q = exact_quantiles(valid, keys, "clean_score", list(probs))
    names = [f"p{int(round(p * 100))}" for p in probs]
    per = stats.join(q, keys, "left").select(
        *keys, "mean", *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)], "high_risk", "low_risk"
    )
    value_cols = ["mean"] + names + ["high_risk", "low_risk"]
    aggs = [F.count(F.lit(1)).alias("_sides")]
    for c in value_cols:
        aggs.append(
            (F.max(F.when(F.col("period") == "current", F.col(c))) - F.max(F.when(F.col("period") == "baseline", F.col(c)))).alias(c)
        )
    delta = per.filter(F.col("period").isin("baseline", "current")).groupBy(*by).agg(*aggs).filter(F.col("_sides") == 2)
    delta = delta.select(*by, F.lit("delta").alias("period"), *[F.col(c) for c in value_cols])
    return per.unionByName(delta.select(per.columns))


def flag_rows(df: DataFrame, ranges: dict, features=specs.FEATURES, threshold: float = specs.OPERATING_THRESHOLD,
              label: str = "label", score: str = "clean_score") -> DataFrame:
    """Per-row quality and outcome flags.

    ``missing_feature``: any feature null or NaN. ``out_of_range``: any ruled
    column holds a number outside its inclusive range (null or unparsable
    values are not violations). ``label_allowed``: the label is a class.
    ``predicted_positive``: the score is at or above the threshold.
    ``prediction_correct``: the label is a class and equals the prediction,
    where a null score predicts the negative class.
    """
    any_missing = F.lit(False)
    for f in features:
        any_missing = any_missing | F.col(f).isNull() | F.isnan(F.col(f))
    out_of_range = F.lit(False)
    for c, (lo, hi) in ranges.items():
        v = clean_double(F.col(c))
        out_of_range = out_of_range | F.coalesce(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))), F.lit(False))
    s = F.col(score)
    pred = F.when(s >= F.lit(threshold), F.lit(specs.POSITIVE)).otherwise(F.lit(specs.NEGATIVE))
    return df.withColumns({
        "missing_feature": any_missing,
        "out_of_range": out_of_range,
        "label_allowed": F.coalesce(is_class(F.col(label)), F.lit(False)),
        "predicted_positive": F.coalesce(s >= F.lit(threshold), F.lit(False)),
        "prediction_correct": F.coalesce(is_class(F.col(label)) & (pred == F.col(label)), F.lit(False)),
    })


def quality_outcome_summary(df: DataFrame, by: list[str], ranges: dict, features=specs.FEATURES,
                            threshold: float = specs.OPERATING_THRESHOLD) -> DataFrame:
    """Per group over all rows: rows missing a feature, rows out of range, positive and correct predictions."""
    flagged = flag_rows(df, ranges, features, threshold)
    return flagged.groupBy(*by).agg(
        _count_if(F.col("missing_feature")).alias("rows_missing_feature"),
        _count_if(F.col("out_of_range")).alias("rows_out_of_range"),
        _count_if(F.col("predicted_positive")).alias("positive_predictions"),
        _count_if(F.col("prediction_correct")).alias("correct_predictions"),
    )


def dataset_fingerprint(df: DataFrame, tag: Column | str, by: list[str] | None = None) -> DataFrame:
    """Order-independent content digest per group and a version ``<tag>+sha256:<12 hex>``.

    Each row is hashed (SHA-256 of its JSON text, nulls kept); four 60-bit
    slices of the row hashes are summed exactly as decimals, and the digest is
    SHA-256 of the row count and the four sums. Row order and partitioning do
    not change it; changing, adding or removing a row does.
    """
    by = list(by or [])
    cols = [c for c in df.columns if c not in by]
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    h = F.sha2(text, 256)
    slices = [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(s).alias(f"_s{i}") for i, s in enumerate(slices)]
    )
    digest = F.sha2(
        F.concat_ws(":", F.col("rows").cast("string"), *[F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("string") for i in range(4)]),
        256,
    )
    tag_col = tag if isinstance(tag, Column) else F.lit(tag)
    return agg.select(
        *by, "rows", digest.alias("digest"),
        F.concat(tag_col, F.lit("+sha256:"), F.substring(digest, 1, 12)).alias("version"),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """The latest-started row of each run name (a repeated name keeps only its newest row)."""
    latest = runs.groupBy("run_name").agg(F.max_by(F.struct(*runs.columns), F.col("started_at")).alias("r"))
    return latest.select("r.*")


def model_leaderboard(metrics: DataFrame, runs: DataFrame, chosen_run: str = "baseline-forest") -> DataFrame:
    """Rank runs by recall, precision and F1 (4 decimals, descending), then name; flag setup matches."""
    m = metrics.select(
        "run_name", *[F.round(F.col(c), 4).alias(c) for c in ("recall", "precision", "f1")]
    )
    latest = latest_runs(runs).select(
        "run_name",
        F.col("params")["model_name"].alias("_mn"),
        F.col("params")["threshold"].alias("_th"),
        F.col("params")["feature_columns"].alias("_fc"),
    )
    chosen = latest.filter(F.col("run_name") == chosen_run).select(
        F.col("_mn").alias("_cmn"), F.col("_th").alias("_cth"), F.col("_fc").alias("_cfc")
    ).withColumn("_one", F.lit(1))
    joined = m.join(latest, "run_name", "left").withColumn("_one", F.lit(1)).join(chosen, "_one", "left")
    same = (
        F.col("_mn").eqNullSafe(F.col("_cmn")) & F.col("_th").eqNullSafe(F.col("_cth")) & F.col("_fc").eqNullSafe(F.col("_cfc"))
        & F.col("_cmn").isNotNull() & F.col("_mn").isNotNull()
    )
    # One row per run: the ranking window spans the run list, not data rows.
    w = Window.orderBy(F.col("recall").desc(), F.col("precision").desc(), F.col("f1").desc(), F.col("run_name").asc())
    return joined.select(
        "run_name", F.row_number().over(w).cast("int").alias("rank"), "recall", "precision", "f1",
        F.coalesce(same, F.lit(False)).alias("same_setup"),
    )


def metrics_map(metrics: DataFrame) -> Column:
    """The metric columns as a map, null stored as 0."""
    return F.create_map(*[x for m in METRICS for x in (F.lit(m), F.coalesce(F.col(m), F.lit(0.0)))])
