"""Classifier-evaluation jobs over the per-run scored rows and the vitals labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.times import parse_record_time, period
from riskqa.operators import calibration
from riskqa.operators import evaluate as E
from riskqa.operators import scoring
from riskqa.session import lasting_dir, materialize
from riskqa.sources.tables import limit_values, limits, ranges, read_table
from riskqa.sources.versions import newest, store


def scored_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """scored_rows joined to vitals: canonical label, clean score and baseline/current period."""
    scored = read_table(spark, data_dir, "scored_rows")
    vitals = read_table(spark, data_dir, "vitals")
    df = E.labeled_scores(scored, vitals)
    return df.withColumn("period", period(parse_record_time(F.col("record_time"))))


def evaluation_rows(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    """The evaluable scored rows, pruned to what the metrics read and checkpointed once: exact AUROC
    and average precision rank them in several passes, which then read saved rows instead of
    recomputing the join to the vitals."""
    df = scored_with_labels(spark, data_dir)
    if "period" in by:
        df = df.filter(F.col("period").isNotNull())
    return materialize(E.evaluable(df).select(*by, "score_id", "label", "clean_score"))


def operating_threshold(spark: SparkSession, data_dir: str) -> float:
    lim = limits(read_table(spark, data_dir, "monitor_limits"), "evaluation", {"operating_threshold": specs.OPERATING_THRESHOLD})
    return lim["operating_threshold"]


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counts, accuracy, precision, recall, F1, AUROC and average precision at the operating threshold."""
    m = E.binary_metrics(evaluation_rows(spark, data_dir, ["run_name"]), ["run_name"], operating_threshold(spark, data_dir))
    return m.select("run_name", "rows", "tp", "fp", "fn", "tn", *E.METRICS)


def operating_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counts, accuracy, precision, recall and F1 at the operating threshold, in one aggregate without ranks."""
    rows = E.evaluable(scored_with_labels(spark, data_dir))
    return E.rates(E.confusion_counts(rows, ["run_name"], operating_threshold(spark, data_dir)), ["run_name"])


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the tie-aware average rank of every evaluable scored row, the quantity AUROC sums."""
    rows = evaluation_rows(spark, data_dir, ["run_name"])
    return E.average_ranks(rows, ["run_name"]).select("run_name", "score_id", "label", "clean_score", "rank")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the 2x2 confusion cells."""
    return E.confusion_matrix(scored_with_labels(spark, data_dir), ["run_name"], operating_threshold(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and candidate threshold: precision, recall, errors and predicted-positive share."""
    thresholds = limit_values(read_table(spark, data_dir, "monitor_limits"), "candidate_threshold")
    return E.threshold_sweep(scored_with_labels(spark, data_dir), ["run_name"], thresholds)


def compare_period_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, metric deltas from the first to the second half of the month, with notes."""
    m = E.binary_metrics(evaluation_rows(spark, data_dir, ["run_name", "period"]), ["run_name", "period"],
                         operating_threshold(spark, data_dir))
    drops = limits(read_table(spark, data_dir, "monitor_limits"), "comparison", {"recall_drop": 0.05, "precision_drop": 0.05})
    return E.compare_evaluations(m, ["run_name"], drops=drops)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and period: mean and p10/p50/p90 of scores and prediction counts, with delta rows.

    The scored rows are pruned to run, period and score and checkpointed once, so the ranking pass
    of the exact percentiles and the final plan read saved rows instead of recomputing the join."""
    rows = scored_with_labels(spark, data_dir).filter(F.col("clean_score").isNotNull() & F.col("period").isNotNull())
    return E.score_summary(materialize(rows.select("run_name", "period", "clean_score")), ["run_name"],
                           operating_threshold(spark, data_dir))


def _scored_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Scored rows with canonical label and clean score, beside the features and ruled columns of
    their records, and the dataset ranges of the columns the vitals carry."""
    scored = read_table(spark, data_dir, "scored_rows")
    vitals = read_table(spark, data_dir, "vitals")
    rng = ranges(read_table(spark, data_dir, "expectation_rules"), "dataset_ranges")
    needed = ["record_id", specs.RAW_LABEL] + sorted(set(specs.FEATURES) | set(rng))
    rec = vitals.select(*[c for c in needed if c in vitals.columns])
    df = E.labeled_scores(scored, vitals).join(rec.drop(specs.RAW_LABEL), "record_id", "left")
    present = {c: v for c, v in rng.items() if c in vitals.columns}
    return df, present


def quality_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows missing a feature, out-of-range rows, positive and correct predictions."""
    df, present = _scored_records(spark, data_dir)
    return E.quality_outcome_summary(df, ["run_name"], present, threshold=operating_threshold(spark, data_dir))


def row_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored row: whether its record misses a feature or breaks a range, whether its label is a
    class, and whether its thresholded score is positive and correct."""
    df, present = _scored_records(spark, data_dir)
    flagged = E.flag_rows(df, present, threshold=operating_threshold(spark, data_dir))
    return flagged.select("score_id", "run_name", "record_id", "missing_feature", "out_of_range", "label_allowed",
                          "predicted_positive", "prediction_correct")


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent digest and version tag of the vitals table."""
    return E.dataset_fingerprint(read_table(spark, data_dir, "vitals"), "vitals")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by recall, precision and F1, with a setup-match flag against the baseline run."""
    m = evaluate_runs(spark, data_dir)
    return E.model_leaderboard(m, read_table(spark, data_dir, "model_runs"))


def record_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate and fingerprint each run and store its record; a run's newest record replaces earlier ones under ``out_dir``."""
    latest = E.latest_runs(read_table(spark, data_dir, "model_runs"))
    path = lasting_dir(spark, "run_records", out_dir)
    metrics = evaluate_runs(spark, data_dir)
    scored = read_table(spark, data_dir, "scored_rows")
    fp = E.dataset_fingerprint(scored, F.col("run_name"), by=["run_name"]).select("run_name", "version")
    names = scored.select("run_name").distinct()
    rec = (
        names.join(metrics, "run_name", "left")
        .join(latest.select("run_name", "params"), "run_name", "left")
        .join(fp, "run_name", "left")
        .select(
            F.coalesce(F.col("params"), F.create_map().cast("map<string,string>")).alias("params"),
            E.metrics_map(metrics).alias("metrics"),
            F.col("version").alias("dataset_version"),
            "run_name",
        )
    )
    stored = newest(store(rec, path), ("run_name",))
    return stored.join(names, "run_name", "left_semi").select("run_name", "params", "metrics", "dataset_version")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and distinct score, the probability of high risk that fits the labels best without ever falling."""
    return calibration.calibrate_scores(E.evaluable(scored_with_labels(spark, data_dir)))


def hinge_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based hinge risk score per vitals record."""
    return scoring.hinge_score(read_table(spark, data_dir, "vitals")).select("record_id", "score")


def component_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based component risk score per vitals record, with each term."""
    out = scoring.component_score(read_table(spark, data_dir, "vitals"))
    return out.select("record_id", "score", *[f"{t[0]}_term" for t in specs.COMPONENT_TERMS])


def degradation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mark candidate causes of a metric drop between periods as strengthened, weak or open.

    feature_quality: strengthened when the current period has more rows
    missing a feature or any side breaks a dataset range; prediction_mix:
    strengthened when the positive-prediction count moved; errors: strengthened
    when false positives or false negatives moved. Label basis and serving
    contract cannot be judged from scored rows and stay open.
    """
    scored = read_table(spark, data_dir, "scored_rows")
    vitals = read_table(spark, data_dir, "vitals")
    rng = ranges(read_table(spark, data_dir, "expectation_rules"), "dataset_ranges")
    thr = operating_threshold(spark, data_dir)
    rec = vitals.select("record_id", *specs.FEATURES, *[c for c in rng if c in vitals.columns and c not in specs.FEATURES])
    df = E.labeled_scores(scored, vitals).join(rec, "record_id", "left")
    df = df.withColumn("period", period(parse_record_time(F.col("record_time")))).filter(F.col("period").isNotNull())
    present = {c: v for c, v in rng.items() if c in vitals.columns}
    q = E.quality_outcome_summary(df, ["run_name", "period"], present, threshold=thr)
    c = E.confusion_counts(E.evaluable(df), ["run_name", "period"], thr)
    both = q.join(c, ["run_name", "period"], "full")
    side = {}
    for name in ("rows_missing_feature", "rows_out_of_range", "positive_predictions", "fp", "fn"):
        for p in ("baseline", "current"):
            side[f"{p}_{name}"] = F.coalesce(F.max(F.when(F.col("period") == p, F.col(name))), F.lit(0))
    wide = both.groupBy("run_name").agg(*[v.alias(k) for k, v in side.items()])

    def delta(name):
        return F.col(f"current_{name}") - F.col(f"baseline_{name}")

    feature = F.when(
        (delta("rows_missing_feature") > 0) | (F.col("baseline_rows_out_of_range") > 0) | (F.col("current_rows_out_of_range") > 0),
        F.lit("strengthened"),
    ).otherwise(F.lit("weak"))
    mix = F.when(delta("positive_predictions") != 0, F.lit("strengthened")).otherwise(F.lit("open"))
    errors = F.when((delta("fp") != 0) | (delta("fn") != 0), F.lit("strengthened")).otherwise(F.lit("weak"))
    causes = [
        ("feature_quality", feature, F.format_string("missing rows delta %d; out-of-range rows %d -> %d",
                                                     delta("rows_missing_feature"), F.col("baseline_rows_out_of_range"),
                                                     F.col("current_rows_out_of_range"))),
        ("prediction_mix", mix, F.format_string("positive predictions delta %d", delta("positive_predictions"))),
        ("classification_errors", errors, F.format_string("fp delta %d; fn delta %d", delta("fp"), delta("fn"))),
        ("label_basis", F.lit("open"), F.lit("labels of the current period are not yet confirmed")),
        ("serving_contract", F.lit("open"), F.lit("scored rows carry no serving evidence")),
    ]
    return wide.select(
        "run_name",
        F.inline(F.array(*[F.struct(F.lit(n).alias("cause"), s.alias("status"), e.alias("evidence")) for n, s, e in causes])),
    )


# Reference SQL (DuckDB) over views named after the tables.

_STRIP = r"regexp_replace(v.risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g')"
CANONICAL_LABEL_SQL = (
    f"(case when v.risk_category is null or lower({_STRIP}) in ('', 'nan', 'none', '<na>') then null "
    f"when {_STRIP} in ('High Risk', 'high_risk') then 'high_risk' "
    f"when {_STRIP} in ('Low Risk', 'low_risk') then 'low_risk' else 'invalid' end)"
)
_PERIOD = (
    "(case when try_strptime(v.timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) < timestamp '2026-03-16' "
    "then 'baseline' when try_strptime(v.timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) >= timestamp '2026-03-16' "
    "then 'current' end)"
)
_BASE = f"""
base as (select s.run_name, s.score_id, case when isnan(s.score) then null else s.score end as score,
                {CANONICAL_LABEL_SQL} as label, {_PERIOD} as period
         from scored_rows s left join vitals v using (record_id)),
ev as (select * from base where label in ('high_risk', 'low_risk') and score is not null)
"""


def _metrics_sql(keys: str) -> str:
    return f"""
ranked as (select *, rank() over (partition by {keys} order by score) + (count(*) over (partition by {keys}, score) - 1) / 2.0 as mr,
   row_number() over (partition by {keys} order by score desc, score_id) as k,
   sum(case when label = 'high_risk' then 1 else 0 end) over (partition by {keys} order by score desc, score_id
       rows between unbounded preceding and current row) as tpk
   from ev),
m as (select {keys}, count(*) as rows,
  count(*) filter (where label = 'high_risk' and score >= 0.5) as tp,
  count(*) filter (where label = 'low_risk' and score >= 0.5) as fp,
  count(*) filter (where label = 'high_risk' and score < 0.5) as fn,
  count(*) filter (where label = 'low_risk' and score < 0.5) as tn,
  count(*) filter (where label = 'high_risk') as p, count(*) filter (where label = 'low_risk') as n,
  sum(mr) filter (where label = 'high_risk') as rs,
  avg(tpk / k) filter (where label = 'high_risk') as ap
  from ranked group by {keys}),
mm as (select *, coalesce(tp / nullif(tp + fp, 0), 0) as precision, coalesce(tp / nullif(tp + fn, 0), 0) as recall from m),
metrics as (select {keys}, rows, tp, fp, fn, tn, coalesce((tp + tn) / nullif(rows, 0), 0) as accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1,
  case when p > 0 and n > 0 then (rs - p * (p + 1) / 2.0) / (p * n) end as auroc, ap as pr_auc from mm)
"""


EVALUATE_RUNS_SQL = "with " + _BASE + "," + _metrics_sql("run_name") + " select * from metrics"

# Isotonic regression by its min-max formula over all intervals of scores
CALIBRATE_SCORES_SQL = "with " + _BASE + """,
c as (select run_name, score, count(*) as rows, count(*) filter (where label = 'high_risk') as positives from ev group by all),
s as (select *, sum(rows) over w as n, sum(positives) over w as p from c window w as (partition by run_name order by score)),
pairs as (select a.run_name, a.score as low, b.score as high, (b.p - a.p + a.positives) / (b.n - a.n + a.rows) as share
          from s a join s b on a.run_name = b.run_name and a.score <= b.score),
least as (select run_name, high as score, min(share) over (partition by run_name, low order by high desc) as v from pairs)
select run_name, score, rows, positives, max(v) as calibrated from c join least using (run_name, score) group by all
"""

CONFUSION_MATRIX_SQL = "with " + _BASE + """
select run_name, a.actual, a.predicted,
  count(ev.run_name) filter (where ev.label = a.actual and (case when ev.score >= 0.5 then 'high_risk' else 'low_risk' end) = a.predicted) as count
from (select distinct run_name from ev) r
cross join (values ('high_risk', 'high_risk'), ('high_risk', 'low_risk'), ('low_risk', 'high_risk'), ('low_risk', 'low_risk')) a(actual, predicted)
left join ev using (run_name)
group by all
"""

THRESHOLD_SWEEP_SQL = "with " + _BASE + """,
t as (select distinct value as threshold from monitor_limits where limit_name = 'candidate_threshold')
select run_name, threshold,
  coalesce(count(*) filter (where label = 'high_risk' and score >= threshold)
    / nullif(count(*) filter (where score >= threshold), 0), 0) as precision,
  coalesce(count(*) filter (where label = 'high_risk' and score >= threshold)
    / nullif(count(*) filter (where label = 'high_risk'), 0), 0) as recall,
  count(*) filter (where label = 'low_risk' and score >= threshold) as fp,
  count(*) filter (where label = 'high_risk' and score < threshold) as fn,
  count(*) filter (where score >= threshold) as predicted_positive,
  100.0 * count(*) filter (where score >= threshold) / count(*) as predicted_positive_pct
from ev cross join t group by all
"""

COMPARE_PERIOD_EVALUATIONS_SQL = "with " + _BASE.replace(
    "and score is not null)", "and score is not null and period is not null)"
) + "," + _metrics_sql("run_name, period") + """,
b as (select * from metrics where period = 'baseline'), c as (select * from metrics where period = 'current'),
d as (select run_name, c.accuracy - b.accuracy as accuracy_delta, c.precision - b.precision as precision_delta,
  c.recall - b.recall as recall_delta, c.f1 - b.f1 as f1_delta,
  coalesce(c.auroc, 0) - coalesce(b.auroc, 0) as auroc_delta, coalesce(c.pr_auc, 0) - coalesce(b.pr_auc, 0) as pr_auc_delta,
  c.fp - b.fp as fp_delta, c.fn - b.fn as fn_delta from b join c using (run_name))
select *, list_filter([case when recall_delta < -0.05 then 'recall_drop' end,
  case when precision_delta < -0.05 then 'precision_drop' end,
  case when fn_delta > 0 then 'false_negatives_rose' end,
  case when fp_delta > 0 then 'false_positives_rose' end], lambda x: x is not null) as notes
from d
"""

SCORE_SUMMARY_SQL = "with " + _BASE + """,
per as (select run_name, period, avg(score) as mean, quantile_cont(score, 0.1) as p10, quantile_cont(score, 0.5) as p50,
  quantile_cont(score, 0.9) as p90, count(*) filter (where score >= 0.5) as high_risk,
  count(*) filter (where score < 0.5) as low_risk
  from base where score is not null and period is not null group by all)
select * from per
union all
select c.run_name, 'delta', c.mean - b.mean, c.p10 - b.p10, c.p50 - b.p50, c.p90 - b.p90, c.high_risk - b.high_risk,
  c.low_risk - b.low_risk
from per b join per c on b.run_name = c.run_name and b.period = 'baseline' and c.period = 'current'
"""

HINGE_SCORE_SQL = """
with x as (select record_id,
  case when heart_rate is null or isnan(heart_rate) or heart_rate = 0 then 80 else heart_rate end as hr,
  case when respiratory_rate is null or isnan(respiratory_rate) or respiratory_rate = 0 then 16 else respiratory_rate end as rr,
  case when body_temperature is null or isnan(body_temperature) or body_temperature = 0 then 36.5 else body_temperature end as bt,
  case when oxygen_saturation is null or isnan(oxygen_saturation) or oxygen_saturation = 0 then 96 else oxygen_saturation end as ox,
  case when systolic_blood_pressure is null or isnan(systolic_blood_pressure) or systolic_blood_pressure = 0 then 120
       else systolic_blood_pressure end as sb
  from vitals)
select record_id, round(least(greatest(0.08 + greatest(hr - 80, 0) / 120 * 0.28 + greatest(rr - 16, 0) / 30 * 0.18
  + greatest(bt - 37, 0) / 4 * 0.12 + greatest(96 - ox, 0) / 16 * 0.30 + greatest(sb - 130, 0) / 70 * 0.12, 0.01), 0.99), 4) as score
from x
"""

COMPONENT_SCORE_SQL = """
with x as (select record_id,
  case when heart_rate is null or isnan(heart_rate) then 75 else heart_rate end as hr,
  case when respiratory_rate is null or isnan(respiratory_rate) then 15 else respiratory_rate end as rr,
  case when body_temperature is null or isnan(body_temperature) then 36.7 else body_temperature end as bt,
  case when oxygen_saturation is null or isnan(oxygen_saturation) then 98 else oxygen_saturation end as ox,
  case when systolic_blood_pressure is null or isnan(systolic_blood_pressure) then 124 else systolic_blood_pressure end as sb
  from vitals),
t as (select record_id, least(greatest(hr - 60, 0), 39) / 39 * 0.70 as heart_rate_term,
  least(greatest(rr - 12, 0), 7) / 7 * 0.06 as respiratory_rate_term,
  least(greatest(bt - 36, 0), 2) / 2 * 0.04 as body_temperature_term,
  least(greatest(98.5 - ox, 0), 4) / 4 * 0.06 as oxygen_saturation_term,
  least(greatest(sb - 115, 0), 25) / 25 * 0.04 as systolic_blood_pressure_term from x)
select record_id, round(least(greatest(0.10 + heart_rate_term + respiratory_rate_term + body_temperature_term
  + oxygen_saturation_term + systolic_blood_pressure_term, 0.01), 0.99), 4) as score,
  heart_rate_term, respiratory_rate_term, body_temperature_term, oxygen_saturation_term, systolic_blood_pressure_term
from t
"""

MODEL_LEADERBOARD_SQL = "with " + _BASE + "," + _metrics_sql("run_name") + """,
latest as (select run_name, arg_max(params, started_at) as params from model_runs group by run_name),
chosen as (select params from latest where run_name = 'baseline-forest')
select run_name, row_number() over (order by round(recall, 4) desc, round(precision, 4) desc, round(f1, 4) desc, run_name)
    as rank, round(recall, 4) as recall, round(precision, 4) as precision, round(f1, 4) as f1,
  coalesce(l.params['model_name'] = c.params['model_name'] and l.params['threshold'] = c.params['threshold']
    and l.params['feature_columns'] = c.params['feature_columns'], false) as same_setup
from metrics left join latest l using (run_name) cross join chosen c
"""

_RULED = ["heart_rate", "respiratory_rate", "body_temperature", "oxygen_saturation", "systolic_blood_pressure",
          "diastolic_blood_pressure", "age", "weight_kg", "height_m"]


def _outside(c: str) -> str:
    r = ("(select {b} from expectation_rules where suite = 'dataset_ranges' and column_name = '" + c
         + "' and expectation_type = 'expect_column_values_to_be_between' order by rule_id limit 1)")
    return (f"coalesce(not isnan(v.{c}) and (v.{c} < {r.format(b='min_value')} or v.{c} > {r.format(b='max_value')}), false)")


ROW_QUALITY_FLAGS_SQL = f"""
with t as (select coalesce((select any_value(value) from monitor_limits where scope = 'evaluation'
                            and limit_name = 'operating_threshold'), 0.5) as thr),
b as (select s.score_id, s.run_name, s.record_id, case when isnan(s.score) then null else s.score end as score,
             {CANONICAL_LABEL_SQL} as label, v.* exclude (record_id, risk_category)
      from scored_rows s left join vitals v using (record_id))
select score_id, run_name, record_id,
  ({" or ".join(f"{f} is null or isnan({f})" for f in specs.FEATURES)}) as missing_feature,
  ({" or ".join(_outside(c) for c in _RULED)}) as out_of_range,
  coalesce(label in ('high_risk', 'low_risk'), false) as label_allowed,
  coalesce(score >= (select thr from t), false) as predicted_positive,
  coalesce(label in ('high_risk', 'low_risk') and label = (case when score >= (select thr from t) then 'high_risk' else 'low_risk' end), false)
    as prediction_correct
from b v
"""

SCORE_RANKS_SQL = "with " + _BASE + """
select run_name, score_id, label, score as clean_score,
  rank() over (partition by run_name order by score) + (count(*) over (partition by run_name, score) - 1) / 2.0 as rank
from ev
"""
