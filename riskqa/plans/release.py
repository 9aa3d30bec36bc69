"""Release-gating jobs: each starts from the scored rows, the prediction log and the
regression cases, and ends in a verdict per model version or for the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import monitor
from riskqa.operators import release as R
from riskqa.plans import drift as drift_jobs
from riskqa.plans.evaluation import operating_rates
from riskqa.sources.tables import limits, ranges, read_table


def _limits(spark: SparkSession, data_dir: str, scope: str, defaults: dict) -> dict:
    return limits(read_table(spark, data_dir, "monitor_limits"), scope, defaults)


def contract_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regression case checked against the serving bounds and its expected contract."""
    bounds = ranges(read_table(spark, data_dir, "expectation_rules"), "serving_bounds")
    return R.contract_regression(read_table(spark, data_dir, "regression_cases"), bounds)


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: precision, recall, error rate, latency and contract checks."""
    events = monitor.with_event_time(read_table(spark, data_dir, "prediction_events"))
    current = monitor.quality_snapshot(events.filter(F.col("period") == "current"), by=["model_version"])
    return R.release_checks(
        read_table(spark, data_dir, "model_contracts"),
        read_table(spark, data_dir, "model_runs"),
        operating_rates(spark, data_dir),
        current,
        contract_regression(spark, data_dir),
        _limits(spark, data_dir, "release", specs.RELEASE_LIMITS),
    )


def release_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: approve or hold, with failed checks and open risks."""
    return R.release_decision(release_checks(spark, data_dir))


def _signals(spark: SparkSession, data_dir: str):
    events = monitor.with_event_time(read_table(spark, data_dir, "prediction_events"))
    lim = _limits(spark, data_dir, "snapshot", specs.SNAPSHOT_LIMITS)
    flags = drift_jobs._drift(spark, data_dir)[2]
    return events, flags, monitor.score_shift(events), monitor.compare_snapshots(events, lim), lim


def issue_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely causes of a quality drop, with evidence, owner and next action."""
    events, flags, shift, deltas, lim = _signals(spark, data_dir)
    failed = events.filter((F.col("period") == "current") & (F.col("validation_failure") == F.lit(True)))
    first = failed.orderBy(F.col("event_time").asc(), F.col("request_id").asc()).limit(1).select("request_id")
    return R.issue_candidates(flags, shift, deltas, first, lim)


def release_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service sign-off checklist with completion rate and blocking statuses."""
    _, flags, shift, deltas, lim = _signals(spark, data_dir)
    return R.release_signoff(flags, shift, deltas, release_decision(spark, data_dir), lim)


# Reference SQL (DuckDB) over views named after the tables.

CONTRACT_REGRESSION_SQL = """
with c as (select case_type, expected_contract,
  coalesce(heart_rate between 20 and 240 and respiratory_rate between 4 and 80 and body_temperature between 30 and 45
    and oxygen_saturation between 50 and 100 and systolic_blood_pressure between 50 and 260
    and diastolic_blood_pressure between 30 and 180
    and not isnan(heart_rate) and not isnan(respiratory_rate) and not isnan(body_temperature) and not isnan(oxygen_saturation)
    and not isnan(systolic_blood_pressure) and not isnan(diastolic_blood_pressure), false) as accepted from regression_cases),
m as (select case_type, accepted = (expected_contract = 'pass') as matched from c)
select case_type, count(*) as cases, count(*) filter (where matched) as matched, bool_and(matched) as all_match,
  (select bool_and(matched) from m) as contract_ok from m group by 1
"""


def _release_checks_sql() -> str:
    from riskqa.plans.evaluation import EVALUATE_RUNS_SQL

    return (
        "with er as (" + EVALUATE_RUNS_SQL + "),\n"
        "cr as (" + CONTRACT_REGRESSION_SQL + """),
vr as (select tags['model_version'] as model_version, arg_max(run_name, started_at) as run_name from model_runs
       where tags['model_version'] is not null group by 1),
ev as (select * from prediction_events where try_cast("timestamp" as timestamptz) >= timestamptz '2026-03-16 00:00:00+00'),
snap as (select model_version, count(*) filter (where status_code >= 400) / count(*) as error_rate, avg(latency_ms) as lat
         from ev group by 1),
b as (select c.model_version, er.precision, er.recall, coalesce(s.error_rate, 0) as error_rate, coalesce(s.lat, 0) as lat,
      (select bool_and(contract_ok) from cr) as ok
      from model_contracts c left join vr using (model_version) left join er using (run_name) left join snap s using (model_version))
select model_version, 'precision' as "check", 1 as seq, precision as observed, '>= 0.6' as criterion, coalesce(precision >= 0.6, false) as passed from b
union all select model_version, 'recall', 2, recall, '>= 0.6', coalesce(recall >= 0.6, false) from b
union all select model_version, 'error_rate', 3, error_rate, '<= 0.05', error_rate <= 0.05 from b
union all select model_version, 'latency', 4, lat, '<= 250.0', lat <= 250 from b
union all select model_version, 'contract', 5, case when ok then 1.0 else 0.0 end, '== 1', ok from b
"""
    )


RELEASE_CHECKS_SQL = _release_checks_sql()

RELEASE_DECISION_SQL = (
    "with rc as (" + RELEASE_CHECKS_SQL + """)
select model_version,
  -- The live check is unknown, which is always an open risk, so no version is approved.
  'conditional_hold' as decision,
  coalesce(list("check" order by seq) filter (where not passed), []) as failed_checks, ['live_check_unverified'] as open_risks
from rc group by 1
"""
)
