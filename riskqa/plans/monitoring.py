"""Prediction-log monitoring jobs: snapshots, deltas, buckets, failures, reports and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import monitor
from riskqa.sources.tables import limits, read_table


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log with its parsed event time and period."""
    return monitor.with_event_time(read_table(spark, data_dir, "prediction_events"))


def quality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service health per period (baseline, current, unknown)."""
    return monitor.quality_snapshot(prediction_log(spark, data_dir), by=["period"])


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-to-current snapshot deltas with alerts above the snapshot limits."""
    lim = limits(read_table(spark, data_dir, "monitor_limits"), "snapshot", specs.SNAPSHOT_LIMITS)
    return monitor.compare_snapshots(prediction_log(spark, data_dir), lim)


def score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and positive rate per period, with deltas."""
    return monitor.score_shift(prediction_log(spark, data_dir))


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of logged scores in five fixed buckets for all and valid events."""
    return monitor.score_buckets(prediction_log(spark, data_dir))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation failures per client, source system, failed field and owner."""
    return monitor.failure_breakdown(prediction_log(spark, data_dir))


def daily_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot per UTC day and model version."""
    return monitor.daily_version_health(prediction_log(spark, data_dir))


def metric_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative snapshot values at every hourly tick."""
    return monitor.metric_timeseries(prediction_log(spark, data_dir))


def failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five failed requests."""
    return monitor.failure_examples(prediction_log(spark, data_dir), k=5)


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last twenty events, oldest first."""
    return monitor.recent_events(prediction_log(spark, data_dir), k=20)


def failed_trace_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events sharing a trace with the first ten failed requests."""
    return monitor.failed_trace_context(prediction_log(spark, data_dir), n=10)


def evidence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and input-error evidence lines per event."""
    return monitor.evidence_lines(read_table(spark, data_dir, "prediction_events"))


# Reference SQL (DuckDB) over views named after the tables.

_EVENTS_CTE = """
with ev as (
  select *, try_cast("timestamp" as timestamptz) as event_time,
    case when try_cast("timestamp" as timestamptz) < timestamptz '2026-03-16 00:00:00+00' then 'baseline'
         when try_cast("timestamp" as timestamptz) >= timestamptz '2026-03-16 00:00:00+00' then 'current'
         else 'unknown' end as period,
    case when isnan(score) then null else score end as s
  from prediction_events)
"""

_SNAPSHOT_SELECT = """
  count(*) as request_count,
  count(*) filter (where status_code >= 400) as error_count,
  count(*) filter (where validation_failure) as validation_failure_count,
  coalesce(count(*) filter (where status_code >= 400) / nullif(count(*), 0), 0) as error_rate,
  coalesce(avg(latency_ms), 0) as average_latency_ms,
  count(*) filter (where prediction = 'high_risk') as high_risk_count,
  count(*) filter (where prediction = 'low_risk') as low_risk_count,
  coalesce(count(*) filter (where prediction = 'high_risk')
     / nullif(count(*) filter (where prediction in ('high_risk', 'low_risk')), 0), 0) as high_risk_rate,
  coalesce(avg(s), 0) as average_score,
  count(*) filter (where not validation_failure) as valid_request_count,
  count(*) filter (where not validation_failure and prediction = 'high_risk') as valid_high_risk_count,
  count(*) filter (where not validation_failure and prediction = 'low_risk') as valid_low_risk_count,
  coalesce(count(*) filter (where not validation_failure and prediction = 'high_risk')
     / nullif(count(*) filter (where not validation_failure and prediction in ('high_risk', 'low_risk')), 0), 0)
     as valid_high_risk_rate,
  coalesce(avg(s) filter (where not validation_failure), 0) as valid_average_score
"""

QUALITY_SNAPSHOT_SQL = _EVENTS_CTE + "select period," + _SNAPSHOT_SELECT + " from ev group by period"

SCORE_SHIFT_SQL = _EVENTS_CTE + """
, snap as (select period, coalesce(avg(s), 0) as m,
    coalesce(count(*) filter (where prediction = 'high_risk')
      / nullif(count(*) filter (where prediction in ('high_risk', 'low_risk')), 0), 0) as r
  from ev group by period),
b as (select coalesce((select m from snap where period = 'baseline'), 0) as m,
             coalesce((select r from snap where period = 'baseline'), 0) as r),
c as (select coalesce((select m from snap where period = 'current'), 0) as m,
             coalesce((select r from snap where period = 'current'), 0) as r)
select b.m as baseline_mean_score, c.m as current_mean_score, c.m - b.m as mean_score_delta,
       b.r as baseline_positive_rate, c.r as current_positive_rate, c.r - b.r as positive_rate_delta
from b, c
"""

SCORE_BUCKETS_SQL = _EVENTS_CTE + """
, grid as (select * from (values ('all'), ('valid')) sc(scope),
           (values (0, '0.0-0.2'), (1, '0.2-0.4'), (2, '0.4-0.6'), (3, '0.6-0.8'), (4, '0.8-1.0')) b(i, bucket)),
scored as (select case when s < 0.2 then 0 when s < 0.4 then 1 when s < 0.6 then 2 when s < 0.8 then 3 else 4 end as i,
                  validation_failure from ev where s is not null)
select g.scope, g.bucket,
  (select count(*) from scored x where x.i = g.i and (g.scope = 'all' or not x.validation_failure)) as count
from grid g
"""

FAILURE_BREAKDOWN_SQL = """
with f as (select * from prediction_events where validation_failure)
select client_id, source_system, failed_field, owner, count(*) as failures,
  count(*) / (select count(*) from f) as share,
  (select count(distinct failed_field) from f) as distinct_failed_fields
from f group by all
"""

DAILY_VERSION_HEALTH_SQL = _EVENTS_CTE + """
select cast(timezone('UTC', event_time) as date) as day, model_version,
  count(*) as request_count,
  count(*) filter (where status_code >= 400) as error_count,
  count(*) filter (where status_code >= 400) / count(*) as error_rate,
  coalesce(avg(latency_ms), 0) as average_latency_ms,
  coalesce(count(*) filter (where prediction = 'high_risk')
     / nullif(count(*) filter (where prediction in ('high_risk', 'low_risk')), 0), 0) as high_risk_rate,
  coalesce(avg(s), 0) as average_score
from ev where event_time is not null group by all
"""

FAILED_TRACE_CONTEXT_SQL = _EVENTS_CTE + """
, firsts as (select trace_id, min(event_time is null) as a from ev where validation_failure group by trace_id),
ordered as (select trace_id, row_number() over (order by event_time is null, event_time, request_id, trace_id) as rn
            from ev where validation_failure),
chosen as (select trace_id from ordered group by trace_id order by min(rn) limit 10)
select trace_id, request_id, "timestamp", status_code, validation_failure, prediction
from prediction_events where trace_id in (select trace_id from chosen)
"""

METRIC_TIMESERIES_SQL = _EVENTS_CTE + """
, t as (select * from ev where event_time is not null),
hours as (select unnest(range(floor(epoch(min(event_time)) / 3600)::bigint,
                              floor(epoch(max(event_time)) / 3600)::bigint + 1)) as h from t)
select to_timestamp((h + 1) * 3600) as tick,
  (select count(*) from t where epoch(event_time) < (h + 1) * 3600) as request_count,
  coalesce((select count(*) filter (where status_code >= 400) / nullif(count(*), 0) from t
            where epoch(event_time) < (h + 1) * 3600), 0) as error_rate,
  coalesce((select avg(latency_ms) from t where epoch(event_time) < (h + 1) * 3600), 0) as average_latency_ms,
  coalesce((select count(*) filter (where prediction = 'high_risk')
       / nullif(count(*) filter (where prediction in ('high_risk', 'low_risk')), 0) from t
       where epoch(event_time) < (h + 1) * 3600), 0) as high_risk_rate
from hours
"""

EVIDENCE_LINES_SQL = """
with e as (select *,
  case when request_id is null or request_id = '' then '-' else request_id end as r,
  case when trace_id is null or trace_id = '' then '-' else trace_id end as t,
  case when model_version is null or model_version = '' then '-' else model_version end as v,
  case when score is null then '-' else printf('%.4f', round(cast(score as decimal(24, 12)), 4)) end as sc,
  case when prediction is null or prediction = '' then '-' else prediction end as p,
  case when status_code is null then '-' else cast(status_code as varchar) end as c,
  case when failed_field is null or failed_field = '' then '-' else failed_field end as ff,
  case when error_category is null or error_category = '' then '-' else error_category end as ec,
  case when error_detail is null or error_detail = '' then '-' else error_detail end as ed,
  case when owner is null or owner = '' then '-' else owner end as ow
  from prediction_events)
select 'model' as kind, request_id,
  'request_id=' || r || ' trace_id=' || t || ' model_version=' || v || ' score=' || sc
  || ' prediction=' || p || ' status=' || c as line from e
union all
select 'input_error', request_id,
  'request_id=' || r || ' failed_field=' || ff || ' error_category=' || ec || ' error_detail=' || ed || ' owner=' || ow
from e where validation_failure
"""
