"""Serving-request jobs: validation, quarantine, correlation ids, contract skew and response audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import requests as R
from riskqa.session import job_output_dir
from riskqa.sources.tables import ranges, read_table, spread


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving requests spread over the cluster before per-row JSON parsing."""
    return spread(read_table(spark, data_dir, "serving_requests"))


def _serving_bounds(spark: SparkSession, data_dir: str) -> dict:
    return ranges(read_table(spark, data_dir, "expectation_rules"), "serving_bounds")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field errors per serving call and the status the service would return."""
    return R.validate_requests(_requests(spark, data_dir))


def quarantine_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted or rejected per call under parse errors and serving bounds; rejected calls are written
    to a quarantine table."""
    q = R.quarantine_requests(_requests(spark, data_dir), _serving_bounds(spark, data_dir))
    path = job_output_dir(spark, "request_quarantine", out_dir)
    q.filter(~F.col("accepted")).write.parquet(path)
    return q.select("call_id", "accepted", "failed_field", "error_category", "status_code")


def assign_correlation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request and trace ids per call from body, headers or a repeatable generated value."""
    out = R.assign_correlation_ids(_requests(spark, data_dir))
    return out.select("call_id", "request_id", "request_id_source", "trace_id")


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload feature keys audited against each model version's feature contract."""
    return R.serving_skew(_requests(spark, data_dir), read_table(spark, data_dir, "model_contracts"))


def audit_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per serving-contract check over the whole log; unanswered request ids are written out."""
    requests = _requests(spark, data_dir)
    ids = R.assign_correlation_ids(requests)
    checked = R.quarantine_requests(ids, _serving_bounds(spark, data_dir)).select(
        "call_id", "request_id", "request_id_source", "model_version", "accepted"
    )
    pairs = R.audit_pairs(checked, read_table(spark, data_dir, "prediction_events"),
                          read_table(spark, data_dir, "model_contracts"))
    path = job_output_dir(spark, "unanswered_requests", out_dir)
    pairs.filter(F.col("_answered").isNull()).select("call_id", "request_id").write.parquet(path)
    return R.audit_responses(pairs)


# Reference SQL (DuckDB) over views named after the tables.

_DEC = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _kind(f: str, bounds: bool) -> str:
    t = f"json_type(p, '$.{f}')"
    val = (f"(case when {t} in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(p, '$.{f}')::double "
           f"when {t} = 'VARCHAR' and regexp_matches(json_extract_string(p, '$.{f}'), '{_DEC}') "
           f"then trim(json_extract_string(p, '$.{f}'))::double end)")
    s = (f"case when not is_obj or {t} is null then 'missing' "
         f"when {val} is null then 'float_parsing' ")
    if bounds:
        s += (f"when {val} < (select min_value from b where column_name = '{f}') "
              f"or {val} > (select max_value from b where column_name = '{f}') then 'out_of_bounds' ")
    return s + "end"


_P = """
with r as (select *, case when json_valid(payload) then payload end as p from serving_requests),
r2 as (select *, coalesce(json_type(p) = 'OBJECT', false) as is_obj from r),
b as (select column_name, min_value, max_value from expectation_rules
      where suite = 'serving_bounds' and expectation_type = 'expect_column_values_to_be_between')
"""

VALIDATE_REQUESTS_SQL = _P + (
    ", k as (select call_id, list_filter(["
    + ", ".join(f"case when ({_kind(f, False)}) is not null then '{f}:' || ({_kind(f, False)}) end" for f in specs.FEATURES)
    + "], lambda x: x is not null) as errors from r2) "
    "select call_id, errors, case when len(errors) > 0 then 422 else 200 end as status_code from k"
)

QUARANTINE_REQUESTS_SQL = _P + (
    ", k as (select call_id, coalesce("
    + ", ".join(f"case when ({_kind(f, True)}) is not null then '{f}' end" for f in specs.FEATURES)
    + ") as failed_field from r2) "
    "select call_id, failed_field is null as accepted, failed_field, "
    "case when failed_field is not null then 'request_validation' end as error_category, "
    "case when failed_field is null then 200 else 422 end as status_code from k"
)

_BODY = r"""
with r as (select *, case when json_valid(payload) and json_type(payload) = 'OBJECT' then payload end as p from serving_requests),
x as (select call_id,
  case when regexp_replace(json_extract_string(p, '$.request_id'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> '' then json_extract_string(p, '$.request_id') end as br,
  case when regexp_replace(json_extract_string(p, '$.trace_id'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> '' then json_extract_string(p, '$.trace_id') end as bt,
  case when regexp_replace(header_request_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> '' then header_request_id end as hr,
  case when regexp_replace(header_trace_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> '' then header_trace_id end as ht
  from r)
"""

ASSIGN_CORRELATION_IDS_SQL = _BODY + """
select call_id, coalesce(br, hr, 'gen-' || call_id) as request_id,
  case when br is not null then 'body' when hr is not null then 'header' else 'generated' end as request_id_source,
  coalesce(bt, ht, 'trace-' || coalesce(br, hr, 'gen-' || call_id)) as trace_id
from x
"""

SERVING_SKEW_SQL = """
with r as (select call_id, model_version,
  list_filter(coalesce(case when json_valid(payload) and json_type(payload) = 'OBJECT' then json_keys(payload) end, []),
              lambda k: k not in ('request_id', 'trace_id')) as ks from serving_requests),
j as (select r.*, c.features as cf from r join model_contracts c using (model_version)),
d as (select call_id, model_version, list_filter(cf, lambda f: not list_contains(ks, f)) as missing_features,
  list_filter(ks, lambda k: not list_contains(cf, k)) as unexpected_features,
  list_filter(ks, lambda k: list_contains(cf, k)) = list_filter(cf, lambda f: list_contains(ks, f)) as same_order from j)
select *, len(missing_features) = 0 and len(unexpected_features) = 0 and same_order as passes from d
"""
