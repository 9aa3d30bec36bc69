"""Data-quality jobs over the raw vitals extract and its expectation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskqa.operators import quality as Q
from riskqa.operators import rules
from riskqa.session import job_output_dir
from riskqa.sources.tables import ranges, read_table, read_vitals, suite_rules


def _rules(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "expectation_rules")


def _dataset_ranges(spark: SparkSession, data_dir: str) -> dict:
    return ranges(_rules(spark, data_dir), "dataset_ranges")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, missing count and share, exact distinct count."""
    return Q.column_profile(read_vitals(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """column_profile with HyperLogLog distinct counts, in a single aggregate."""
    return Q.column_profile(read_vitals(spark, data_dir), approx=True)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics and exact quartiles of each double column."""
    return Q.numeric_profile(read_vitals(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric_profile with approximate quartiles."""
    return Q.numeric_profile(read_vitals(spark, data_dir), approx=True).drop("stddev")


def feature_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: nulls before/after coercion, min, median, max and status."""
    return Q.feature_readiness(read_vitals(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the dataset ranges, per ruled column."""
    return Q.range_check(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def feature_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: observed min and max, missing and out-of-range counts beside the dataset range."""
    return Q.feature_range_profile(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def range_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range violations per ruled column with status, plus totals."""
    return Q.range_gate(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def range_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range violations per column and lenient label."""
    return Q.range_label_impact(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def label_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical label counts and positive rate."""
    return Q.label_support(read_vitals(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each raw label text."""
    return Q.value_distribution(read_vitals(spark, data_dir))


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-to-canonical label pairs with counts."""
    return Q.label_transitions(read_vitals(spark, data_dir))


def label_basis_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label counts beside canonical labels and an evaluation-readiness flag."""
    return Q.label_basis_check(read_vitals(spark, data_dir))


def label_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient label support gate."""
    return Q.label_gate(read_vitals(spark, data_dir))


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and content status of each required column."""
    return Q.schema_gate(read_vitals(spark, data_dir))


def missing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per required column with status and overall verdict."""
    return Q.missing_gate(read_vitals(spark, data_dir))


def missing_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix among rows missing a required value."""
    return Q.missing_label_impact(read_vitals(spark, data_dir))


def readiness_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four gates and the dataset readiness decision."""
    return Q.readiness_decision(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row readiness report of the raw vitals."""
    return Q.dataset_quality_report(read_vitals(spark, data_dir))


def expectation_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every expectation rule's result, written as a table and read back."""
    rules = suite_rules(_rules(spark, data_dir))
    result = Q.expectation_results(read_vitals(spark, data_dir), rules)
    path = job_output_dir(spark, "expectation_results", out_dir)
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def suite_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail counts and evaluation decision per suite."""
    rules = suite_rules(_rules(spark, data_dir))
    return Q.suite_decision(Q.expectation_results(read_vitals(spark, data_dir), rules))


def unexpected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five offending values for each failed rule."""
    rules = suite_rules(_rules(spark, data_dir))
    return Q.unexpected_samples(read_vitals(spark, data_dir), rules)


def suggest_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that all raw vitals obey: filled columns, value sets, keys and dependencies between columns."""
    return rules.suggest_expectations(read_table(spark, data_dir, "vitals"))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, type, missing share, first sample and range rule of every column."""
    return Q.column_catalog(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


def dataset_quality_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-versus-current data quality with a review flag."""
    return Q.dataset_quality_delta(read_vitals(spark, data_dir), _dataset_ranges(spark, data_dir))


# Reference SQL (DuckDB) over views named after the tables.

_STRIP = r"regexp_replace({x}, '^[\s\pZ\x{{0085}}]+|[\s\pZ\x{{0085}}]+$', '', 'g')"


def _canon(x: str) -> str:
    s = _STRIP.format(x=x)
    return (
        f"(case when {x} is null or lower({s}) in ('', 'nan', 'none', '<na>') then null "
        f"when {s} in ('High Risk', 'high_risk') then 'high_risk' "
        f"when {s} in ('Low Risk', 'low_risk') then 'low_risk' else 'invalid' end)"
    )


def _lenient(x: str) -> str:
    s = "lower(" + _STRIP.format(x=x) + ")"
    return (
        f"(case when {x} is null then 'nan' "
        f"when {s} in ('high risk', 'high_risk', 'positive', '1') then 'high_risk' "
        f"when {s} in ('low risk', 'low_risk', 'negative', '0') then 'low_risk' else {s} end)"
    )


LABEL_SUPPORT_SQL = f"""
with v as (select {_canon('risk_category')} as c from vitals)
select count(*) filter (where c = 'high_risk') as positive, count(*) filter (where c = 'low_risk') as negative,
  count(*) filter (where c = 'invalid') as invalid, count(*) filter (where c is null) as missing,
  coalesce(100.0 * count(*) filter (where c = 'high_risk')
    / nullif(count(*) filter (where c in ('high_risk', 'low_risk')), 0), 0) as positive_rate_pct
from v
"""

VALUE_DISTRIBUTION_SQL = """
select risk_category as label, count(*) as count, 100.0 * count(*) / (select count(*) from vitals) as pct
from vitals group by 1
"""

LABEL_TRANSITIONS_SQL = f"""
select risk_category as raw_label, {_canon('risk_category')} as canonical_label, count(*) as count,
  100.0 * count(*) / (select count(*) from vitals) as pct
from vitals group by 1, 2
"""

LABEL_BASIS_CHECK_SQL = f"""
with c as (select risk_category as raw_label, count(*) as count, {_canon('risk_category')} as canonical_label
           from vitals group by 1),
f as (select count(*) filter (where canonical_label = 'invalid') = 0
         and count(*) filter (where canonical_label is null) = 0
         and count(*) filter (where canonical_label = 'high_risk') > 0
         and count(*) filter (where canonical_label = 'low_risk') > 0 as ready from c)
select raw_label, count, canonical_label, ready from c, f
"""

_RANGES = """
r as (select column_name, min_value, max_value from expectation_rules
      where suite = 'dataset_ranges' and expectation_type = 'expect_column_values_to_be_between'),
long as (select record_id, risk_category, unnest(['heart_rate', 'respiratory_rate', 'body_temperature',
    'oxygen_saturation', 'systolic_blood_pressure', 'diastolic_blood_pressure', 'age', 'weight_kg', 'height_m']) as column_name,
    unnest([heart_rate, respiratory_rate, body_temperature, oxygen_saturation, systolic_blood_pressure,
    diastolic_blood_pressure, age, weight_kg, height_m]) as value from vitals)
"""

RANGE_CHECK_SQL = f"""
with {_RANGES}
select r.column_name, r.min_value, r.max_value,
  count(*) filter (where l.value is not null and not isnan(l.value) and (l.value < r.min_value or l.value > r.max_value)) as violations,
  100.0 * count(*) filter (where l.value is not null and not isnan(l.value) and (l.value < r.min_value or l.value > r.max_value))
    / (select count(*) from vitals) as violation_pct
from r join long l using (column_name) group by all
"""

RANGE_LABEL_IMPACT_SQL = f"""
with {_RANGES},
hits as (select l.column_name, {_lenient('l.risk_category')} as label, count(*) as violations
  from r join long l using (column_name)
  where l.value is not null and not isnan(l.value) and (l.value < r.min_value or l.value > r.max_value) group by all)
select * from hits
union all select 'none', 'none', 0 where not exists (select 1 from hits)
"""

LABEL_GATE_SQL = f"""
with c as (select {_lenient('risk_category')} as label, count(*) as n from vitals group by 1),
g as (select label, sum(n) as count from (select * from c union all select 'high_risk', 0 union all select 'low_risk', 0) group by 1),
t as (select sum(count) as total,
  max(case when (label not in ('high_risk', 'low_risk') and count > 0)
       or (label in ('high_risk', 'low_risk') and count < 30) then 1 else 0 end) as bad from g)
select label, count, coalesce(100.0 * count / nullif(total, 0), 0) as pct, label in ('high_risk', 'low_risk') as allowed,
  count >= 30 as enough_support, case when bad = 1 then 'fail' else 'pass' end as overall
from g, t
"""

DATASET_QUALITY_REPORT_SQL = f"""
with v as (select {_canon('risk_category')} as c from vitals)
select count(*) as row_count, 18 as column_count, []::varchar[] as absent_required, true as required_present,
  count(*) filter (where c = 'invalid') = 0 as no_invalid_label, count(*) filter (where c is null) = 0 as no_missing_label,
  count(*) filter (where c = 'high_risk') > 0 as has_positive,
  count(*) filter (where c = 'invalid') as invalid_labels, count(*) filter (where c is null) as missing_labels,
  count(*) filter (where c = 'invalid') = 0 and count(*) filter (where c is null) = 0
    and count(*) filter (where c = 'high_risk') > 0 as ready
from v
"""

_REQ_MISSING = r"""
 (patient_id is null) as m_patient_id, (heart_rate is null or isnan(heart_rate)) as m_heart_rate,
 (respiratory_rate is null or isnan(respiratory_rate)) as m_respiratory_rate,
 (body_temperature is null or isnan(body_temperature)) as m_body_temperature,
 (oxygen_saturation is null or isnan(oxygen_saturation)) as m_oxygen_saturation,
 (systolic_blood_pressure is null or isnan(systolic_blood_pressure)) as m_systolic_blood_pressure,
 (diastolic_blood_pressure is null or isnan(diastolic_blood_pressure)) as m_diastolic_blood_pressure,
 (timestamp is null or regexp_replace(timestamp, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') = '') as m_timestamp,
 (risk_category is null or regexp_replace(risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') = '') as m_label
"""

MISSING_GATE_SQL = f"""
with m as (select {_REQ_MISSING} from vitals),
c as (select unnest(['patient_id', 'heart_rate', 'respiratory_rate', 'body_temperature', 'oxygen_saturation',
   'systolic_blood_pressure', 'diastolic_blood_pressure', 'timestamp', 'label']) as column_name,
   unnest([count(*) filter (where m_patient_id), count(*) filter (where m_heart_rate),
   count(*) filter (where m_respiratory_rate), count(*) filter (where m_body_temperature),
   count(*) filter (where m_oxygen_saturation), count(*) filter (where m_systolic_blood_pressure),
   count(*) filter (where m_diastolic_blood_pressure), count(*) filter (where m_timestamp),
   count(*) filter (where m_label)]) as missing from m)
select column_name, missing, case when missing > 0 then 'review' else 'pass' end as status,
  case when (select missing from c where column_name = 'label') > 0 then 'fail'
       when (select max(missing) from c) > 0 then 'review' else 'pass' end as overall
from c
"""

MISSING_LABEL_IMPACT_SQL = f"""
with m as (select risk_category, {_REQ_MISSING} from vitals),
x as (select {_lenient('risk_category')} as label from m where m_patient_id or m_heart_rate or m_respiratory_rate
  or m_body_temperature or m_oxygen_saturation or m_systolic_blood_pressure or m_diastolic_blood_pressure
  or m_timestamp or m_label),
c as (select label, count(*) as count, 100.0 * count(*) / (select count(*) from x) as pct from x group by 1)
select * from c union all select 'none', 0, 0.0 where not exists (select 1 from c)
"""

_TS_OK = "try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) is not null"

SCHEMA_GATE_SQL = f"""
with a as (select
  coalesce(bool_or(patient_id is not null), false) as patient_id,
  coalesce(bool_or(heart_rate is not null and not isnan(heart_rate)), false) as heart_rate,
  coalesce(bool_or(respiratory_rate is not null and not isnan(respiratory_rate)), false) as respiratory_rate,
  coalesce(bool_or(body_temperature is not null and not isnan(body_temperature)), false) as body_temperature,
  coalesce(bool_or(oxygen_saturation is not null and not isnan(oxygen_saturation)), false) as oxygen_saturation,
  coalesce(bool_or(systolic_blood_pressure is not null and not isnan(systolic_blood_pressure)), false) as systolic_blood_pressure,
  coalesce(bool_or(diastolic_blood_pressure is not null and not isnan(diastolic_blood_pressure)), false) as diastolic_blood_pressure,
  coalesce(bool_or({_TS_OK}), false) as ts,
  coalesce(bool_and({_lenient('risk_category')} in ('high_risk', 'low_risk')), true) as label
  from vitals),
u as (select unnest(['patient_id', 'heart_rate', 'respiratory_rate', 'body_temperature', 'oxygen_saturation',
   'systolic_blood_pressure', 'diastolic_blood_pressure', 'timestamp', 'label']) as column_name,
   unnest([patient_id, heart_rate, respiratory_rate, body_temperature, oxygen_saturation, systolic_blood_pressure,
   diastolic_blood_pressure, ts, label]) as content_ok from a)
select column_name, true as present, content_ok, case when content_ok then 'pass' else 'fail' end as status from u
"""

EXPECTATION_RESULTS_SQL = f"""
with v as (select *, {_canon('risk_category')} as label from vitals),
n as (select count(*) as n from v),
u as (select rule_id,
  case expectation_type
    when 'expect_column_to_exist' then case when column_name in ('label', 'patient_id', 'record_id', 'heart_rate',
       'respiratory_rate', 'timestamp', 'body_temperature', 'oxygen_saturation', 'systolic_blood_pressure',
       'diastolic_blood_pressure', 'age', 'gender', 'weight_kg', 'height_m', 'derived_hrv', 'derived_pulse_pressure',
       'derived_bmi', 'derived_map') then 0 else 1 end
    when 'expect_column_values_to_not_be_null' then case column_name
       when 'label' then (select count(*) from v where label is null)
       when 'heart_rate' then (select count(*) from v where heart_rate is null or isnan(heart_rate))
       when 'oxygen_saturation' then (select count(*) from v where oxygen_saturation is null or isnan(oxygen_saturation))
       when 'patient_id' then (select count(*) from v where patient_id is null)
       else (select n from n) end
    when 'expect_column_values_to_be_in_set' then case column_name
       when 'label' then (select count(*) from v where label is not null and not list_contains(r.value_set, label))
       else (select n from n) end
    when 'expect_column_values_to_be_between' then case
       when min_value is null or max_value is null then (select n from n)
       when column_name = 'heart_rate' then (select count(*) from v where not isnan(heart_rate) and (heart_rate < min_value or heart_rate > max_value))
       when column_name = 'respiratory_rate' then (select count(*) from v where not isnan(respiratory_rate) and (respiratory_rate < min_value or respiratory_rate > max_value))
       when column_name = 'body_temperature' then (select count(*) from v where not isnan(body_temperature) and (body_temperature < min_value or body_temperature > max_value))
       when column_name = 'oxygen_saturation' then (select count(*) from v where not isnan(oxygen_saturation) and (oxygen_saturation < min_value or oxygen_saturation > max_value))
       when column_name = 'systolic_blood_pressure' then (select count(*) from v where not isnan(systolic_blood_pressure) and (systolic_blood_pressure < min_value or systolic_blood_pressure > max_value))
       when column_name = 'diastolic_blood_pressure' then (select count(*) from v where not isnan(diastolic_blood_pressure) and (diastolic_blood_pressure < min_value or diastolic_blood_pressure > max_value))
       when column_name = 'age' then (select count(*) from v where not isnan(age) and (age < min_value or age > max_value))
       when column_name = 'weight_kg' then (select count(*) from v where not isnan(weight_kg) and (weight_kg < min_value or weight_kg > max_value))
       when column_name = 'height_m' then (select count(*) from v where not isnan(height_m) and (height_m < min_value or height_m > max_value))
       else (select n from n) end
    else null end as u
  from expectation_rules r)
select r.rule_id, r.suite, r.expectation_type, r.column_name,
  case when r.expectation_type in ('expect_column_to_exist', 'expect_column_values_to_not_be_null',
     'expect_column_values_to_be_in_set', 'expect_column_values_to_be_between') then u.u = 0 else false end as success,
  u.u as unexpected_count,
  case when r.expectation_type = 'expect_column_to_exist' then 100.0 * u.u
       when u.u is null then null else coalesce(100.0 * u.u / nullif((select n from n), 0), 0) end as unexpected_ratio,
  coalesce(cast(u.u as varchar), 'unsupported') as observed_value, r.qa_reason
from expectation_rules r join u using (rule_id)
"""

SUITE_DECISION_SQL = f"""
with e as ({EXPECTATION_RESULTS_SQL})
select suite, count(*) filter (where success) as passed, count(*) filter (where not success) as failed,
  coalesce(list_sort(list(rule_id) filter (where not success)), []) as failed_rules,
  case when bool_or(not success and column_name = 'label') then 'hold_evaluation'
       when bool_or(not success) then 'conditional_evaluation' else 'evaluation_ready' end as decision
from e group by suite
"""

COLUMN_PROFILE_SQL = """
with long as (
  select unnest(['record_id', 'patient_id', 'heart_rate', 'respiratory_rate', 'timestamp', 'body_temperature',
    'oxygen_saturation', 'systolic_blood_pressure', 'diastolic_blood_pressure', 'age', 'gender', 'weight_kg', 'height_m',
    'derived_hrv', 'derived_pulse_pressure', 'derived_bmi', 'derived_map', 'label']) as column_name,
  unnest(['bigint', 'bigint', 'double', 'double', 'string', 'double', 'double', 'double', 'double', 'double', 'string',
    'double', 'double', 'double', 'double', 'double', 'double', 'string']) as type,
  unnest([record_id::varchar, patient_id::varchar, case when isnan(heart_rate) then null else heart_rate::varchar end,
    case when isnan(respiratory_rate) then null else respiratory_rate::varchar end, timestamp,
    case when isnan(body_temperature) then null else body_temperature::varchar end,
    case when isnan(oxygen_saturation) then null else oxygen_saturation::varchar end,
    case when isnan(systolic_blood_pressure) then null else systolic_blood_pressure::varchar end,
    case when isnan(diastolic_blood_pressure) then null else diastolic_blood_pressure::varchar end,
    case when isnan(age) then null else age::varchar end, gender,
    case when isnan(weight_kg) then null else weight_kg::varchar end,
    case when isnan(height_m) then null else height_m::varchar end,
    case when isnan(derived_hrv) then null else derived_hrv::varchar end,
    case when isnan(derived_pulse_pressure) then null else derived_pulse_pressure::varchar end,
    case when isnan(derived_bmi) then null else derived_bmi::varchar end,
    case when isnan(derived_map) then null else derived_map::varchar end, risk_category]) as value
  from vitals)
select column_name, type, count(*) filter (where value is null) as missing,
  coalesce(100.0 * count(*) filter (where value is null) / nullif(count(*), 0), 0) as missing_pct,
  count(distinct value) as distinct
from long group by all
"""

_DOUBLES = ["heart_rate", "respiratory_rate", "body_temperature", "oxygen_saturation", "systolic_blood_pressure",
            "diastolic_blood_pressure", "age", "weight_kg", "height_m", "derived_hrv", "derived_pulse_pressure",
            "derived_bmi", "derived_map"]

NUMERIC_PROFILE_SQL = (
    "with long as (select unnest(["
    + ", ".join(f"'{c}'" for c in _DOUBLES)
    + "]) as column_name, unnest(["
    + ", ".join(f"case when isnan({c}) then null else {c} end" for c in _DOUBLES)
    + """]) as value from vitals)
select column_name, count(value) as count, count(*) - count(value) as missing, avg(value) as mean,
  stddev_samp(value) as stddev, min(value) as min, quantile_cont(value, 0.25) as p25, quantile_cont(value, 0.5) as p50,
  quantile_cont(value, 0.75) as p75, max(value) as max
from long group by all
"""
)

FEATURE_READINESS_SQL = (
    "with long as (select unnest(["
    + ", ".join(f"'{c}'" for c in _DOUBLES[:6])
    + "]) as feature, unnest(["
    + ", ".join(_DOUBLES[:6])
    + """]) as raw from vitals)
select feature, count(*) filter (where raw is null) as nulls_raw, count(*) filter (where raw is null or isnan(raw)) as nulls_coerced,
  min(raw) filter (where not isnan(raw)) as min, quantile_cont(raw, 0.5) filter (where not isnan(raw)) as median,
  max(raw) filter (where not isnan(raw)) as max,
  case when count(*) filter (where raw is null or isnan(raw)) > 0 then 'review' else 'pass' end as status
from long group by all
"""
)

FEATURE_RANGE_PROFILE_SQL = (
    "with long as (select unnest(["
    + ", ".join(f"'{c}'" for c in _DOUBLES[:6])
    + "]) as feature, unnest(["
    + ", ".join(_DOUBLES[:6])
    + """]) as raw from vitals),
r as (select column_name as feature, min_value, max_value from expectation_rules
      where suite = 'dataset_ranges' and expectation_type = 'expect_column_values_to_be_between'
      qualify row_number() over (partition by column_name order by rule_id) = 1),
v as (select feature, case when isnan(raw) then null else raw end as value from long)
select v.feature, round(min(value), 4) as observed_min, round(max(value), 4) as observed_max,
  count(*) filter (where value is null) as missing_count,
  count(*) filter (where value < r.min_value or value > r.max_value) as out_of_range_count,
  any_value(r.min_value) as valid_min, any_value(r.max_value) as valid_max
from v left join r using (feature) group by v.feature
"""
)
