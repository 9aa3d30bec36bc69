"""Dataset preparation jobs over the raw vitals extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.labels import canonical_label, is_class
from riskqa.operators import prepare as P
from riskqa.session import lasting_dir, materialize, saved_rows
from riskqa.sources.tables import ranges, read_table
from riskqa.sources.versions import newest, store

DATASET_COLUMNS = ["dataset", "record_id", "patient_id", "timestamp", *specs.FEATURES, specs.LABEL]


def clean_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized vitals that pass the label, feature and dataset-range rules."""
    rules = read_table(spark, data_dir, "expectation_rules")
    std = P.standardize_dataset(read_table(spark, data_dir, "vitals"))
    return P.filter_valid_rows(std, ranges(rules, "dataset_ranges"))


def prepared_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five named splits of the cleaned vitals plus the degraded validation copy.

    Both orderings read their rows several times, so these are saved first: the vitals are parsed and cleaned once.
    """
    split = P.split_dataset(saved_rows(clean_vitals(spark, data_dir).select(*DATASET_COLUMNS[1:]), "clean_vitals"))
    degraded = P.degrade_dataset(saved_rows(split.filter(F.col("dataset") == "validation").drop("dataset"), "validation_rows"))
    return split.unionByName(P.stack_datasets({"validation_degraded": degraded})).select(*DATASET_COLUMNS)


def prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardize, clean and split the vitals; write each dataset as its own partition.

    Under one ``out_dir``, the datasets of the last call replace earlier ones for every reader of ``versions.newest``.
    """
    stored = store(prepared_splits(spark, data_dir), lasting_dir(spark, "datasets", out_dir), ("dataset",))
    return newest(stored).select(*DATASET_COLUMNS)


def build_regression_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release regression cases drawn from the holdout split of the cleaned vitals."""
    split = P.split_dataset(clean_vitals(spark, data_dir)).select(*DATASET_COLUMNS)
    holdout = split.filter(F.col("dataset") == "holdout").drop("dataset")
    return P.regression_cases(materialize(holdout))


def degrade_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robustness copy of the raw vitals with planted faults by record_id position.

    The label is the canonical class where it has one (so it can be flipped);
    other label texts are kept as they are.
    """
    v = read_table(spark, data_dir, "vitals")
    canon = canonical_label(F.col(specs.RAW_LABEL))
    v = v.select("record_id", "heart_rate", "oxygen_saturation",
                 F.when(is_class(canon), canon).otherwise(F.col(specs.RAW_LABEL)).alias(specs.LABEL))
    return P.degrade_dataset(v)


def derive_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid request rows from the first 2000 vitals records."""
    out = P.derive_invalid_requests(read_table(spark, data_dir, "vitals"), n=2000)
    return out.select("record_id", "heart_rate", "oxygen_saturation", "respiratory_rate")


def perturb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals features with repeatable bounded noise, clamped to the serving bounds."""
    bounds = ranges(read_table(spark, data_dir, "expectation_rules"), "serving_bounds")
    out = P.perturb_features(read_table(spark, data_dir, "vitals"), bounds, seed=7)
    return out.select("record_id", "heart_rate", "oxygen_saturation")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train head and test tail of the vitals by record_id."""
    return P.ordered_split(read_table(spark, data_dir, "vitals").select("record_id")).select("record_id", "split")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Exactly n vitals records, repeatable by seed."""
    return P.sample_rows(read_table(spark, data_dir, "vitals").select("record_id"), n, seed)


def quantile_slice(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """n records with high heart rate and low oxygen, or the first n records when too few match."""
    v = read_table(spark, data_dir, "vitals").select("record_id", "heart_rate", "oxygen_saturation")
    return P.quantile_slice(v, n).select("record_id")


# Reference SQL (DuckDB) over views named after the tables.

_H = "left(sha256('{seed}:' || record_id::varchar), 13), record_id"

DEGRADE_DATASET_SQL = r"""
with v as (select record_id, heart_rate, oxygen_saturation,
  case when risk_category is null then null
       when regexp_replace(risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') in ('High Risk', 'high_risk') then 'high_risk'
       when regexp_replace(risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') in ('Low Risk', 'low_risk') then 'low_risk'
       else risk_category end as label,
  row_number() over (order by record_id) - 1 as p from vitals)
select record_id, case when p % 20 = 0 then null else heart_rate end as heart_rate,
  case when p % 25 = 0 then 135.0 else oxygen_saturation end as oxygen_saturation,
  case when p % 30 = 0 and label = 'high_risk' then 'low_risk' when p % 30 = 0 and label = 'low_risk' then 'high_risk'
       else label end as label
from v
"""

DERIVE_INVALID_REQUESTS_SQL = """
with h as (select record_id, heart_rate, oxygen_saturation, respiratory_rate, row_number() over (order by record_id) - 1 as p
           from vitals order by record_id limit 2000)
select record_id, case when p % 2 = 0 then null else heart_rate end as heart_rate,
  case when p % 2 = 1 then 135.0 else oxygen_saturation end as oxygen_saturation, respiratory_rate from h
"""

ORDERED_SPLIT_SQL = """
select record_id, case when row_number() over (order by record_id) <= greatest(4, floor(0.7 * count(*) over ()))
  then 'train' else 'test' end as split from vitals
"""

SAMPLE_ROWS_SQL = "select record_id from vitals order by " + _H.format(seed=42) + " limit 50000"

PERTURB_FEATURES_SQL = """
with b as (select column_name, min_value, max_value from expectation_rules where suite = 'serving_bounds'
           and expectation_type = 'expect_column_values_to_be_between'),
u as (select record_id, heart_rate, oxygen_saturation,
  ('0x' || left(sha256('7:' || record_id::varchar || ':heart_rate'), 13))::bigint / 4503599627370496.0 as uh,
  ('0x' || left(sha256('7:' || record_id::varchar || ':oxygen_saturation'), 13))::bigint / 4503599627370496.0 as uo
  from vitals)
select record_id,
  case when heart_rate is null or isnan(heart_rate) then null else round(least(greatest(heart_rate - 5 + 20 * uh, (select min_value from b where column_name = 'heart_rate')),
              (select max_value from b where column_name = 'heart_rate')), 2) end as heart_rate,
  case when oxygen_saturation is null or isnan(oxygen_saturation) then null else round(least(greatest(oxygen_saturation - 3 + 4 * uo, (select min_value from b where column_name = 'oxygen_saturation')),
              (select max_value from b where column_name = 'oxygen_saturation')), 2) end as oxygen_saturation
from u
"""

QUANTILE_SLICE_SQL = """
with q as (select quantile_cont(heart_rate, 0.55) filter (where not isnan(heart_rate)) as qh,
                  quantile_cont(oxygen_saturation, 0.45) filter (where not isnan(oxygen_saturation)) as ql from vitals),
m as (select v.record_id from vitals v, q where v.heart_rate >= q.qh and v.oxygen_saturation <= q.ql
      and not isnan(v.heart_rate) and not isnan(v.oxygen_saturation)),
c as (select count(*) as n from m)
select * from (select record_id from m order by """ + _H.format(seed=42) + """ limit 25) where (select n from c) >= 25
union all
select * from (select record_id from vitals order by record_id limit 25) where (select n from c) < 25
"""

_STD = r"""
std as (select record_id, patient_id,
  try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) as timestamp,
  case when isnan(heart_rate) then null else heart_rate end as heart_rate,
  case when isnan(respiratory_rate) then null else respiratory_rate end as respiratory_rate,
  case when isnan(body_temperature) then null else body_temperature end as body_temperature,
  case when isnan(oxygen_saturation) then null else oxygen_saturation end as oxygen_saturation,
  case when isnan(systolic_blood_pressure) then null else systolic_blood_pressure end as systolic_blood_pressure,
  case when isnan(diastolic_blood_pressure) then null else diastolic_blood_pressure end as diastolic_blood_pressure,
  age, weight_kg, height_m,
  case when regexp_replace(risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') in ('High Risk', 'high_risk') then 'high_risk'
       when regexp_replace(risk_category, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') in ('Low Risk', 'low_risk') then 'low_risk'
  end as label from vitals),
clean as (select * from std where label is not null and heart_rate between 1 and 250 and respiratory_rate between 1 and 80
  and body_temperature between 30 and 45 and oxygen_saturation between 0 and 100 and systolic_blood_pressure between 50 and 250
  and diastolic_blood_pressure between 30 and 150 and age between 0 and 120 and weight_kg between 1 and 300
  and height_m between 0.5 and 2.5),
ranked as (select *, row_number() over (order by """ + _H.format(seed=42) + """) - 1 as p, count(*) over () as n from clean),
split as (select *, case when p < floor(n * 0.10) then 'evaluation'
  when p < floor(n * 0.10) + floor(n * 0.15) then 'validation'
  when p < floor(n * 0.10) + floor(n * 0.15) + floor(n * 0.10) then 'test'
  when p < floor(n * 0.10) + floor(n * 0.15) + floor(n * 0.10) + floor(n * 0.10) then 'holdout' else 'train' end as dataset
  from ranked)
"""

PREPARE_DATASETS_SQL = "with " + _STD + """,
val as (select *, row_number() over (order by record_id) - 1 as q from split where dataset = 'validation')
select dataset, record_id, patient_id, timestamp, heart_rate, respiratory_rate, body_temperature, oxygen_saturation,
  systolic_blood_pressure, diastolic_blood_pressure, label from split
union all
select 'validation_degraded', record_id, patient_id, timestamp, case when q % 20 = 0 then null else heart_rate end,
  respiratory_rate, body_temperature, case when q % 25 = 0 then 135.0 else oxygen_saturation end,
  systolic_blood_pressure, diastolic_blood_pressure,
  case when q % 30 = 0 then (case when label = 'high_risk' then 'low_risk' else 'high_risk' end) else label end from val
"""

BUILD_REGRESSION_CASES_SQL = "with " + _STD + """,
h as (select * exclude (p, n, dataset), row_number() over (order by record_id) - 1 as hp from split where dataset = 'holdout'),
rest as (select * from h where hp >= 25),
q as (select quantile_cont(heart_rate, 0.55) as qh, quantile_cont(oxygen_saturation, 0.45) as ql from rest),
m as (select rest.* from rest, q where heart_rate >= qh and oxygen_saturation <= ql),
shifted as (select * from (select * from m order by """ + _H.format(seed=42) + """ limit 25) where (select count(*) from m) >= 25
  union all select * from (select * from rest order by record_id limit 25) where (select count(*) from m) < 25),
inv as (select *, row_number() over (order by record_id) - 1 as ip from (select * from h where hp >= 50 order by record_id limit 20)),
cases as (
  select 0 as part, record_id, patient_id, timestamp, heart_rate, respiratory_rate, body_temperature, oxygen_saturation,
    systolic_blood_pressure, diastolic_blood_pressure, label, 'holdout_valid' as case_type, 'pass' as expected_contract
  from h where hp < 25
  union all
  select 1, record_id, patient_id, timestamp, heart_rate, respiratory_rate, body_temperature, oxygen_saturation,
    systolic_blood_pressure, diastolic_blood_pressure, label, 'holdout_shifted', 'pass' from shifted
  union all
  select 2, record_id, null, null, case when ip % 2 = 0 then null else heart_rate end, respiratory_rate, body_temperature,
    case when ip % 2 = 1 then 135.0 else oxygen_saturation end, systolic_blood_pressure, diastolic_blood_pressure,
    label, 'invalid_input', 'fail' from inv)
select row_number() over (order by part, record_id) - 1 as case_id, * exclude (part) from cases
"""
