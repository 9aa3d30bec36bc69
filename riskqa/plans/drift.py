"""Drift jobs: vitals baseline versus current, a frozen baseline profile, and logged requests against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import drift as D
from riskqa.operators import joint_drift, monitor
from riskqa.operators.quality import with_record_period
from riskqa.session import job_output_dir, lasting_dir
from riskqa.sources.metric_text import write_metric_text
from riskqa.sources.tables import limits, read_table, read_vitals
from riskqa.sources.versions import newest, store


def vitals_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, feature, value) of the vitals features; rows with an unparsable time are left out."""
    v = with_record_period(read_vitals(spark, data_dir)).filter(F.col("period").isNotNull())
    return D.long_values(v.select("period", *specs.FEATURES))


def _drift_limits(spark: SparkSession, data_dir: str) -> dict:
    return limits(read_table(spark, data_dir, "monitor_limits"), "drift", specs.DRIFT_LIMITS)


def feature_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: baseline and current means, delta and relative shift."""
    return D.feature_mean_shift(vitals_values(spark, data_dir)).drop("_order")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width bins over the combined range, with counts per side."""
    return D.feature_histograms(vitals_values(spark, data_dir)).drop("_order")


def _drift(spark: SparkSession, data_dir: str):
    long = vitals_values(spark, data_dir)
    shift = D.feature_mean_shift(long)
    hist = D.feature_histograms(long)
    lim = _drift_limits(spark, data_dir)
    flags = D.detect_input_drift(shift, hist, lim["mean_shift_ratio"], lim["histogram_distance"])
    return shift, hist, flags


def detect_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: mean-shift ratio, histogram distance and the shifted flag."""
    return _drift(spark, data_dir)[2].drop("_order")


def detect_joint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two vital signs, whether they go together in another way than before, whatever each does on its own."""
    sided = with_record_period(read_vitals(spark, data_dir)).withColumn("side", F.col("period"))
    return joint_drift.detect_joint_drift(sided.select("record_id", "side", *specs.FEATURES))


def baseline_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A frozen per-feature profile of the baseline vitals, stored as a table for later drift jobs."""
    profile = D.baseline_profile(vitals_values(spark, data_dir))
    return newest(store(profile, lasting_dir(spark, "baseline_profile", out_dir)))


def drift_against_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logged requests against the frozen baseline profile: mean delta and frozen-bin counts."""
    profile = baseline_profile(spark, data_dir)
    values = D.request_feature_values(read_table(spark, data_dir, "prediction_events"))
    return D.drift_against_profile(values, profile)


def export_drift_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift metric samples (score and positive-rate deltas; mean delta and histograms of shifted
    features only), also written as metric text."""
    shift, hist, flags = _drift(spark, data_dir)
    shifted = flags.filter("shifted").select("feature")
    s = monitor.score_shift(monitor.with_event_time(read_table(spark, data_dir, "prediction_events")))
    scalars = s.select(
        F.inline(F.array(
            F.struct(F.lit("score_delta").alias("metric"), F.col("mean_score_delta").alias("value")),
            F.struct(F.lit("positive_rate_delta").alias("metric"), F.col("positive_rate_delta").alias("value")),
        ))
    ).select("metric", F.create_map().cast("map<string,string>").alias("labels"), "value")
    means = shift.join(shifted, "feature", "left_semi").select(
        F.lit("feature_mean_delta").alias("metric"), F.create_map(F.lit("feature"), F.col("feature")).alias("labels"),
        F.col("delta").alias("value"),
    )
    bins = hist.join(shifted, "feature", "left_semi").select(
        "feature", "label",
        F.inline(F.array(
            F.struct(F.lit("baseline").alias("side"), F.col("baseline_count").cast("double").alias("value")),
            F.struct(F.lit("current").alias("side"), F.col("current_count").cast("double").alias("value")),
        )),
    ).select(
        F.lit("histogram_count").alias("metric"),
        F.create_map(F.lit("feature"), F.col("feature"), F.lit("bin"), F.col("label"), F.lit("side"), F.col("side")).alias("labels"),
        "value",
    )
    samples = scalars.unionByName(means).unionByName(bins)
    path = job_output_dir(spark, "drift_samples", out_dir)
    samples.write.parquet(path + "/table")
    stored = spark.read.parquet(path + "/table")
    write_metric_text(stored.withColumn("type", F.lit("gauge")), path + "/text")
    return stored


# Reference SQL (DuckDB) over views named after the tables.

_FEATS = list(specs.FEATURES)
_LONG = (
    "with v as (select *, case when try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) "
    "< timestamp '2026-03-16' then 'baseline' when try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) "
    ">= timestamp '2026-03-16' then 'current' end as side from vitals),"
    " long as (select side, unnest([" + ", ".join(f"'{f}'" for f in _FEATS) + "]) as feature, unnest(["
    + ", ".join(f"case when isnan({f}) then null else {f} end" for f in _FEATS)
    + "]) as value from v where side is not null),"
    " lv as (select * from long where value is not null),"
    " feats as (select unnest([" + ", ".join(f"'{f}'" for f in _FEATS) + "]) as feature)"
)

FEATURE_MEAN_SHIFT_SQL = _LONG + """,
m as (select f.feature, coalesce(avg(value) filter (where side = 'baseline'), 0) as baseline_mean,
  coalesce(avg(value) filter (where side = 'current'), 0) as current_mean from feats f left join lv using (feature) group by 1)
select feature, baseline_mean, current_mean, current_mean - baseline_mean as delta,
  case when baseline_mean = 0 then current_mean - baseline_mean else (current_mean - baseline_mean) / abs(baseline_mean) end as ratio
from m
"""

_HIST = """,
r as (select f.feature, min(value) as mn, max(value) as mx from feats f left join lv using (feature) group by 1),
e as (select feature, case when mn is null then 0.0 when mn = mx then mn - 0.5 else mn end as lo,
  case when mn is null then 5.0 when mn = mx then mx + 0.5 else mx end as hi from r),
edges as (select feature, [lo, lo + (hi - lo) * 0.2, lo + (hi - lo) * 0.4, lo + (hi - lo) * 0.6, lo + (hi - lo) * 0.8, hi] as ed from e),
b as (select l.feature, l.side, (case when value >= ed[2] then 1 else 0 end) + (case when value >= ed[3] then 1 else 0 end)
  + (case when value >= ed[4] then 1 else 0 end) + (case when value >= ed[5] then 1 else 0 end) as bin
  from lv l join edges using (feature)),
cells as (select feature, unnest(range(5)) as bin, ed from edges),
hist as (select c.feature, c.bin::int as bin,
  printf('%.2f', round(c.ed[c.bin + 1], 2)) || '~' || printf('%.2f', round(c.ed[c.bin + 2], 2)) as label,
  c.ed[c.bin + 1] as lower, c.ed[c.bin + 2] as upper,
  count(b.side) filter (where b.side = 'baseline') as baseline_count, count(b.side) filter (where b.side = 'current') as current_count
  from cells c left join b on b.feature = c.feature and b.bin = c.bin group by all)
"""

FEATURE_HISTOGRAMS_SQL = _LONG + _HIST + " select * from hist"

DETECT_INPUT_DRIFT_SQL = _LONG + _HIST + """,
m as (select f.feature, coalesce(avg(value) filter (where side = 'baseline'), 0) as bm,
  coalesce(avg(value) filter (where side = 'current'), 0) as cm from feats f left join lv using (feature) group by 1),
ra as (select feature, case when bm = 0 then cm - bm else (cm - bm) / abs(bm) end as ratio from m),
t as (select feature, sum(baseline_count) as bt, sum(current_count) as ct from hist group by 1),
d as (select h.feature, case when max(bt) > 0 and max(ct) > 0 then sum(abs(baseline_count / bt - current_count / ct)) / 2 else 0 end
  as distance from hist h join t using (feature) group by 1)
select feature, ratio, distance, abs(ratio) >= 0.1 or distance >= 0.25 as shifted from ra join d using (feature)
"""

BASELINE_PROFILE_SQL = _LONG + """,
b as (select * from lv where side = 'baseline'),
s as (select feature, avg(value) as mean, min(value) as lo, case when min(value) = max(value) then min(value) + 1 else max(value) end as hi
      from b group by 1),
edges as (select feature, mean, [lo, lo + (hi - lo) * 0.2, lo + (hi - lo) * 0.4, lo + (hi - lo) * 0.6, lo + (hi - lo) * 0.8, hi] as ed from s),
x as (select b.feature, (case when value >= ed[2] then 1 else 0 end) + (case when value >= ed[3] then 1 else 0 end)
  + (case when value >= ed[4] then 1 else 0 end) + (case when value >= ed[5] then 1 else 0 end) as bin from b join edges using (feature)),
cells as (select feature, mean, ed, unnest(range(5)) as bin from edges)
select c.feature, c.bin::int as bin, c.ed[c.bin + 1] as lower, c.ed[c.bin + 2] as upper, count(x.bin) as count, c.mean
from cells c left join x on x.feature = c.feature and x.bin = c.bin group by all
"""

DRIFT_AGAINST_PROFILE_SQL = (
    "with prof as (" + BASELINE_PROFILE_SQL.strip() + "),\n"
    + r"""pe as (select unnest(map_keys(features)) as feature, unnest(map_values(features)) as raw
       from prediction_events where not validation_failure),
vals as (select feature, trim(raw)::double as value from pe
         where regexp_matches(raw, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')),
fr as (select feature, first(mean) as mean, min(lower) as lo, max(upper) as hi, list(lower order by bin) as lows from prof group by 1),
x as (select v.feature, case when value < lo then -1 when value > hi then 5
   else (case when value >= lows[2] then 1 else 0 end) + (case when value >= lows[3] then 1 else 0 end)
     + (case when value >= lows[4] then 1 else 0 end) + (case when value >= lows[5] then 1 else 0 end) end as bin, value
   from vals v join fr using (feature)),
grid as (select feature, mean, unnest(range(-1, 6)) as bin from fr),
vm as (select feature, avg(value) as vmean from x group by 1)
select g.feature, g.bin::int as bin, count(x.bin) as count, coalesce(vm.vmean - g.mean, 0) as mean_delta
from grid g left join x on x.feature = g.feature and x.bin = g.bin left join vm on vm.feature = g.feature group by all
"""
)
