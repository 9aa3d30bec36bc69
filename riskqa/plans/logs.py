"""Log jobs: strict ingestion of raw JSONL lines, line search, and metric text export and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.times import parse_event_time
from riskqa.operators import monitor
from riskqa.session import job_output_dir
from riskqa.sources import eventlog, extracts, files
from riskqa.sources.metric_text import parse_metric_lines, write_metric_text
from riskqa.sources.tables import read_table, spread

INGEST_COLUMNS = [n for n, _ in specs.EVENT_FIELDS[:10]]


def ingest_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events from the raw log lines; invalid lines go to a quarantine table with a reason,
    valid events to an event table, which is read back."""
    parsed = eventlog.parse_event_lines(spread(read_table(spark, data_dir, "event_log_lines")))
    path = job_output_dir(spark, "ingested_events", out_dir)
    # One pass writes both tables: valid events and quarantined lines are partitions of one write.
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    both = parsed.withColumn("timestamp", parse_event_time(F.col("timestamp")))
    both = both.select("line_id", "file_name", "reason", *INGEST_COLUMNS, status.alias("status"))
    both.write.partitionBy("status").parquet(path)
    return spark.read.schema(both.schema).parquet(path).filter(F.col("status") == "valid").select("line_id", *INGEST_COLUMNS)


def load_raw_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archived text extracts of the vitals as one typed table; malformed lines go to a table of their own with a reason."""
    parsed = extracts.parse_extract_lines(read_table(spark, data_dir, "extract_lines"))
    path = job_output_dir(spark, "raw_extract", out_dir)
    marked = parsed.withColumn("malformed", F.col("reason").isNotNull())
    marked.write.partitionBy("malformed").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).filter("not malformed").drop("reason", "malformed")


def export_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole prediction log as JSON lines with null fields kept, for tools that read text
    logs, and read it back in the log's own schema."""
    events = read_table(spark, data_dir, "prediction_events")
    path = job_output_dir(spark, "prediction_log_jsonl", out_dir)
    files.write_events(events, path)
    return files.read_events(spark, path, events.schema)


def search_log_lines(spark: SparkSession, data_dir: str, client_id: str = "client-ward-01") -> DataFrame:
    """Failed-validation events of one client in the raw log lines."""
    lines = spread(read_table(spark, data_dir, "event_log_lines"))
    return eventlog.search_lines(lines, {"client_id": client_id}, {"validation_failure": True})


def metric_samples(events: DataFrame) -> DataFrame:
    """The whole log as typed metric samples: counters, gauges, prediction counts and score buckets."""
    snap = monitor.quality_snapshot(events)
    counters = [
        ("request_total", "request_count"),
        ("error_total", "error_count"),
        ("validation_failure_total", "validation_failure_count"),
        ("valid_request_total", "valid_request_count"),
    ]
    gauges = [
        ("latency_average_ms", F.round("average_latency_ms", 3)),
        ("high_risk_rate", F.round("high_risk_rate", 6)),
        ("score_average", F.round("average_score", 6)),
        ("valid_high_risk_rate", F.round("valid_high_risk_rate", 6)),
        ("valid_score_average", F.round("valid_average_score", 6)),
    ]
    empty = F.create_map().cast("map<string,string>")

    def sample(metric, kind, labels, value):
        return F.struct(F.lit(metric).alias("metric"), F.lit(kind).alias("type"), labels.alias("labels"), value.cast("double").alias("value"))

    structs = [sample(m, "counter", empty, F.col(c)) for m, c in counters]
    structs += [sample(m, "gauge", empty, v) for m, v in gauges]
    for pred, scope, col in [
        (specs.POSITIVE, "all", "high_risk_count"),
        (specs.NEGATIVE, "all", "low_risk_count"),
        (specs.POSITIVE, "valid", "valid_high_risk_count"),
        (specs.NEGATIVE, "valid", "valid_low_risk_count"),
    ]:
        structs.append(sample("prediction_count", "gauge",
                              F.create_map(F.lit("prediction"), F.lit(pred), F.lit("scope"), F.lit(scope)), F.col(col)))
    scalars = snap.select(F.inline(F.array(*structs)))
    buckets = monitor.score_buckets(events).select(
        F.lit("score_bucket_count").alias("metric"), F.lit("gauge").alias("type"),
        F.create_map(F.lit("bucket"), F.col("bucket"), F.lit("scope"), F.col("scope")).alias("labels"),
        F.col("count").cast("double").alias("value"),
    )
    return scalars.unionByName(buckets)


def export_metric_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed metric samples of the whole prediction log, also written in the text exposition format."""
    events = read_table(spark, data_dir, "prediction_events")
    samples = metric_samples(events)
    path = job_output_dir(spark, "metric_samples", out_dir)
    samples.write.parquet(path + "/table")
    stored = spark.read.schema(samples.schema).parquet(path + "/table")
    write_metric_text(stored, path + "/text")
    return stored


def load_metric_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived metric text dumps as a long table of samples."""
    parsed = parse_metric_lines(spread(read_table(spark, data_dir, "metric_lines")))
    return parsed.select("line_id", "scrape_id", "scraped_at", "job", "metric", "labels", "value")


# Reference SQL (DuckDB) over views named after the tables.

SEARCH_LOG_LINES_SQL = """
with l as (select line_id, line from event_log_lines where json_valid(line) and json_type(line) = 'OBJECT')
select line_id, json_extract_string(line, '$.request_id') as request_id, json_extract_string(line, '$.trace_id') as trace_id,
  json_extract_string(line, '$.failed_field') as failed_field
from l where json_type(line, '$.client_id') = 'VARCHAR' and json_extract_string(line, '$.client_id') = 'client-ward-01'
  and json_type(line, '$.validation_failure') = 'BOOLEAN' and json_extract(line, '$.validation_failure')::boolean
"""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_INGEST_TYPES = {
    "timestamp": "('VARCHAR')", "request_id": "('VARCHAR')", "trace_id": "('VARCHAR')", "model_version": "('VARCHAR')",
    "score": _NUM, "threshold": _NUM, "prediction": "('VARCHAR')", "latency_ms": _NUM,
    "status_code": "('BIGINT', 'UBIGINT')", "validation_failure": "('BOOLEAN')", "client_id": "('VARCHAR')",
    "source_system": "('VARCHAR')", "failed_field": "('VARCHAR')", "error_category": "('VARCHAR')",
    "error_detail": "('VARCHAR')", "owner": "('VARCHAR')",
}

INGEST_PREDICTION_LOG_SQL = (
    "with l as (select line_id, line from event_log_lines where trim(line) <> '' and json_valid(line) "
    "and json_type(line) = 'OBJECT'), ok as (select * from l where "
    "len(list_filter(json_keys(line), lambda k: k not in (" + ", ".join(f"'{k}'" for k in _INGEST_TYPES) + "))) = 0 and "
    + " and ".join(f"json_exists(line, '$.{k}')" for k in INGEST_COLUMNS) + " and "
    + " and ".join(f"coalesce(json_type(line, '$.{k}') in ('NULL', {t[1:-1]}), true)" for k, t in _INGEST_TYPES.items())
    + ") select line_id, try_cast(json_extract_string(line, '$.timestamp') as timestamptz) as timestamp, "
    "json_extract_string(line, '$.request_id') as request_id, json_extract_string(line, '$.trace_id') as trace_id, "
    "json_extract_string(line, '$.model_version') as model_version, json_extract(line, '$.score')::double as score, "
    "json_extract(line, '$.threshold')::double as threshold, json_extract_string(line, '$.prediction') as prediction, "
    "json_extract(line, '$.latency_ms')::double as latency_ms, json_extract(line, '$.status_code')::int as status_code, "
    "json_extract(line, '$.validation_failure')::boolean as validation_failure from ok"
)

LOAD_METRIC_DUMPS_SQL = r"""
with k as (select * from metric_lines where trim(line, ' \t\n\r') <> '' and not starts_with(line, '#')),
s as (select *, strpos(line, ' ') > 0 as sp,
  case when strpos(line, ' ') > 0 then regexp_extract(line, '^(.*) ([^ ]*)$', 1) else line end as sample,
  case when strpos(line, ' ') > 0 then regexp_extract(line, '^(.*) ([^ ]*)$', 2) end as raw from k)
select line_id, scrape_id, scraped_at, job,
  case when sp and strpos(sample, '{') > 0 then split_part(sample, '{', 1) else sample end as metric,
  case when sp then map_from_entries(list_transform(
       regexp_extract_all(regexp_extract(sample, '\{(.*)\}', 1), '([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"'),
       lambda p: {'k': regexp_extract(p, '^([A-Za-z_][A-Za-z0-9_]*)=', 1), 'v': regexp_extract(p, '="(.*)"$', 1)}))
       else map([], []) end::map(varchar, varchar) as labels,
  case when regexp_matches(raw, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         or regexp_matches(lower(raw), '^[+-]?(inf|infinity|nan)$') then raw::double end as value
from s
"""

# The export is exact: every event comes back with every field as it was.
EXPORT_PREDICTION_LOG_SQL = "select * from prediction_events"
