"""Streaming jobs over the table files: each runs its stream until the available input is consumed
(``availableNow``), then returns what the sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskqa.operators import models as M
from riskqa.operators import scoring
from riskqa.plans.diagnosis import incident_limits
from riskqa.plans.drift import baseline_profile
from riskqa.session import lasting_dir
from riskqa.sources.tables import ranges, read_table
from riskqa.streaming import jobs as S
from riskqa.streaming.common import file_stream, latest_batch, run

LABELS = {"job": "risk-serving", "environment": "prod"}


def table_files(data_dir: str, name: str) -> str:
    """A file-source path that matches exactly one table's files in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return file_stream(spark, table_files(data_dir, name), schema, max_files)


def stream_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw log as a stream into an event sink and a quarantine sink."""
    base = lasting_dir(spark, "stream_log_ingest", out_dir)
    run(S.stream_log_ingest(_stream(spark, data_dir, "event_log_lines"), f"{base}/events", f"{base}/quarantine",
                            f"{base}/checkpoint", LABELS))
    return spark.read.parquet(f"{base}/events")


def stream_running_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The service snapshot kept current over the prediction-log stream."""
    base = lasting_dir(spark, "stream_running_metrics", out_dir)
    run([S.stream_running_metrics(_stream(spark, data_dir, "prediction_events"), base, f"{base}/checkpoint")])
    return latest_batch(spark, f"{base}/snapshot")


def stream_span_emit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spans of each streamed prediction event, appended as events arrive."""
    base = lasting_dir(spark, "stream_span_emit", out_dir)
    run([S.stream_span_emit(_stream(spark, data_dir, "prediction_events"), f"{base}/spans", f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/spans")


def stream_input_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift of streamed valid requests against the frozen baseline profile."""
    base = lasting_dir(spark, "stream_input_drift", out_dir)
    profile = baseline_profile(spark, data_dir, out_dir=f"{base}/profile")
    run([S.stream_input_drift(_stream(spark, data_dir, "prediction_events"), profile, f"{base}/drift", f"{base}/checkpoint")])
    return latest_batch(spark, f"{base}/drift")


def stream_edge_latency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closed sliding windows of server latency p90 per edge over the span stream."""
    base = lasting_dir(spark, "stream_edge_latency", out_dir)
    run([S.stream_edge_latency(_stream(spark, data_dir, "spans"), f"{base}/latency", f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/latency")


def stream_request_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serving requests validated, scored and logged as events.

    Each micro-batch is scored with the newest model published under ``out_dir``, or by the component rule score while
    there is none.
    """
    base = lasting_dir(spark, "stream_request_scoring", out_dir)
    bounds = ranges(read_table(spark, data_dir, "expectation_rules"), "serving_bounds")
    models = lasting_dir(spark, "models", out_dir)

    def score(rows: DataFrame) -> DataFrame:
        model = M.newest_model(spark, models)
        return M.predict(model, rows).drop("prediction") if model else scoring.component_score(rows)

    contracts = f"{data_dir.rstrip('/')}/model_contracts.parquet"
    run([S.stream_request_scoring(_stream(spark, data_dir, "serving_requests"), contracts, bounds, score,
                                  f"{base}/events", f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/events").drop("batch_id")


def stream_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Incidents kept current over the prediction-log stream, with a notice whenever one opens or closes."""
    base = lasting_dir(spark, "stream_incidents", out_dir)
    events = _stream(spark, data_dir, "prediction_events", max_files)
    run([S.stream_incidents(events, incident_limits(spark, data_dir), base, f"{base}/checkpoint")])
    return latest_batch(spark, f"{base}/incidents").drop("open")
