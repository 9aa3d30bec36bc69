"""Trace jobs: span expansion of the prediction log, service edges, edge latency, waterfalls and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskqa.operators import critical_path, monitor, traces
from riskqa.sources.tables import read_table


def events_to_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server spans of every logged request and its three serving stages."""
    events = monitor.with_event_time(read_table(spark, data_dir, "prediction_events"))
    return traces.events_to_spans(events)


def service_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client -> server edges with request counts."""
    return traces.service_graph(read_table(spark, data_dir, "spans"))


def edge_latency_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p90 server latency per edge in sliding five-minute windows."""
    return traces.edge_latency_quantile(read_table(spark, data_dir, "spans"))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain of spans that sets each request's duration, with the time each span adds to it."""
    return critical_path.trace_critical_path(read_table(spark, data_dir, "spans"))


def trace_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall of every trace holding a server error."""
    return traces.trace_waterfall(read_table(spark, data_dir, "spans"))


def export_trace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested export document per trace."""
    return traces.export_trace_documents(read_table(spark, data_dir, "spans"))


# Reference SQL (DuckDB) over views named after the tables.

EVENTS_TO_SPANS_SQL = """
with e as (select trace_id as raw, request_id, epoch_ns(try_cast("timestamp" as timestamptz)) as t, latency_ms as l
           from prediction_events where try_cast("timestamp" as timestamptz) is not null),
s as (select *, unnest([
  {'c': 'POST /predict', 's': 'POST /predict', 'cs': 'caller', 'ss': 'serving', 'o': 0.0, 'd': l, 'h': 'predict', 'root': true},
  {'c': 'validate_payload', 's': 'validate_payload', 'cs': 'serving', 'ss': 'validator', 'o': 0.0, 'd': 8.0, 'h': 'validate_payload', 'root': false},
  {'c': 'score_model', 's': 'score_model', 'cs': 'serving', 'ss': 'model runtime', 'o': 10.0, 'd': greatest(5.0, l - 35), 'h': 'score_model', 'root': false},
  {'c': 'emit_observability', 's': 'emit_observability', 'cs': 'serving', 'ss': 'telemetry pipeline', 'o': greatest(20.0, l - 20), 'd': 12.0, 'h': 'emit_observability', 'root': false}
  ]) as st from e)
select left(sha256(raw), 32) as trace_id, left(sha256(raw || ':client:' || st.h), 16) as span_id,
  case when st.root then null else left(sha256(raw || ':server:predict'), 16) end as parent_span_id,
  request_id, st.cs as service, st.c as name, 3 as kind,
  t + round(st.o * 1000000)::bigint as start_ns, t + round((st.o + st.d) * 1000000)::bigint as end_ns from s
union all
select left(sha256(raw), 32), left(sha256(raw || ':server:' || st.h), 16), left(sha256(raw || ':client:' || st.h), 16),
  request_id, st.ss, st.s, 2, t + round(st.o * 1000000)::bigint, t + round((st.o + st.d) * 1000000)::bigint from s
"""

_PAIRS = """
with u as (select distinct * from spans),
p as (select c.service as client, s.service as server, s.start_ns, s.end_ns
      from u s join u c on s.kind = 2 and c.kind = 3 and s.trace_id = c.trace_id and s.request_id = c.request_id
      and s.parent_span_id = c.span_id)
"""

SERVICE_GRAPH_SQL = _PAIRS + """
select client || ' -> ' || server as edge, client, server, count(*) as request_count from p group by all
"""

EDGE_LATENCY_QUANTILE_SQL = _PAIRS + """
, w as (select client || ' -> ' || server as edge, (end_ns - start_ns) / 1e6 as latency_ms,
        floor(start_ns / 1000 / 60000000)::bigint as m from p where end_ns is not null),
x as (select edge, latency_ms, unnest(range(m - 4, m + 1)) as ws from w)
select edge, to_timestamp(ws * 60) as window_start, to_timestamp(ws * 60 + 300) as window_end, count(*) as spans,
  quantile_cont(latency_ms, 0.9) as p90_ms
from x group by all
"""

TRACE_WATERFALL_SQL = """
with u as (select distinct * from spans),
c as (select distinct trace_id from u where len(list_filter(attributes,
        lambda a: a.key = 'http.status_code' and a.int_value >= 500)) > 0)
select trace_id, row_number() over (partition by trace_id order by start_ns, span_id, end_ns nulls last, parent_span_id nulls first,
    service, name, kind) as seq, span_id, parent_span_id,
  service, name, (start_ns - min(start_ns) over (partition by trace_id)) / 1e6 as offset_ms,
  (end_ns - start_ns) / 1e6 as duration_ms
from u where trace_id in (select trace_id from c)
"""
