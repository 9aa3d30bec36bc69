import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskqa.operators import challengers, incidents
from riskqa.sources.history import add_delivery


def test_an_hour_without_events_ends_an_incident(spark):
    rows = [("2026-03-01T00:10:00Z", 500, 10.0, "b"), ("2026-03-01T01:10:00Z", 500, 30.0, "a"), ("2026-03-01T03:10:00Z", 500, 5.0, None)]
    events = spark.createDataFrame(rows, "t string, status_code int, latency_ms double, owner string").withColumn("event_time", F.to_timestamp("t"))
    found = incidents.find_incidents(events, {"error_rate": 0.5, "latency": None}).orderBy("started_at").collect()
    assert [(r.signal, r.requests, r.peak, r.owner, r.ended_at - r.started_at) for r in found] == [
        ("error_rate", 2, 1.0, "a", dt.timedelta(hours=2)), ("error_rate", 1, 1.0, None, dt.timedelta(hours=1)),
    ]


def test_time_under_several_calls_is_taken_off_once(spark):
    ms = 1_000_000
    span = lambda i, parent, service, kind, a, b: ("t", "r", i, parent, service, kind, a * ms, b * ms)
    rows = [span("s", None, "api", 2, 0, 100), span("c1", "s", "api", 3, 10, 40), span("c2", "s", "api", 3, 20, 30),
            span("c3", "s", "api", 3, 35, 50), span("c4", "s", "api", 3, 90, 130), span("c4", "s", "api", 3, 90, 130)]
    spans = spark.createDataFrame(rows, "trace_id string, request_id string, span_id string, parent_span_id string, service string, kind int, start_ns long, end_ns long")
    row = incidents.explain_latency_rise(spans).first()
    assert (row.baseline_spans, row.current_spans, row.baseline_ms, row.rise_share) == (1, 0, 50.0, 0.0)


def test_a_clear_winner_is_better(spark):
    rows = [(run, i, i, "high_risk", 0.9 if run == "new" or i < 5 else 0.1) for run in ("old", "new") for i in range(20)]
    scored = spark.createDataFrame(rows, "run_name string, record_id long, score_id long, label string, clean_score double")
    row = challengers.compare_with_baseline(scored, 0.5, baseline="old").first()
    assert (row.pairs, row.both_right, row.challenger_only, row.statistic, row.verdict) == (20, 5, 15, 15.0, "better")


def test_deliveries_in_any_order_and_number_give_one_history(spark, tiny, tmp_path):
    events = spark.read.parquet(f"{tiny}/prediction_events.parquet")
    whole = add_delivery(events, str(tmp_path / "whole"))
    part = F.pmod(F.xxhash64("request_id"), F.lit(3))
    for delivery in (part > 0, part < 2, part < 2):
        history = add_delivery(events.filter(delivery), str(tmp_path / "parts"))
    text = lambda df: sorted(str(r) for r in df.withColumn("features", F.array_sort(F.map_entries("features"))).collect())
    assert text(history) == text(whole)
    assert len(text(whole)) == len(set(text(events.select(F.lit(None).alias("event_date"), "*"))))
    assert whole.filter("event_date != to_date(left(timestamp, 10))").count() == 0
