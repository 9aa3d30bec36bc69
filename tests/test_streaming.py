"""Streams over tables landed as several files in two phases, with a restart in between,
compared with the batch operators over the whole table."""

import os

import pytest
from pyspark.sql import functions as F

from riskqa.streaming import jobs as S
from riskqa.streaming.common import file_stream, latest_batch, run
from tests.oracle import spark_rows


def _land(spark, src, folder, key, parts=4):
    """Write the table as two halves (by key) of ``parts`` files each; return (first, second) writers."""
    df = spark.read.parquet(src)
    cut = df.approxQuantile(key, [0.5], 0.0)[0]

    def first():
        df.filter(F.col(key) <= cut).repartition(parts).write.mode("append").parquet(folder)

    def second():
        df.filter(F.col(key) > cut).repartition(parts).write.mode("append").parquet(folder)

    return df.schema, first, second


def _two_phase(spark, tmp_path, table, key, start):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{table}.parquet")
    land = str(tmp_path / "land")
    schema, first, second = _land(spark, src, land, key)
    first()
    run(start(file_stream(spark, land, schema, max_files=1)))
    second()
    run(start(file_stream(spark, land, schema, max_files=1)))


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


def test_log_ingest_restart(spark, sf001, tmp_path):
    from riskqa.plans.logs import ingest_prediction_log

    out, q, ck = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ck")
    _two_phase(spark, tmp_path, "event_log_lines", "line_id",
               lambda s: S.stream_log_ingest(s, out, q, ck, {"job": "risk-serving", "environment": "prod"}))
    got = spark.read.parquet(out)
    assert got.count() == got.select("line_id").distinct().count()
    want = ingest_prediction_log(spark, sf001, out_dir=str(tmp_path / "batch")).select(*S.INGEST_COLUMNS).withColumns(
        {"label_job": F.lit("risk-serving"), "label_environment": F.lit("prod")})
    _same(got, want)


def test_running_metrics_restart(spark, sf001, tmp_path):
    from riskqa.plans.monitoring import prediction_log
    from riskqa.operators import monitor

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _two_phase(spark, tmp_path, "prediction_events", "latency_ms", lambda s: [S.stream_running_metrics(s, out, ck)])
    got = latest_batch(spark, f"{out}/snapshot")
    want = monitor.quality_snapshot(prediction_log(spark, sf001))
    ga, wa = got.first().asDict(), want.first().asDict()
    for k, v in wa.items():
        assert ga[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k
    buckets = latest_batch(spark, f"{out}/buckets")
    _same(buckets, monitor.score_buckets(prediction_log(spark, sf001)))


def test_span_emit_restart(spark, sf001, tmp_path):
    from riskqa.plans.tracing import events_to_spans

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _two_phase(spark, tmp_path, "prediction_events", "latency_ms", lambda s: [S.stream_span_emit(s, out, ck)])
    _same(spark.read.parquet(out), events_to_spans(spark, sf001))


def test_input_drift_restart(spark, sf001, tmp_path):
    from riskqa.plans.drift import baseline_profile, drift_against_profile

    profile = baseline_profile(spark, sf001, out_dir=str(tmp_path / "profile"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _two_phase(spark, tmp_path, "prediction_events", "latency_ms", lambda s: [S.stream_input_drift(s, profile, out, ck)])
    got = latest_batch(spark, out)
    want = drift_against_profile(spark, sf001)
    g = {(r.feature, r.bin): (r["count"], r.mean_delta) for r in got.collect()}
    w = {(r.feature, r.bin): (r["count"], r.mean_delta) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][1] == pytest.approx(w[k][1], abs=1e-9)


def _land_in_arrival_order(spark, src, folder, chunks=8):
    """Writers that land the table in its row (arrival) order, one file per contiguous chunk."""
    df = spark.read.parquet(src).withColumn("_arrival", F.monotonically_increasing_id())
    cuts = df.approxQuantile("_arrival", [i / chunks for i in range(1, chunks)], 0.0)
    bounds = [None, *cuts, None]

    def writer(lo, hi):
        def write():
            part = df
            if lo is not None:
                part = part.filter(F.col("_arrival") > lo)
            if hi is not None:
                part = part.filter(F.col("_arrival") <= hi)
            part.drop("_arrival").coalesce(1).write.mode("append").parquet(folder)
        return write

    return [writer(bounds[i], bounds[i + 1]) for i in range(chunks)]


def test_edge_latency_closed_windows_match_batch(spark, sf001, tmp_path):
    from riskqa.plans.tracing import edge_latency_quantile

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "spans.parquet")
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.read.parquet(src).schema
    writers = _land_in_arrival_order(spark, src, land)
    half = len(writers) // 2
    for phase in (writers[:half], writers[half:]):
        for write in phase:
            write()
        run([S.stream_edge_latency(file_stream(spark, land, schema, max_files=1), out, ck, lateness="1 hour")])
    got = spark.read.parquet(out)
    rows = got.collect()
    assert rows
    assert got.count() == got.select("edge", "window_start").distinct().count()

    # Windows the final watermark has closed: they end before the latest span start less the lateness bound.
    spans = spark.read.parquet(src)
    last = spans.groupBy("kind").agg(F.max("start_ns").alias("m")).agg(F.min("m")).first()[0]
    watermark = F.timestamp_micros(F.lit(last // 1000)) - F.expr("interval 1 hour")
    batch = edge_latency_quantile(spark, sf001)
    closed = {(r.edge, r.window_start): (r.spans, r.p90_ms) for r in batch.filter(F.col("window_end") <= watermark).collect()}
    emitted = {(r.edge, r.window_start): (r.spans, r.p90_ms) for r in rows}
    # No window appears that the batch result lacks, and none holds more spans than it.
    allw = {(r.edge, r.window_start): r.spans for r in batch.collect()}
    assert all(k in allw and emitted[k][0] <= allw[k] for k in emitted)
    matched = sum(1 for k, (n, p90) in closed.items() if k in emitted and emitted[k][0] == n
                  and emitted[k][1] == pytest.approx(p90))
    # Spans that arrive later than the lateness bound may be dropped; nearly all closed windows agree.
    assert matched >= 0.95 * len(closed)


def test_request_scoring_logs_every_call(spark, sf001, tmp_path):
    from riskqa.plans.serving import quarantine_requests
    from riskqa.plans.streams import stream_request_scoring

    events = stream_request_scoring(spark, sf001, out_dir=str(tmp_path))
    q = quarantine_requests(spark, sf001, out_dir=str(tmp_path / "q"))
    assert events.count() == q.count() == events.select("call_id").distinct().count()
    joined = events.join(q.select("call_id", "accepted"), "call_id")
    assert joined.filter("accepted and status_code = 200 and (score >= threshold) != (prediction = 'high_risk')").count() == 0
    assert joined.filter("not accepted and (status_code != 422 or score is not null)").count() == 0
