import os

import pytest

from riskqa.plans import drift as D
from riskqa.plans import logs as L
from tests.oracle import assert_same, duck

CASES = [
    ("feature_mean_shift", D.feature_mean_shift, D.FEATURE_MEAN_SHIFT_SQL),
    ("feature_histograms", D.feature_histograms, D.FEATURE_HISTOGRAMS_SQL),
    ("detect_input_drift", D.detect_input_drift, D.DETECT_INPUT_DRIFT_SQL),
    ("baseline_profile", D.baseline_profile, D.BASELINE_PROFILE_SQL),
    ("drift_against_profile", D.drift_against_profile, D.DRIFT_AGAINST_PROFILE_SQL),
    ("search_log_lines", L.search_log_lines, L.SEARCH_LOG_LINES_SQL),
    ("ingest_prediction_log", L.ingest_prediction_log, L.INGEST_PREDICTION_LOG_SQL),
    ("load_metric_dumps", L.load_metric_dumps, L.LOAD_METRIC_DUMPS_SQL),
    ("export_prediction_log", L.export_prediction_log, L.EXPORT_PREDICTION_LOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_metric_export_round_trip(spark, data_root, tmp_path):
    from riskqa.sources.metric_text import parse_metric_lines

    d = f"{data_root}/sf0.01"
    samples = L.export_metric_samples(spark, d, out_dir=str(tmp_path))
    assert samples.count() == 23
    text_dirs = [os.path.join(r, "") for r, _, files in os.walk(tmp_path) if any(f.endswith(".txt") for f in files)]
    assert len(text_dirs) == 1
    lines = spark.read.text(text_dirs[0]).withColumnRenamed("value", "line")
    back = parse_metric_lines(lines).select("metric", "labels", "value").collect()
    got = {(r.metric, tuple(sorted(r.labels.items()))): r.value for r in back}
    want = {(r.metric, tuple(sorted(r.labels.items()))): r.value for r in samples.collect()}
    assert got == want
    types = spark.read.text(text_dirs[0]).filter("value like '# TYPE %'").count()
    assert types == samples.select("metric").distinct().count()


def test_ingest_quarantines_bad_lines(spark):
    from riskqa.sources.eventlog import parse_event_lines, quarantined_lines, valid_events

    good = ('{"timestamp": "2026-03-05T00:45:48Z", "request_id": "r1", "trace_id": "t", "model_version": "v1",'
            ' "score": 0.2, "threshold": 0.5, "prediction": "low_risk", "latency_ms": 8, "status_code": 200,'
            ' "validation_failure": false}')
    rows = [
        (1, "f", good),
        (2, "f", good.replace('"score": 0.2', '"score": "0.2"')),
        (3, "f", good.replace('"latency_ms": 8,', '"latency_ms": 8, "extra": 1,')),
        (4, "f", good.replace('"request_id": "r1", ', "")),
        (5, "f", good[:40]),
        (6, "f", "   "),
        (7, "f", good.replace('"score": 0.2', '"score": null')),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    parsed = parse_event_lines(df)
    assert sorted(r.line_id for r in valid_events(parsed).collect()) == [1, 7]
    reasons = {r.line_id: r.reason for r in quarantined_lines(parsed).collect()}
    assert reasons == {2: "type_error:score", 3: "unknown_key:extra", 4: "missing_key:request_id", 5: "not_a_json_object"}


def test_valid_events_parse_each_line_once(spark):
    from riskqa.functions import json as J
    from riskqa.sources.eventlog import parse_event_lines, valid_events

    lines = spark.range(1).selectExpr("id as line_id", "'a.jsonl' as file_name", "string(id) as line")
    parsings = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson")
    once = parsings(lines.select(J.parse(lines.line)))
    assert 0 < parsings(valid_events(parse_event_lines(lines))) <= once
