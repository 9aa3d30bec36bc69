import json

import pytest

from riskqa.plans import serving as S
from riskqa.plans import tracing as T
from tests.oracle import assert_same, duck

CASES = [
    ("validate_requests", S.validate_requests, S.VALIDATE_REQUESTS_SQL),
    ("quarantine_requests", S.quarantine_requests, S.QUARANTINE_REQUESTS_SQL),
    ("assign_correlation_ids", S.assign_correlation_ids, S.ASSIGN_CORRELATION_IDS_SQL),
    ("serving_skew", S.serving_skew, S.SERVING_SKEW_SQL),
    ("events_to_spans", T.events_to_spans, T.EVENTS_TO_SPANS_SQL),
    ("service_graph", T.service_graph, T.SERVICE_GRAPH_SQL),
    ("edge_latency_quantile", T.edge_latency_quantile, T.EDGE_LATENCY_QUANTILE_SQL),
    ("trace_waterfall", T.trace_waterfall, T.TRACE_WATERFALL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_payload_with_only_text_heart_rate(spark):
    # Made-up payloads for the test.
    rows = [
        (1, json.dumps({"heart_rate": "abc"})),
        (2, '{"heart_rate": 80, "respiratory_rate": "16.5", "body_temperature": null, "oxygen_saturation": true,'
            ' "systolic_blood_pressure": "1d", "diastolic_blood_pressure": 70'),
        (3, '[1, 2]'),
        (4, json.dumps({"heart_rate": 80, "respiratory_rate": "16.5", "body_temperature": 37, "oxygen_saturation": 97,
                        "systolic_blood_pressure": 120, "diastolic_blood_pressure": 70, "notes": "x" * 5000})),
    ]
    df = spark.createDataFrame(rows, "call_id long, payload string")
    from riskqa.operators.requests import validate_requests

    out = {r.call_id: (r.errors, r.status_code) for r in validate_requests(df).collect()}
    assert out[1][1] == 422
    assert out[1][0][0] == "heart_rate:float_parsing"
    assert sum(e.endswith(":missing") for e in out[1][0]) == 5
    assert all(e.endswith(":missing") for e in out[2][0]) and len(out[2][0]) == 6  # truncated JSON
    assert len(out[3][0]) == 6
    assert out[4] == ([], 200)


def test_answering_a_request_parses_it_once_for_its_id_and_once_for_its_fields(spark, sf001):
    from riskqa.operators.requests import assign_correlation_ids
    from riskqa.plans.models import accepted_features

    requests = assign_correlation_ids(spark.read.parquet(f"{sf001}/serving_requests.parquet"))
    plan = accepted_features(spark, requests, sf001, ["call_id", "request_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 2


def test_export_documents_nest_every_span(spark, data_root):
    d = f"{data_root}/sf0.01"
    docs = T.export_trace_documents(spark, d)
    spans = spark.read.parquet(f"{d}/spans.parquet").dropDuplicates()
    assert docs.agg({"span_count": "sum"}).first()[0] == spans.count()
    assert docs.count() == spans.select("trace_id").distinct().count()
    doc = json.loads(docs.first().document)
    for rs in doc["resourceSpans"]:
        for sp in rs["scopeSpans"][0]["spans"]:
            assert isinstance(sp["startTimeUnixNano"], str)
            if "parentSpanId" not in sp:
                assert sp["kind"] in (2, 3)
            for a in sp["attributes"]:
                assert len(a["value"]) <= 1
