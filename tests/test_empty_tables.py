"""Every job on tables without rows, and the drift jobs on vitals of one period alone."""

import os

import pytest
from pyspark.sql import functions as F

from riskqa.plans import drift, models, quality, release

DATA = ["vitals", "scored_rows", "serving_requests", "prediction_events", "event_log_lines", "spans", "metric_lines",
        "regression_cases", "extract_lines"]
COUNTS = ("count", "rows", "violations", "unexpected", "missing", "spans", "requests", "success", "ready")


@pytest.fixture(scope="module")
def empty(spark, tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in os.listdir(tiny):
        table = spark.read.parquet(f"{tiny}/{name}")
        (table.limit(0) if name[:-8] in DATA else table).coalesce(1).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("kept", ["2026-03-0", "2026-03-2"])
def test_vitals_of_one_period_have_no_distance(spark, tiny, tmp_path, kept):
    for name in os.listdir(tiny):
        table = spark.read.parquet(f"{tiny}/{name}")
        (table.filter(F.col("timestamp").startswith(kept)) if name == "vitals.parquet" else table).write.parquet(f"{tmp_path}/{name}")
    found = drift.detect_input_drift(spark, str(tmp_path)).collect()
    assert len(found) == 6 and all(r.distance == 0 for r in found)
    assert release.issue_candidates(spark, str(tmp_path)).count() >= 0
    assert release.release_signoff(spark, str(tmp_path)).count() > 0
    assert drift.export_drift_samples(spark, str(tmp_path)).count() > 0


def test_an_empty_table_passes_its_suites_but_not_the_label_gate(spark, empty):
    assert all(r.success and r.unexpected_count == 0 for r in quality.expectation_results(spark, empty).filter("suite = 'dataset_ranges'").collect())
    gates = {r.gate: r.status for r in quality.readiness_decision(spark, empty).select("gate", "status").collect()}
    assert gates["label"] == "fail"
