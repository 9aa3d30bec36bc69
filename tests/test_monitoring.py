import pytest

from riskqa.plans import monitoring as M
from tests.oracle import assert_same, duck

CASES = [
    ("quality_snapshot", M.quality_snapshot, M.QUALITY_SNAPSHOT_SQL),
    ("score_shift", M.score_shift, M.SCORE_SHIFT_SQL),
    ("score_buckets", M.score_buckets, M.SCORE_BUCKETS_SQL),
    ("failure_breakdown", M.failure_breakdown, M.FAILURE_BREAKDOWN_SQL),
    ("daily_version_health", M.daily_version_health, M.DAILY_VERSION_HEALTH_SQL),
    ("failed_trace_context", M.failed_trace_context, M.FAILED_TRACE_CONTEXT_SQL),
    ("metric_timeseries", M.metric_timeseries, M.METRIC_TIMESERIES_SQL),
    ("evidence_lines", M.evidence_lines, M.EVIDENCE_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)
