import pytest

from riskqa.plans import release as R
from tests.oracle import assert_same, duck

CASES = [
    ("contract_regression", R.contract_regression, R.CONTRACT_REGRESSION_SQL),
    ("release_checks", R.release_checks, R.RELEASE_CHECKS_SQL),
    ("release_decision", R.release_decision, R.RELEASE_DECISION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_live_check_outcomes(spark):
    from riskqa.operators.release import release_decision

    checks = spark.createDataFrame(
        [("v1", c, i + 1, 1.0, "x", True) for i, c in enumerate(["precision", "recall", "error_rate", "latency", "contract"])],
        "model_version string, check string, seq int, observed double, criterion string, passed boolean",
    )
    assert release_decision(checks).first().decision == "conditional_hold"
    held = release_decision(checks, live_ok=False).first()
    assert held.decision == "conditional_hold" and held.failed_checks == ["live_check"]
    assert release_decision(checks, live_ok=True).first().decision == "approve"


def test_signoff_and_issues_agree(spark, data_root):
    d = f"{data_root}/sf0.01"
    items = {r.item: r for r in R.release_signoff(spark, d).collect()}
    assert set(items) == {"input_drift", "prediction_shift", "validation_failures", "latency", "live_evidence", "decision"}
    assert items["live_evidence"].status == "unverified"
    row = next(iter(items.values()))
    passing = sum(r.status == "pass" for r in items.values())
    assert row.completion_rate == pytest.approx(passing / 6)
    assert row.blocking == sorted({r.status for r in items.values()} & {"fail", "hold", "unverified"})
    assert row.ready is False
    causes = {r.cause for r in R.issue_candidates(spark, d).collect()}
    assert ("input_case_mix_shift" in causes) == (items["input_drift"].status == "fail")
    assert ("prediction_shift" in causes) == (items["prediction_shift"].status == "fail")
    assert ("api_validation" in causes) == (items["validation_failures"].status == "fail")
    assert ("service_latency" in causes) == (items["latency"].status == "fail")
