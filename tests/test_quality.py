import pytest

from riskqa.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    ("label_support", Q.label_support, Q.LABEL_SUPPORT_SQL),
    ("value_distribution", Q.value_distribution, Q.VALUE_DISTRIBUTION_SQL),
    ("label_transitions", Q.label_transitions, Q.LABEL_TRANSITIONS_SQL),
    ("label_basis_check", Q.label_basis_check, Q.LABEL_BASIS_CHECK_SQL),
    ("range_check", Q.range_check, Q.RANGE_CHECK_SQL),
    ("range_label_impact", Q.range_label_impact, Q.RANGE_LABEL_IMPACT_SQL),
    ("label_gate", Q.label_gate, Q.LABEL_GATE_SQL),
    ("dataset_quality_report", Q.dataset_quality_report, Q.DATASET_QUALITY_REPORT_SQL),
    ("missing_gate", Q.missing_gate, Q.MISSING_GATE_SQL),
    ("missing_label_impact", Q.missing_label_impact, Q.MISSING_LABEL_IMPACT_SQL),
    ("schema_gate", Q.schema_gate, Q.SCHEMA_GATE_SQL),
    ("expectation_results", Q.expectation_results, Q.EXPECTATION_RESULTS_SQL),
    ("suite_decision", Q.suite_decision, Q.SUITE_DECISION_SQL),
    ("column_profile", Q.column_profile, Q.COLUMN_PROFILE_SQL),
    ("numeric_profile", Q.numeric_profile, Q.NUMERIC_PROFILE_SQL),
    ("feature_readiness", Q.feature_readiness, Q.FEATURE_READINESS_SQL),
    ("feature_range_profile", Q.feature_range_profile, Q.FEATURE_RANGE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_feature_range_profile_on_built_rows(spark):
    from riskqa.operators.quality import feature_range_profile

    df = spark.createDataFrame(
        [(60.0, "12"), (float("nan"), "abc"), (None, None), (310.0, "40"), (0.0, "8.5")],
        "heart_rate double, respiratory_rate string",
    )
    rows = {r["feature"]: r for r in feature_range_profile(df, {"heart_rate": (30.0, 220.0)},
                                                            features=("heart_rate", "respiratory_rate", "age")).collect()}
    assert set(rows) == {"heart_rate", "respiratory_rate"}
    hr = rows["heart_rate"]
    assert (hr["observed_min"], hr["observed_max"], hr["missing_count"], hr["out_of_range_count"]) == (0.0, 310.0, 2, 2)
    assert (hr["valid_min"], hr["valid_max"]) == (30.0, 220.0)
    rr = rows["respiratory_rate"]
    assert (rr["observed_min"], rr["observed_max"], rr["missing_count"], rr["out_of_range_count"]) == (8.5, 40.0, 2, 0)
    assert rr["valid_min"] is None and rr["valid_max"] is None
