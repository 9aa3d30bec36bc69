import pytest

from riskqa.plans import evaluation as V
from tests.oracle import assert_same, duck

CASES = [
    ("evaluate_runs", V.evaluate_runs, V.EVALUATE_RUNS_SQL),
    ("confusion_matrix", V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    ("threshold_sweep", V.threshold_sweep, V.THRESHOLD_SWEEP_SQL),
    ("compare_period_evaluations", V.compare_period_evaluations, V.COMPARE_PERIOD_EVALUATIONS_SQL),
    ("score_summary", V.score_summary, V.SCORE_SUMMARY_SQL),
    ("hinge_score", V.hinge_score, V.HINGE_SCORE_SQL),
    ("component_score", V.component_score, V.COMPONENT_SCORE_SQL),
    ("model_leaderboard", V.model_leaderboard, V.MODEL_LEADERBOARD_SQL),
    ("row_quality_flags", V.row_quality_flags, V.ROW_QUALITY_FLAGS_SQL),
    ("score_ranks", V.score_ranks, V.SCORE_RANKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    # Scores rounded to 4 decimals may differ in the last place on exact ties.
    tol = 1.0001e-4 if name in ("hinge_score", "component_score") else 1e-9
    assert_same(job(spark, d), duck(d), sql, abs_tol=tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcome_summary_adds_up_row_flags(spark, data_root, folder):
    from pyspark.sql import functions as F

    d = f"{data_root}/{folder}"
    flags = V.row_quality_flags(spark, d)
    assert flags.count() == spark.read.parquet(f"{d}/scored_rows.parquet").count()
    names = ["missing_feature", "out_of_range", "predicted_positive", "prediction_correct"]
    assert flags.filter(" or ".join(f"{n} is null" for n in names + ["label_allowed"])).count() == 0
    sums = {r["run_name"]: r for r in flags.groupBy("run_name").agg(
        *[F.sum(F.col(n).cast("long")).alias(n) for n in names]).collect()}
    for r in V.quality_outcome_summary(spark, d).collect():
        got = sums[r["run_name"]]
        assert (got["missing_feature"], got["out_of_range"], got["predicted_positive"], got["prediction_correct"]) == (
            r["rows_missing_feature"], r["rows_out_of_range"], r["positive_predictions"], r["correct_predictions"])


def test_average_ranks_on_built_rows(spark):
    from riskqa.operators.evaluate import average_ranks

    df = spark.createDataFrame(
        [("a", 1, 0.2), ("a", 2, 0.2), ("a", 3, 0.9), ("a", 4, 0.1), ("a", 5, None), ("b", 6, 0.5)],
        "g string, id int, clean_score double",
    )
    got = {r["id"]: r["rank"] for r in average_ranks(df, ["g"], buckets=3).collect()}
    assert got == {4: 1.0, 1: 2.5, 2: 2.5, 3: 4.0, 5: None, 6: 1.0}
