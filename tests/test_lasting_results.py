"""Results that later jobs find: published models, run records, profiles, and calibration of stored scores."""

import pytest
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import models as M
from riskqa.operators.calibration import calibrate_scores
from riskqa.operators.evaluate import binary_metrics
from riskqa.plans import drift, evaluation, models
from riskqa.plans.prepare import clean_vitals
from riskqa.plans.streams import stream_request_scoring
from tests.oracle import assert_same, duck


def _small_model(spark, data_dir, sign):
    """A forest on rows whose class follows the heart rate, or its opposite."""
    rows = spark.read.parquet(f"{data_dir}/vitals.parquet").select("record_id", *specs.FEATURES).dropna()
    high = F.col("heart_rate") * sign > 90 * sign
    labelled = rows.withColumn(specs.LABEL, F.when(high, specs.POSITIVE).otherwise(specs.NEGATIVE))
    return M.fit(M.forest_pipeline(trees=3, depth=3, min_leaf=1), labelled)


def test_serving_takes_the_newest_published_model(spark, tiny, tmp_path):
    folder = f"{tmp_path}/models"
    assert M.newest_model(spark, folder) is None
    answers = []
    for sign in (1, -1):
        M.publish(_small_model(spark, tiny, sign), folder, specs.FEATURES, 0.5)
        answers.append({r.call_id: r.score for r in models.predict_batch(spark, tiny, out_dir=str(tmp_path)).collect()})
    assert M.published_models(spark, folder).count() == 2
    assert sum(abs(answers[0][c] - answers[1][c]) > 0.5 for c in answers[0]) > len(answers[0]) / 2
    streamed = stream_request_scoring(spark, tiny, out_dir=str(tmp_path)).filter("status_code = 200").collect()
    assert streamed and all(abs(r.score - answers[1][r.call_id]) < 1e-12 for r in streamed if r.call_id in answers[1])


def test_weekly_models_answer_only_later_requests(spark, tiny, tmp_path):
    out = models.serve_retrained_models(spark, tiny, out_dir=str(tmp_path)).cache()
    requests = spark.read.parquet(f"{tiny}/serving_requests.parquet").select("call_id", "received_at")
    assert out.count() == requests.count() and out.select("call_id").distinct().count() == requests.count()
    both = out.join(requests, "call_id")
    assert both.filter("status_code = 200 and not (model_published_at <= received_at and received_at < model_published_at + interval 7 days)").count() == 0
    assert both.filter("status_code = 503 and received_at >= timestamp'2026-03-08 00:00:00'").count() == 0
    answer = ["model_published_at", "threshold", "score", "prediction"]
    assert out.filter(F.col("status_code") != 200).select(*answer).dropna("all").count() == 0
    assert {r.status_code for r in out.select("status_code").distinct().collect()} == {200, 422, 503}
    again = models.serve_retrained_models(spark, tiny, out_dir=str(tmp_path))
    assert M.published_models(spark, f"{tmp_path}/weekly_models").count() == 4
    assert out.exceptAll(again).count() == 0


def test_weekly_models_rank_later_records(spark, sf001, tmp_path):
    models.serve_retrained_models(spark, sf001, out_dir=str(tmp_path))
    first = M.published_models(spark, f"{tmp_path}/weekly_models").orderBy("published_at").first()
    later = clean_vitals(spark, sf001).filter("timestamp >= timestamp'2026-03-08 00:00:00'")
    scored = M.predict(M.PipelineModel.load(first.path), later, keep=["record_id", "label"])
    rows = scored.select(F.lit("weekly").alias("run"), F.col("record_id").alias("score_id"), "label", F.col("score").alias("clean_score"))
    assert binary_metrics(rows, ["run"], 0.5).first().auroc >= 0.7


def test_records_and_profiles_replace_earlier_ones(spark, tiny, tmp_path):
    for job in (evaluation.record_evaluation, drift.baseline_profile):
        first = job(spark, tiny, out_dir=str(tmp_path)).collect()
        again = job(spark, tiny, out_dir=str(tmp_path)).collect()
        assert first and sorted(map(str, first)) == sorted(map(str, again))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_equals_the_min_max_formula(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(evaluation.calibrate_scores(spark, d), duck(d), evaluation.CALIBRATE_SCORES_SQL)


def test_calibration_merges_falling_neighbours(spark):
    rows = [("r", s, c) for s, c in [(0.1, "low_risk"), (0.2, "high_risk"), (0.3, "low_risk"), (0.4, "high_risk")]]
    out = calibrate_scores(spark.createDataFrame(rows, "run_name string, clean_score double, label string")).orderBy("score")
    assert [r.calibrated for r in out.collect()] == [0.0, 0.5, 0.5, 1.0]
