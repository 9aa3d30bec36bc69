from riskqa.plans import models as MP


def _auroc(spark, scored, data_dir):
    from pyspark.sql import functions as F

    from riskqa.functions.labels import canonical_label
    from riskqa.operators.evaluate import binary_metrics

    vitals = spark.read.parquet(f"{data_dir}/vitals.parquet").select(
        "record_id", canonical_label(F.col("risk_category")).alias("label")
    )
    df = scored.join(vitals, "record_id").withColumn("clean_score", F.col("score")).withColumn("score_id", F.col("record_id"))
    if "candidate" in scored.columns:
        return {r.candidate: r.auroc for r in binary_metrics(df, ["candidate"], 0.5).collect()}
    return binary_metrics(df.withColumn("_g", F.lit(1)), ["_g"], 0.5).first().auroc


def test_risk_forest_scores_every_evaluation_record(spark, sf001):
    out = MP.train_risk_forest(spark, sf001).cache()
    n = out.count()
    assert n == out.select("record_id").distinct().count() > 0
    assert out.filter("score < 0 or score > 1").count() == 0
    assert out.filter("(score >= 0.5) != (prediction = 'high_risk')").count() == 0
    assert _auroc(spark, out, sf001) >= 0.75
    again = MP.train_risk_forest(spark, sf001)
    diff = out.join(again.withColumnRenamed("score", "s2"), "record_id").filter("abs(score - s2) > 1e-12").count()
    assert diff == 0


def test_candidates_beat_chance(spark, sf001):
    out = MP.train_candidate_models(spark, sf001).cache()
    per = {r.candidate: r["count"] for r in out.groupBy("candidate").count().collect()}
    assert len(per) == 3 and len(set(per.values())) == 1
    for cand, auc in _auroc(spark, out, sf001).items():
        assert auc > 0.7, cand


def test_retrain_and_publish(spark, sf001, tmp_path):
    row = MP.retrain_and_publish(spark, sf001, out_dir=str(tmp_path)).first()
    assert row.threshold == 0.5 and len(row.features) == 6 and row.auroc > 0.7


def test_external_model_matches_mllib(spark, sf001):
    from pyspark.sql import functions as F

    from riskqa import specs
    from riskqa.operators import models as M

    train = MP._split(spark, sf001, "train")
    fitted = M.fit(M.logistic_pipeline(max_iter=500), train)
    user = M.LinearRiskModel.from_pipeline(fitted, specs.FEATURES)
    rows = MP._split(spark, sf001, "test")
    ext = M.score_external(rows, lambda: user, specs.FEATURES, name="ext")
    own = M.predict(fitted, ext, keep=["record_id", "ext"])
    worst = own.select(F.max(F.abs(F.col("ext") - F.col("score")))).first()[0]
    assert worst < 1e-9


def test_predict_batch_follows_threshold(spark, sf001):
    out = MP.predict_batch(spark, sf001).cache()
    assert out.count() == out.select("call_id").distinct().count() > 0
    assert out.filter("(score >= threshold) != (prediction = 'high_risk')").count() == 0
