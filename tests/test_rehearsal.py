"""A new model answers logged requests before its release; the events are made up for the test."""

from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import models as M
from riskqa.plans import models as MP

ILL = dict(zip(specs.FEATURES, ("150", "30", "39.5", "86", "185", "110")))
WELL = dict(zip(specs.FEATURES, ("70", "14", "36.6", "98", "118", "76")))
EVENTS = [
    ("a", 0.9, "high_risk", ILL),
    ("a", 0.9, "high_risk", ILL),  # a repeat counts again
    ("a", 0.2, "low_risk", ILL),
    ("a", 0.8, " High Risk ", WELL),
    ("a", 0.1, "low_risk", WELL),
    (None, 0.1, "Low Risk", ILL),
    ("b", None, "low_risk", ILL),
    ("b", 0.5, "unknown", ILL),
    ("b", 0.5, None, ILL),
    ("b", 0.5, "low_risk", None),
    ("b", 0.5, "low_risk", {**ILL, "heart_rate": "n/a"}),
    ("b", 0.5, "low_risk", {**ILL, "heart_rate": None}),
    ("b", 0.5, "low_risk", {f: v for f, v in ILL.items() if f != "heart_rate"}),
]


def test_flipped_decisions_per_client(spark, tiny, tmp_path):
    for table in ("vitals", "expectation_rules"):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    schema = "client_id string, score double, prediction string, features map<string,string>"
    spark.createDataFrame(EVENTS, schema).write.parquet(f"{tmp_path}/prediction_events.parquet")
    found = {r.client_id: tuple(r)[1:] for r in MP.rehearse_release(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {"a": (5, 3, 3, 1, 1), None: (1, 0, 1, 1, 0)}


def test_decisions_equal_those_of_the_published_model(spark, tiny, tmp_path):
    found = MP.rehearse_release(spark, tiny, str(tmp_path)).collect()
    assert found == MP.rehearse_release(spark, tiny, str(tmp_path)).collect()
    model = M.newest_model(spark, f"{tmp_path}/models", M.BASELINE)
    events = spark.read.parquet(f"{tiny}/prediction_events.parquet").filter("score is not null and trim(prediction) in ('high_risk', 'low_risk', 'High Risk', 'Low Risk')")
    rows = events.select("client_id", *(F.col("features")[f].try_cast("double").alias(f) for f in specs.FEATURES)).dropna(subset=list(specs.FEATURES))
    high = M.predict(model, rows).filter("prediction = 'high_risk'").groupBy("client_id").count()
    assert {r.client_id: r.new_high for r in found if r.new_high} == dict(high.collect())
    assert all(r.new_high == r.old_high + r.turned_high - r.turned_low for r in found)
    assert sum(r.requests for r in found) == rows.count()
