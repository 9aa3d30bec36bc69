"""Model jobs: train on the prepared splits, score, publish, and serve accepted requests."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.labels import canonical_label, is_class
from riskqa.functions.values import parse_decimal_text
from riskqa.operators import evaluate as E
from riskqa.operators import models as M
from riskqa.operators import prepare as P
from riskqa.operators import requests as R
from riskqa.operators.explain import explain_scores
from riskqa.operators.release import decision_flips
from riskqa.plans.prepare import clean_vitals, prepare_datasets
from riskqa.session import lasting_dir, materialize
from riskqa.sources.tables import ranges, read_table, spread


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared splits, written once to the shared folder and read back, so every model step
    reads a materialized table instead of recomputing the keyed split."""
    return prepare_datasets(spark, data_dir).select("dataset", "record_id", *specs.FEATURES, specs.LABEL)


def _split(spark: SparkSession, data_dir: str, name: str, splits: DataFrame | None = None) -> DataFrame:
    df = splits if splits is not None else _splits(spark, data_dir)
    return df.filter(F.col("dataset") == name).drop("dataset")


def fit_risk_forest(spark: SparkSession, data_dir: str, splits: DataFrame | None = None):
    """The baseline forest: median imputation, 200 trees, depth 6, 20 rows per leaf, balanced weights, seed 42."""
    train = _split(spark, data_dir, "train", splits)
    return M.fit(M.forest_pipeline(trees=200, depth=6, min_leaf=20, seed=42), train)


def train_risk_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the baseline forest, publish it with feature order and threshold, and score the evaluation split."""
    splits = _splits(spark, data_dir)
    model = fit_risk_forest(spark, data_dir, splits)
    M.publish(model, lasting_dir(spark, "models", out_dir), specs.FEATURES, specs.OPERATING_THRESHOLD)
    return M.predict(model, _split(spark, data_dir, "evaluation", splits), keep=["record_id"])


CANDIDATES = {
    "forest_30x2": lambda: M.forest_pipeline(trees=30, depth=2, min_leaf=1, seed=42),
    "forest_80x4": lambda: M.forest_pipeline(trees=80, depth=4, min_leaf=1, seed=42),
    "logistic_balanced": lambda: M.logistic_pipeline(max_iter=500),
}


def train_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three candidates on the train split and score the same test split with each."""
    splits = _splits(spark, data_dir)
    train = _split(spark, data_dir, "train", splits)
    test = _split(spark, data_dir, "test", splits)
    out = None
    for name, make in CANDIDATES.items():
        scored = M.predict(M.fit(make(), train), test, keep=["record_id"]).select(
            F.lit(name).alias("candidate"), "record_id", "score"
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def retrain_and_publish(spark: SparkSession, data_dir: str, cap: int = 50_000, out_dir: str | None = None) -> DataFrame:
    """Retrain a standardized 40-tree forest on at most ``cap`` train rows, evaluate on test, publish."""
    splits = _splits(spark, data_dir)
    train = P.sample_rows(_split(spark, data_dir, "train", splits), cap, seed=42)
    model = M.fit(M.forest_pipeline(trees=40, depth=5, min_leaf=5, seed=42, scale=True), train)
    test = _split(spark, data_dir, "test", splits)
    scored = M.predict(model, test, keep=["record_id", specs.LABEL]).withColumn("score_id", F.col("record_id"))
    scored = scored.withColumn("clean_score", F.col("score")).withColumn("_g", F.lit(1))
    m = E.binary_metrics(scored, ["_g"], specs.OPERATING_THRESHOLD, tie_breaker="score_id")
    row = m.select("precision", "recall", "auroc").first()
    M.publish(model, lasting_dir(spark, "models", out_dir), specs.FEATURES, specs.OPERATING_THRESHOLD, row.asDict(), name="retrained")
    return m.select(
        F.array(*[F.lit(f) for f in specs.FEATURES]).alias("features"),
        F.lit(specs.OPERATING_THRESHOLD).alias("threshold"), "precision", "recall", "auroc",
    )


def accepted_features(spark: SparkSession, requests: DataFrame, data_dir: str, keep: list[str]) -> DataFrame:
    """The requests within the serving bounds, with their features as numbers."""
    bounds = ranges(read_table(spark, data_dir, "expectation_rules"), "serving_bounds")
    return R.quarantine_requests(requests, bounds, numbers=True).filter("accepted").select(*keep, *specs.FEATURES)


def predict_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the accepted serving requests at each version's contract threshold.

    The newest baseline forest published under ``out_dir`` answers them, never a retrained one. If there is none, the baseline forest is trained and
    published there first, so that the next call only loads it.
    """
    requests = R.assign_correlation_ids(spread(read_table(spark, data_dir, "serving_requests")))
    feats = accepted_features(spark, requests, data_dir, ["call_id", "request_id", "model_version"])
    rows = feats.join(read_table(spark, data_dir, "model_contracts").select("model_version", "threshold"), "model_version")
    return M.predict(baseline_forest(spark, data_dir, out_dir), rows, threshold=F.col("threshold"),
                     keep=["call_id", "request_id", "model_version", "threshold"])


def baseline_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> PipelineModel:
    """The newest baseline forest published under ``out_dir``; if there is none, one is trained and published first."""
    folder = lasting_dir(spark, "models", out_dir)
    model = M.newest_model(spark, folder, M.BASELINE)
    if model is None:
        M.publish(fit_risk_forest(spark, data_dir), folder, specs.FEATURES, specs.OPERATING_THRESHOLD)
        model = M.newest_model(spark, folder, M.BASELINE)
    return model


def rehearse_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per client, how many logged decisions would turn if the baseline forest had answered the same requests.

    Counts events with a score, a class and all features as numbers. As in ``predict_batch``, the newest baseline forest
    under ``out_dir`` answers them.
    """
    # The numbers come out of a one-row generator, as the filter on them would otherwise have each text read twice
    numbers = F.struct(*(parse_decimal_text(F.col("features")[f]).alias(f) for f in specs.FEATURES))
    events = read_table(spark, data_dir, "prediction_events").filter("score is not null").select(
        "client_id", canonical_label(F.col("prediction")).alias("logged"), F.inline(F.array(numbers)))
    whole = events.filter(is_class(F.col("logged"))).dropna(subset=list(specs.FEATURES))
    answered = M.predict(baseline_forest(spark, data_dir, out_dir), whole, keep=["client_id", "logged"])
    return decision_flips(answered, "client_id", old="logged", new="prediction")


def explain_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each vital sign adds to or takes from the baseline forest's score of every evaluation record.

    As in ``predict_batch``, the newest baseline forest under ``out_dir`` is explained, or one is trained and published first.
    """
    splits = _splits(spark, data_dir)
    folder = lasting_dir(spark, "models", out_dir)
    if M.newest_path(spark, folder, M.BASELINE) is None:
        M.publish(fit_risk_forest(spark, data_dir, splits), folder, specs.FEATURES, specs.OPERATING_THRESHOLD)
    return explain_scores(_split(spark, data_dir, "evaluation", splits), M.newest_path(spark, folder, M.BASELINE))


# The Sundays on which the risk model is retrained.
RETRAINED_AT = tuple(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (8, 15, 22, 29))


def serve_retrained_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, times=RETRAINED_AT) -> DataFrame:
    """Each serving request answered by the newest model published before it, models being retrained at ``times``.

    A model learns from all cleaned vitals with an earlier timestamp; without both classes none is published. Rejected
    requests get status 422, requests before the first model 503. Models already published under ``out_dir`` are not refitted.
    """
    folder = lasting_dir(spark, "weekly_models", out_dir)
    known = {r.at for r in M.published_models(spark, folder).select(F.unix_seconds("published_at").alias("at")).collect()}
    rows = materialize(clean_vitals(spark, data_dir).select("record_id", "timestamp", *specs.FEATURES, specs.LABEL))
    for at in times:
        past = rows.filter(F.col("timestamp") < F.lit(at))
        if int(at.timestamp()) not in known and past.select(specs.LABEL).distinct().count() == len(specs.CLASSES):
            model = M.fit(M.forest_pipeline(trees=40, depth=5, min_leaf=5, seed=42), past)
            M.publish(model, folder, specs.FEATURES, specs.OPERATING_THRESHOLD, published_at=at)

    requests = read_table(spark, data_dir, "serving_requests")
    accepted = materialize(accepted_features(spark, R.assign_correlation_ids(requests), data_dir, ["call_id", "received_at"]))
    models = M.published_models(spark, folder).orderBy("published_at").collect()  # one row per retraining
    scored = accepted.filter("false").selectExpr(
        "call_id", "received_at as model_published_at", "0D as threshold", "0D as score", "'' as prediction")
    for model, following in zip(models, [*models[1:], None]):
        since = F.unix_micros("received_at") >= F.unix_micros(F.lit(model.published_at))
        until = F.unix_micros("received_at") < F.unix_micros(F.lit(following.published_at)) if following else F.lit(True)
        calls = accepted.filter(since & until).withColumns({"model_published_at": F.lit(model.published_at), "threshold": F.lit(model.threshold)})
        answers = M.predict(PipelineModel.load(model.path), calls, model.threshold, ["call_id", "model_published_at", "threshold"])
        scored = scored.unionByName(answers)
    status = F.when(F.col("_accepted").isNull(), 422).when(F.col("score").isNull(), 503).otherwise(200)
    return (
        requests.select("call_id").join(accepted.select("call_id", F.lit(True).alias("_accepted")), "call_id", "left")
        .join(scored, "call_id", "left")
        .select("call_id", status.cast("int").alias("status_code"), "model_published_at", "threshold", "score", "prediction")
    )


def score_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vitals record with a user-side Python model (here a logistic model exported from
    MLlib), run in Arrow batches with the model loaded once per task."""
    train = _split(spark, data_dir, "train")
    fitted = M.fit(M.logistic_pipeline(max_iter=500), train)
    user_model = M.LinearRiskModel.from_pipeline(fitted, specs.FEATURES)

    def load_model():
        return user_model

    vitals = spread(read_table(spark, data_dir, "vitals").select("record_id", *specs.FEATURES))
    return M.score_external(vitals, load_model, specs.FEATURES)
