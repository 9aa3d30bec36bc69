"""Model training and scoring as Spark ML pipelines, and scoring with any user-supplied Python model.

Class weights ``n / (2 * class size)`` balance the classes; ``high_risk`` is
label 1. Fitted pipelines are saved with their feature order and threshold so
that serving can pass features by name in training order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators.forest import Forest

LABEL_INDEX = "_label"
WEIGHT = "_weight"
PUBLISHED = "published_at timestamp, path string, features array<string>, threshold double, metrics map<string,double>, name string"
# Name under which the baseline forest is published.
BASELINE = "baseline_forest"


def with_training_columns(df: DataFrame, label: str = specs.LABEL) -> DataFrame:
    """Drop rows without a class label; add label index (positive 1) and a balanced class weight."""
    labeled = df.filter(F.col(label).isin(*specs.CLASSES)).withColumn(
        LABEL_INDEX, F.when(F.col(label) == specs.POSITIVE, 1.0).otherwise(0.0)
    )
    counts = {r[LABEL_INDEX]: r["count"] for r in labeled.groupBy(LABEL_INDEX).count().collect()}  # two rows
    total = sum(counts.values())
    negative, positive = (total / (2.0 * counts[i]) if i in counts else 0.0 for i in (0.0, 1.0))
    return labeled.withColumn(WEIGHT, F.when(F.col(LABEL_INDEX) == 1.0, positive).otherwise(negative))


def _stages(features, impute: bool, scale: bool) -> tuple[list, str]:
    stages = []
    cols = list(features)
    if impute:
        imputed = [f"_imp_{f}" for f in cols]
        stages.append(Imputer(inputCols=cols, outputCols=imputed, strategy="median"))
        cols = imputed
    stages.append(VectorAssembler(inputCols=cols, outputCol="_raw_features", handleInvalid="keep"))
    out = "_raw_features"
    if scale:
        stages.append(StandardScaler(inputCol=out, outputCol="_features", withMean=True, withStd=True))
        out = "_features"
    return stages, out


def forest_pipeline(features=specs.FEATURES, trees: int = 200, depth: int = 6, min_leaf: int = 20, seed: int = 42,
                    impute: bool = True, scale: bool = False) -> Pipeline:
    stages, vec = _stages(features, impute, scale)
    rf = Forest(vec, LABEL_INDEX, WEIGHT, trees=trees, depth=depth, min_leaf=min_leaf, seed=seed)
    return Pipeline(stages=stages + [rf])


def logistic_pipeline(features=specs.FEATURES, max_iter: int = 500, impute: bool = True) -> Pipeline:
    stages, vec = _stages(features, impute, scale=True)
    lr = LogisticRegression(featuresCol=vec, labelCol=LABEL_INDEX, weightCol=WEIGHT, maxIter=max_iter,
                            probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=stages + [lr])


def fit(pipeline: Pipeline, train: DataFrame, key: str = "record_id", partitions: int = 32) -> PipelineModel:
    """Fit on the labeled, weighted rows, cached for the passes of the fit.

    The rows lie in a fixed number of partitions by ``key``, in its order, so that the same rows and seed give the same
    model on any number of cores. Choose ``partitions`` to suit the table, and keep it to repeat a result.
    """
    prepared = with_training_columns(train).repartition(partitions, key).sortWithinPartitions(key).persist()
    try:
        return pipeline.fit(prepared)
    finally:
        prepared.unpersist()


def predict(model: PipelineModel, df: DataFrame, threshold: float | Callable = specs.OPERATING_THRESHOLD,
            keep: list[str] | None = None) -> DataFrame:
    """Positive-class probability as ``score`` and the thresholded ``prediction``."""
    keep = keep or list(df.columns)
    scored = model.transform(df).withColumn("score", vector_to_array(F.col("_probability"))[1])
    thr = F.lit(threshold) if not isinstance(threshold, F.Column) else threshold
    return scored.select(
        *keep, "score",
        F.when(F.col("score") >= thr, F.lit(specs.POSITIVE)).otherwise(F.lit(specs.NEGATIVE)).alias("prediction"),
    )


def publish(model: PipelineModel, folder: str, features, threshold: float, metrics: dict | None = None,
            published_at: dt.datetime | None = None, name: str = BASELINE) -> None:
    """Save the fitted pipeline below ``folder``, then list it there with its feature order, threshold, metrics, time and name.

    A model is listed only once it is saved whole, so that serving jobs never find half of one.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    model.save(path)
    row = (published_at or dt.datetime.now(dt.timezone.utc), path, list(features), float(threshold), metrics or {}, name)
    SparkSession.getActiveSession().createDataFrame([row], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published_models(spark: SparkSession, folder: str) -> DataFrame:
    """The list of models published below ``folder``; empty if there are none yet."""
    spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(f"{folder}/published")
    return spark.read.schema(PUBLISHED).parquet(f"{folder}/published")


def newest_path(spark: SparkSession, folder: str, name: str | None = None) -> str | None:
    """Where the model published last is saved, of those with that name if one is given; None if there is none."""
    models = published_models(spark, folder)
    row = (models.filter(F.col("name") == name) if name else models).orderBy(F.desc("published_at"), "path").first()
    return row.path if row else None


def newest_model(spark: SparkSession, folder: str, name: str | None = None) -> PipelineModel | None:
    """The model at ``newest_path``, or None."""
    path = newest_path(spark, folder, name)
    return PipelineModel.load(path) if path else None


class LinearRiskModel:
    """A plain logistic model over named features: ``sigmoid(intercept + sum(w_i * (x_i - mean_i) / std_i))``.

    Any object with ``predict_proba(pandas.DataFrame) -> array`` can be scored
    by ``score_external``; this one is built from a fitted MLlib pipeline.
    """

    def __init__(self, features, coefficients, intercept, means, stds, medians):
        self.features = list(features)
        self.coefficients = [float(c) for c in coefficients]
        self.intercept = float(intercept)
        self.means = [float(m) for m in means]
        self.stds = [float(s) for s in stds]
        self.medians = [float(m) for m in medians]

    def predict_proba(self, frame):
        import numpy as np

        x = frame[self.features].to_numpy(dtype="float64", na_value=np.nan)
        x = np.where(np.isnan(x), np.asarray(self.medians), x)
        z = self.intercept + ((x - np.asarray(self.means)) / np.asarray(self.stds)) @ np.asarray(self.coefficients)
        return 1.0 / (1.0 + np.exp(-z))

    @classmethod
    def from_pipeline(cls, model: PipelineModel, features) -> "LinearRiskModel":
        imputer, _, scaler, lr = model.stages
        medians = imputer.surrogateDF.first()
        med = [medians[f] for f in features]
        stds = [s if s > 0 else 1.0 for s in scaler.std.toArray()]
        coef = [c if s > 0 else 0.0 for c, s in zip(lr.coefficients.toArray(), scaler.std.toArray())]
        return cls(features, coef, lr.intercept, scaler.mean.toArray(), stds, med)


def score_external(df: DataFrame, load_model: Callable[[], object], features=specs.FEATURES, name: str = "score") -> DataFrame:
    """Score with any user model, features passed by name in training order.

    An iterator pandas UDF loads the model once per task and scores Arrow
    batches; the model sees a pandas frame with the feature columns.
    """
    from pyspark.sql.functions import pandas_udf

    feats = list(features)

    @pandas_udf("double")
    def _score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = load_model()
        for frame in batches:
            yield pd.Series(model.predict_proba(frame[feats]), dtype="float64")

    return df.withColumn(name, _score(F.struct(*[F.col(f).cast("double").alias(f) for f in feats])))
