"""The lineage cut used before multi-pass ordered steps."""

import os

from pyspark.sql import functions as F

from riskqa.session import materialize
from tests.oracle import spark_rows


def test_materialize_keeps_rows_and_drops_the_source_scan(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "scored_rows.parquet")
    df = spark.read.parquet(src).filter(F.col("score").isNotNull()).select("score_id", "run_name", "score")
    saved = materialize(df)
    assert sorted(map(repr, spark_rows(saved)[1])) == sorted(map(repr, spark_rows(df)[1]))
    plan = saved._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()
