"""Loading the source tables and the rules and limits that shape how expressions are built.

Data tables are read lazily as DataFrames. Rules and limits are reduced by Spark to what a job uses before they reach the
driver: one range per column, one value per named limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a source that arrived in fewer partitions than the cluster's parallelism.

    CPU-heavy per-row work (JSON parsing, hashing, scoring) should not run in a
    handful of tasks just because a source file has one row group. A large
    source already has many splits, so this is a no-op there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw vitals extract with ``risk_category`` read as ``label``."""
    return read_table(spark, data_dir, "vitals").withColumnsRenamed(specs.RENAMES)


def suite_rules(rules: DataFrame, suite: str | None = None) -> list[dict]:
    """Rules of one suite (or all), ordered by rule id, as plain dicts."""
    if suite is not None:
        rules = rules.filter(F.col("suite") == suite)
    return [r.asDict() for r in rules.orderBy("rule_id").collect()]


def ranges(rules: DataFrame, suite: str) -> dict[str, tuple[float | None, float | None]]:
    """``{column: (min, max)}`` from the first between-rule of each column in a suite, in rule order."""
    own = rules.filter((F.col("suite") == suite) & (F.col("expectation_type") == "expect_column_values_to_be_between"))
    first = own.groupBy("column_name").agg(F.min(F.struct("rule_id", "min_value", "max_value")).alias("rule"))
    return {r["column_name"]: (r["min_value"], r["max_value"]) for r in first.select("column_name", "rule.*").orderBy("rule_id").collect()}


def limits(limits_df: DataFrame, scope: str, defaults: dict[str, float]) -> dict[str, float]:
    """The limits named in ``defaults`` with their value in a scope, the lowest if it has several, else the default."""
    own = limits_df.filter((F.col("scope") == scope) & F.col("limit_name").isin(*defaults) & F.col("value").isNotNull())
    return defaults | {r["limit_name"]: float(r["value"]) for r in own.groupBy("limit_name").agg(F.min("value").alias("value")).collect()}


def limit_values(limits_df: DataFrame, name: str) -> list[float]:
    """Distinct values of one limit name, ascending."""
    own = limits_df.filter((F.col("limit_name") == name) & F.col("value").isNotNull())
    return sorted(float(r["value"]) for r in own.select("value").distinct().collect())
