"""Rules and limits tables of any length: jobs use what concerns them and ignore the rest."""

from pyspark.sql import functions as F

from riskqa.operators import evaluate as E
from riskqa.operators import quality as Q
from riskqa.sources import tables as T

RULE = "rule_id bigint, suite string, expectation_type string, column_name string, value_set array<string>, min_value double, max_value double, qa_reason string"


def test_ranges_take_the_first_rule_of_each_column(spark):
    many = spark.range(10_001).select(
        F.col("id").alias("rule_id"), F.when(F.col("id") < 10_000, "s").otherwise("t").alias("suite"), F.lit(Q.BETWEEN).alias("expectation_type"),
        F.concat(F.lit("c"), F.col("id") % 3).alias("column_name"), F.col("id").cast("double").alias("min_value"), F.lit(9e9).alias("max_value"))
    assert list(T.ranges(many, "s").items()) == [("c0", (0.0, 9e9)), ("c1", (1.0, 9e9)), ("c2", (2.0, 9e9))]
    assert T.ranges(many, "t") == {"c1": (10_000.0, 9e9)}
    assert T.ranges(many, "none") == {}


def test_limits_are_the_lowest_value_in_scope(spark):
    rows = [("a", "x", 2.0), ("a", "x", 1.0), ("b", "x", 0.5), ("a", "y", None), ("a", "unused", 7.0)]
    table = spark.createDataFrame(rows, "scope string, limit_name string, value double")
    assert T.limits(table, "a", {"x": 9.0, "y": 3.0, "z": 4.0}) == {"x": 1.0, "y": 3.0, "z": 4.0}
    assert T.limit_values(table, "x") == [0.5, 1.0, 2.0] and T.limit_values(table, "y") == []


def test_more_rules_than_one_scan_measures(spark, monkeypatch):
    monkeypatch.setattr(Q, "RULES_PER_SCAN", 3)
    rows = spark.createDataFrame([(1, 5.0), (2, None), (3, 12.0)], "record_id bigint, x double")
    rules = [(i, "s", Q.BETWEEN, "x", None, 0.0, float(i), None) for i in range(1, 14)] + [(14, "s", Q.NOT_NULL, "x", None, None, None, None)]
    rules = T.suite_rules(spark.createDataFrame(rules, RULE))
    found = {r.rule_id: r.unexpected_count for r in Q.expectation_results(rows, rules).collect()}
    assert found == {i: (i < 5) + (i < 12) for i in range(1, 14)} | {14: 1}
    samples = [(r.rule_id, r.rank, r.value) for r in Q.unexpected_samples(rows, rules, k=1).orderBy("rule_id").collect()]
    assert samples == [(i, 1, "5.0" if i < 5 else "12.0") for i in range(1, 12)] + [(14, 1, "<missing>")]


def test_more_thresholds_than_one_scan_measures(spark, monkeypatch):
    monkeypatch.setattr(E, "THRESHOLDS_PER_SCAN", 2)
    scored = spark.createDataFrame([("r", "high_risk", 0.9), ("r", "low_risk", 0.4), ("r", "high_risk", 0.2)], "run string, label string, clean_score double")
    found = E.threshold_sweep(scored, ["run"], [0.1, 0.3, 0.5, 0.7, 0.95]).orderBy("threshold").collect()
    assert [(r.fp, r.fn, r.predicted_positive) for r in found] == [(1, 0, 3), (1, 1, 2), (0, 1, 1), (0, 1, 1), (0, 2, 0)]
