"""Large ids, large counts and malformed JSON, where a shortcut would give nearly right results."""

import json

from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions import json as J
from riskqa.operators.models import fit, forest_pipeline, predict
from riskqa.operators.ordering import positions
from riskqa.sources.eventlog import parse_event_lines


def test_positions_are_exact_beyond_the_precision_of_a_double(spark):
    ids = [2**60 + 3 * i for i in range(2_000)]
    rows = spark.createDataFrame([(i,) for i in reversed(ids)], "record_id bigint")
    found = {r.record_id: r.position for r in positions(rows, "record_id", buckets=7).collect()}
    assert found == {i: at for at, i in enumerate(ids)}


def test_json_is_exactly_one_value(spark):
    texts = {'{"a": 1}': True, ' {"a": {"b": []}} ': True, '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, '{"a": 1},"b":{}': False,
             '{"a": 1': False, "": False, "[1]": False, "null": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.ok for r in rows.select("text", J.is_object(J.parse(F.col("text"))).alias("ok")).collect()}
    assert found == texts


def test_a_forest_does_not_depend_on_how_its_rows_arrive(spark):
    rows = spark.range(3_000).select(F.col("id").alias("record_id"), *((F.xxhash64("id", F.lit(f)) % 1000 / 10.0).alias(f) for f in specs.FEATURES))
    label = F.when(F.col(specs.FEATURES[0]) + F.col(specs.FEATURES[1]) > 20, specs.POSITIVE).otherwise(specs.NEGATIVE)
    rows = rows.withColumn(specs.LABEL, label)
    scores = [predict(fit(forest_pipeline(trees=8), own, partitions=4), rows.limit(200), keep=["record_id"]).orderBy("record_id").collect()
              for own in (rows.repartition(2), rows.repartition(5, "record_id"))]
    assert scores[0] == scores[1]


def test_a_whole_number_too_large_for_its_field_is_a_type_error(spark):
    event = {n: None for n in specs.REQUIRED_EVENT_FIELDS}
    lines = [(json.dumps(event | {"status_code": code}),) for code in (200, 9_999_999_999)]
    rows = parse_event_lines(spark.createDataFrame(lines, "line string")).collect()
    assert {(r.status_code, r.reason) for r in rows} == {(200, None), (None, "type_error:status_code")}
