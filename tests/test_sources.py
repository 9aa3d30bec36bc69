"""Exact round trips through the text-dataset and JSON-lines writers and readers."""

import os

from riskqa.sources.files import read_dataset, read_events, write_dataset_text, write_events
from tests.oracle import spark_rows


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _same_rows(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert ca == cb
    assert sorted(ra, key=_key) == sorted(rb, key=_key)


def test_vitals_text_round_trip(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        src = spark.read.parquet(os.path.join(data_root, folder, "vitals.parquet"))
        path = str(tmp_path / folder)
        write_dataset_text(src, path, null_token="\\N")
        back = read_dataset(spark, path, dict(src.dtypes), null_token="\\N")
        assert back.count() == src.count()
        _same_rows(src, back)


def test_text_dataset_per_name_folders(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 1, " High Risk\t"), ("b", 2, None), ("a", 3, ""), ("b", None, "low_risk")],
        "dataset string, n int, label string",
    )
    path = str(tmp_path / "named")
    write_dataset_text(df, path, name_col="dataset", null_token="\\N")
    assert sorted(p for p in os.listdir(path) if p.startswith("dataset=")) == ["dataset=a", "dataset=b"]
    back = read_dataset(spark, path, {"n": "int"}, null_token="\\N")
    _same_rows(df, back)
    # Without a null token an empty cell is missing, as in a raw extract.
    plain = {r["n"]: r["label"] for r in read_dataset(spark, path, {"n": "int"}).collect()}
    assert plain[3] is None and plain[1] == " High Risk\t"


def test_prediction_log_json_lines_round_trip(spark, data_root, tmp_path):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "prediction_events.parquet"))
    path = str(tmp_path / "events")
    write_events(src, path)
    write_events(src.limit(3), path, mode="append")
    back = read_events(spark, path, src.schema)
    assert back.count() == src.count() + 3
    write_events(src, path)
    _same_rows(src, read_events(spark, path, src.schema))
    # Null fields stay on every line.
    first = spark.read.text(path).filter("value like '%\"score\":null%'")
    assert first.count() == src.filter("score is null").count()
