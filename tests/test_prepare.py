import pytest

from riskqa.plans import prepare as P
from tests.oracle import assert_same, duck

CASES = [
    ("prepare_datasets", P.prepare_datasets, P.PREPARE_DATASETS_SQL),
    ("degrade_dataset", P.degrade_dataset, P.DEGRADE_DATASET_SQL),
    ("derive_invalid_requests", P.derive_invalid_requests, P.DERIVE_INVALID_REQUESTS_SQL),
    ("ordered_split", P.ordered_split, P.ORDERED_SPLIT_SQL),
    ("sample_rows", P.sample_rows, P.SAMPLE_ROWS_SQL),
    ("perturb_features", P.perturb_features, P.PERTURB_FEATURES_SQL),
    ("quantile_slice", P.quantile_slice, P.QUANTILE_SLICE_SQL),
    ("build_regression_cases", P.build_regression_cases, P.BUILD_REGRESSION_CASES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    d = f"{data_root}/{folder}"
    # Noisy values rounded to 2 decimals may differ in the last place on exact ties.
    tol = 1.0001e-2 if name == "perturb_features" else 1e-9
    assert_same(job(spark, d), duck(d), sql, abs_tol=tol)


def test_split_sizes_for_19_rows(spark):
    from riskqa.operators.prepare import split_dataset

    df = spark.range(19).withColumnRenamed("id", "record_id")
    sizes = {r.dataset: r["count"] for r in split_dataset(df).groupBy("dataset").count().collect()}
    assert sizes == {"evaluation": 1, "validation": 2, "test": 1, "holdout": 1, "train": 14}


@pytest.mark.parametrize("rows", [0, 3, 40_000])
def test_splits_follow_the_shuffled_order(spark, rows):
    from riskqa.functions.hashing import keyed_uniform
    from riskqa.operators.prepare import SPLITS, split_dataset

    # Some ids repeat, and 9 rows have none; their order among themselves is free.
    df = spark.range(rows).selectExpr("if(id % 4000 = 7, null, id - id % 5000 div 4999) as record_id")
    found = split_dataset(df)
    order = found.select("dataset", keyed_uniform(42, found.record_id.cast("string")).alias("at")).toPandas().groupby("dataset")["at"]
    names, sizes = [name for name, _ in SPLITS], order.size().to_dict()
    assert [sizes.get(name, 0) for name in names] == [int(rows * share) for _, share in SPLITS]
    assert sum(sizes.values()) == rows
    spans = [(order.min()[name], order.max()[name]) for name in [*names, "train"] if name in sizes]
    assert all(first[1] <= second[0] for first, second in zip(spans, spans[1:]))


def test_range_rules_look_at_each_value_once(spark, sf001):
    rows = P.clean_vitals(spark, sf001).select("record_id")
    assert rows._jdf.queryExecution().optimizedPlan().toString().lower().count("isnan") <= 2 * 6


def test_degrade_30003_rows(spark):
    from riskqa.operators.prepare import degrade_dataset

    df = spark.range(30003).selectExpr("id as record_id", "80.0 as heart_rate", "97.0 as oxygen_saturation", "'high_risk' as label")
    out = degrade_dataset(df.repartition(7))
    counts = out.selectExpr("count_if(heart_rate is null) a", "count_if(oxygen_saturation = 135) b", "count_if(label = 'low_risk') c").first()
    assert tuple(counts) == (1501, 1201, 1001)
    first = out.filter("record_id = 0").first()
    assert first.heart_rate is None and first.oxygen_saturation == 135.0 and first.label == "low_risk"


def test_positions_are_exact_with_many_ranges(spark):
    from riskqa.operators.ordering import positions

    df = spark.range(5000).selectExpr("id * 7 % 5003 as k").repartition(5)
    got = sorted((r.k, r.position) for r in positions(df, "k", buckets=13).collect())
    assert [p for _, p in got] == list(range(5000))


def test_stack_and_project_on_built_rows(spark):
    from riskqa.operators.prepare import project_requests, stack_datasets

    a = spark.createDataFrame([(1, 60.0), (2, None)], "record_id long, heart_rate double")
    b = spark.createDataFrame([(3, 70.0, "x")], "record_id long, heart_rate double, note string")
    both = stack_datasets({"baseline": a, "current": b})
    rows = sorted((r["dataset"], r["record_id"], r["heart_rate"], r["note"]) for r in both.collect())
    assert rows == [("baseline", 1, 60.0, None), ("baseline", 2, None, None), ("current", 3, 70.0, "x")]
    head = project_requests(both, 2, features=("heart_rate",))
    assert head.columns == ["record_id", "heart_rate"]
    assert [r["record_id"] for r in head.collect()] == [1, 2]
