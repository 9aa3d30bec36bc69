"""Causes of failures, wrong labels, changes of level and the latency history, each against a plain version on built rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import causes, changepoints, label_errors

A = causes.ATTRIBUTES


def all_causes(rows):
    """Every combination of every event, one by one."""
    total = {p: [r for r in rows if r["period"] == p] for p in ("baseline", "current")}
    errors = lambda own: sum(r["status_code"] >= 400 for r in own)
    if not all(total.values()):
        return set()
    before = errors(total["baseline"]) / len(total["baseline"])
    rise = errors(total["current"]) / len(total["current"]) - before
    excess = {}
    for r in rows:
        for k in range(1, 6):
            for fixed in itertools.combinations(A, k):
                if all(r[a] is not None for a in fixed):
                    excess[frozenset((a, r[a]) for a in fixed)] = None
    for combination in excess:
        own = {p: [r for r in total[p] if all(r[a] == v for a, v in combination)] for p in total}
        rate = errors(own["baseline"]) / len(own["baseline"]) if own["baseline"] else before
        excess[combination] = errors(own["current"]) - len(own["current"]) * (rate + rise)
    least = 0.05 * errors(total["current"])
    large = {c: e for c, e in excess.items() if e > least} if rise > 0 else {}
    return {c for c, e in large.items() if not any(o > c and f > e + 1e-9 or o < c and f >= e - 1e-9 for o, f in large.items())}


@pytest.mark.parametrize("seed", [1, 2])
def test_failure_causes_equal_a_search_of_all_combinations(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(1_500):
        r = {a: rng.choice([None, f"{a}1", f"{a}1", f"{a}2", f"{a}3"]) for a in A} | {"period": "current" if i % 2 else "baseline"}
        planted = r["period"] == "current" and (r["client_id"], r["model_version"], r["environment"]) == ("client_id1", "model_version1", "environment1")
        r["status_code"] = 500 if rng.random() < (0.9 if planted else 0.03) else 200
        rows.append(r)
    table = spark.createDataFrame(rows, ", ".join(f"{a} string" for a in A) + ", period string, status_code int")
    found = {frozenset((a, r[a]) for a in A if r[a] is not None) for r in causes.find_failure_causes(table).collect()}
    assert found == all_causes(rows)
    assert {("client_id", "client_id1"), ("model_version", "model_version1"), ("environment", "environment1")} in found
    for one_sided in (table.filter("period = 'current'"), table.withColumn("status_code", F.lit(200)), table.limit(0)):
        assert causes.find_failure_causes(one_sided).collect() == []


def test_a_missing_version_comes_from_agreeing_requests(spark):
    events = spark.createDataFrame([("a", None), ("b", None), ("c", None), ("a", "v9")], "request_id string, model_version string")
    asked = spark.createDataFrame([("a", "v1"), ("a", "v1"), ("b", "v1"), ("b", "v2")], "request_id string, model_version string")
    found = causes.fill_model_version(events, asked).collect()
    assert sorted((r.request_id, r.model_version or "") for r in found) == [("a", "v1"), ("a", "v9"), ("b", ""), ("c", "")]


def patient_records(n, patients, seed=3):
    rng = np.random.default_rng(seed)
    high = rng.random(n) < 0.4
    frame = pd.DataFrame({f: np.round(rng.normal(50 + 9 * high * (i % 3), 6), 1) for i, f in enumerate(specs.FEATURES)})
    patient = np.where(rng.random(n) < 0.3, 0, rng.integers(0, patients, n))
    return frame.assign(record_id=np.arange(n), patient_id=patient, label=np.where(high, specs.POSITIVE, specs.NEGATIVE))


def test_a_patients_own_labels_never_change_its_scores(spark):
    rows = patient_records(600, 20)
    turned = rows.assign(label=np.where(rows.patient_id == 0, specs.POSITIVE, rows.label))
    scores = [
        {r.record_id: r.score for r in label_errors.score_without_own_patient(spark.createDataFrame(t)).filter("patient_id = 0").collect()}
        for t in (rows, turned)
    ]
    assert scores[0] == scores[1] and len(scores[0]) > 100
    assert all(0 <= s <= 1 for s in scores[0].values())


def test_scores_are_null_where_others_lack_a_class(spark):
    rows = patient_records(40, 2)
    rows["label"] = np.where(rows.patient_id == 0, rows.label, specs.NEGATIVE)
    found = label_errors.find_label_errors(spark.createDataFrame(rows)).collect()
    assert {(r.patient_id, r.score is None, r.suspect) for r in found if r.patient_id == 0} == {(0, True, False)}
    assert all(r.score is not None for r in found if r.patient_id == 1)
    assert label_errors.find_label_errors(spark.createDataFrame(rows).limit(0)).collect() == []


def test_swapped_labels_become_suspects(spark):
    rows = patient_records(3_000, 200)
    swapped = np.random.default_rng(4).random(len(rows)) < 0.05
    other = np.where(rows.label == specs.POSITIVE, specs.NEGATIVE, specs.POSITIVE)
    found = label_errors.find_label_errors(spark.createDataFrame(rows.assign(label=np.where(swapped, other, rows.label)))).collect()
    suspects = {r.record_id for r in found if r.suspect}
    assert len(suspects & set(np.flatnonzero(swapped))) >= 0.5 * swapped.sum()
    assert len(suspects - set(np.flatnonzero(swapped))) < 0.1 * len(rows)


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_least_of_all(seed):
    rng = np.random.default_rng(seed)
    hours = [rng.normal(rng.choice([0, 0, 3]), 1, rng.integers(1, 6)) for _ in range(9)]
    values = np.concatenate(hours)
    penalty = 3 * values.var() * np.log(len(values))

    def cost(begins):
        parts = [np.concatenate(hours[a:b]) for a, b in zip(begins, [*begins[1:], 9])]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1)

    n, mean = np.array([len(h) for h in hours], float), np.array([h.mean() for h in hours])
    found = changepoints.cheapest_cuts(n, mean, np.array([h.var() * len(h) for h in hours]), penalty)
    best = min(cost([0, *cuts]) for k in range(9) for cuts in itertools.combinations(range(1, 9), k))
    assert found[0] == 0 and abs(cost(found) - best) < 1e-9


def test_level_changes_are_found_where_they_are(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(5)
    rows = [(at + dt.timedelta(minutes=10 * i), float(rng.normal(5 if i < 600 else 8, 1)), 0.1) for i in range(1_200)]
    rows += [(at, float("nan"), None), (at, float("inf"), 0.1), (None, 4.0, 0.1), (dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc), 8.0, 0.1)]
    table = spark.createDataFrame(rows, "t timestamp, x double, same double")
    stretches = {}
    for moved in (0, 1e6):
        hours = changepoints.hourly_sums(table, F.col("t"), {"x": F.col("x") + moved, "same": F.col("same")})
        stretches[moved] = sorted(changepoints.find_level_changes(hours).collect(), key=lambda r: (r.signal, r.started_at))
    same, first, second = stretches[0]
    assert (same.value_count, same.change) == (1_202, None) and (first.value_count, second.value_count) == (600, 601)
    assert second.started_at.replace(tzinfo=None) == dt.datetime(2026, 3, 5, 4) and abs(second.change - 3) < 0.3 and first.change is None
    assert [r.started_at for r in stretches[0]] == [r.started_at for r in stretches[1e6]]
    assert changepoints.find_level_changes(hours.limit(0)).collect() == []
