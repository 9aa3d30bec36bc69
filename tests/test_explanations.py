"""Score explanations, critical paths and the comparison of AUROC values, each against a plain version on built rows."""

from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import models as M
from riskqa.operators.challengers import compare_auroc
from riskqa.operators.critical_path import trace_critical_path
from riskqa.operators.explain import explain_scores, forest_nodes


def value(nodes, node, x, known):
    """A tree's value for the known features: the record's branch there, the weighted mean of both elsewhere."""
    node = nodes[node]
    weight = sum(node.impurityStats)
    if node.leftChild < 0:
        return node.impurityStats[1] / weight
    at = node.split.featureIndex
    left, right = (value(nodes, c, x, known) for c in (node.leftChild, node.rightChild))
    if at in known:
        return left if x[at] <= node.split.leftCategoriesOrThreshold[0] else right
    share = sum(nodes[node.leftChild].impurityStats) / weight
    return share * left + (1 - share) * right


def test_contributions_are_shapley_values(spark, tmp_path):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame(rng.normal(60, 10, (400, 6)).round(), columns=list(specs.FEATURES)).assign(record_id=range(400))
    frame["diastolic_blood_pressure"] = 5.0  # no tree can split on it
    high = frame.heart_rate + 5 * (frame.body_temperature > 60) * (frame.oxygen_saturation - 60) + rng.normal(0, 5, 400) > 60
    rows = spark.createDataFrame(frame.assign(label=np.where(high, specs.POSITIVE, specs.NEGATIVE)))
    model = M.fit(M.forest_pipeline(trees=4, depth=4, min_leaf=3), rows)
    model.save(f"{tmp_path}/model")
    found = explain_scores(rows, f"{tmp_path}/model").toPandas()
    score = {r.record_id: r.score for r in M.predict(model, rows, keep=["record_id"]).collect()}
    assert len(found) == 2_400 and found.base_score.nunique() == 1
    sums = found.groupby("record_id").contribution.sum() + found.base_score[0]
    assert all(abs(sums[i] - s) < 1e-9 for i, s in score.items())
    assert all(abs(r.score - score[r.record_id]) < 1e-9 for r in found.itertuples())
    assert (found[found.feature == "diastolic_blood_pressure"].contribution == 0).all()
    trees = forest_nodes(spark, f"{tmp_path}/model")
    for i in range(3):
        x = frame.loc[i, list(specs.FEATURES)].to_numpy()
        of = {known: np.mean([value(t, 0, x, known) for t in trees.values()]) for k in range(7) for known in combinations(range(6), k)}
        own = found[found.record_id == i].set_index("feature").contribution
        for f, name in enumerate(specs.FEATURES):
            steps = [of[tuple(sorted(p[: p.index(f) + 1]))] - of[tuple(sorted(p[: p.index(f)]))] for p in permutations(range(6))]
            assert abs(own[name] - np.mean(steps)) < 1e-9
    assert explain_scores(rows.limit(0), f"{tmp_path}/model").collect() == []


SPAN = "trace_id string, request_id string, span_id string, parent_span_id string, service string, name string, kind int, start_ns long, end_ns long"


def plain_path(spans):
    """Path time per span of one request, by recursion."""
    kept = {}
    for s in sorted((s for s in spans if s[3] is not None and s[3] > s[2]), key=lambda s: (s[2], -s[3], s[1] is not None, s[1] or "")):
        kept.setdefault(s[0], s)
    roots = [s for s in kept.values() if s[1] not in kept]
    times = {}

    def walk(span, start, end):
        left, free = end - start, end
        cut = [(max(c[2], start), min(c[3], end), c) for c in kept.values() if c[1] == span[0] != c[0]]
        for a, b, child in sorted((c for c in cut if c[0] < c[1]), key=lambda c: (-c[1], c[0], c[2][0])):
            if b <= free:
                walk(child, a, b)
                left, free = left - (b - a), a
        if left:
            times[span[0]] = left

    if roots:
        root = min(roots, key=lambda s: (s[2] - s[3], s[2], s[0]))
        walk(root, root[2], root[3])
        assert sum(times.values()) == root[3] - root[2]
    return times


def test_critical_paths_equal_a_recursive_version(spark):
    rng = np.random.default_rng(2)
    requests = {"r0": [], "loop": [("a", "b", 0, 9), ("b", "a", 0, 9), ("c", "c", 0, 9)], "open": [("a", None, 0, None), ("b", None, 5, 5)]}
    for r in range(150):
        n = rng.integers(1, 25)
        spans = []
        for i in range(n):
            start = int(rng.integers(0, 60))
            parent = None if rng.random() < 0.1 else f"s{rng.integers(0, n + 1)}" if rng.random() < 0.2 else f"s{rng.integers(0, max(i, 1))}"
            spans.append((f"s{rng.integers(0, n)}" if rng.random() < 0.1 else f"s{i}", parent, start, start + int(rng.integers(-1, 40))))
        requests[f"r{r}"] = spans
    rows = [("t", r, s, p, "api", "call", 2, a, b) for r, spans in requests.items() for s, p, a, b in spans]
    table = spark.createDataFrame(rows, SPAN)
    found = {}
    for row in trace_critical_path(table).collect():
        found.setdefault(row.request_id, {})[row.span_id] = round(row.path_ms * 1e6)
    assert found == {r: times for r, spans in requests.items() if (times := plain_path(spans))}
    assert trace_critical_path(table.limit(0)).collect() == []


def placements(scores, labels):
    p, n = scores[labels], scores[~labels]
    wins = (p[:, None] > n).astype(float) + 0.5 * (p[:, None] == n)
    return wins.mean(axis=1), wins.mean(axis=0)


def test_auroc_comparison_equals_the_all_pairs_formula(spark):
    rng = np.random.default_rng(3)
    labels = rng.random(120) < 0.4
    scores = {run: np.round(labels * lift + rng.normal(0, 1, 120), 1) for run, lift in (("a", 2.0), ("b", 0.2), ("c", 1.9))}
    rows = [(run, i, i, labels[i], s[i]) for run, s in scores.items() for i in range(120) if run != "c" or i < 90]
    rows += [("a", 5, -1, labels[5], 99.0), ("alone", 500, 1, True, 0.5), ("one", 0, 1, labels[0], 0.5)]
    table = spark.createDataFrame([(r, i, s, specs.POSITIVE if y else specs.NEGATIVE, float(v)) for r, i, s, y, v in rows],
                                  "run_name string, record_id long, score_id long, label string, clean_score double")
    found = {(r.first_run, r.second_run): r for r in compare_auroc(table).collect()}
    assert set(found) == {*combinations("abc", 2), ("a", "one"), ("b", "one"), ("c", "one")}
    for first, second in combinations("abc", 2):
        n = 90 if second == "c" else 120
        (p1, n1), (p2, n2) = (placements(scores[r][:n], labels[:n]) for r in (first, second))
        error = np.sqrt((p1 - p2).var(ddof=1) / len(p1) + (n1 - n2).var(ddof=1) / len(n1))
        r = found[first, second]
        assert (r.records, r.positives) == (n, labels[:n].sum())
        assert np.allclose([r.first_auroc, r.second_auroc, r.difference, r.standard_error], [p1.mean(), p2.mean(), p1.mean() - p2.mean(), error])
    assert [found[k].verdict for k in (("a", "b"), ("a", "c"), ("b", "c"), ("a", "one"))] == ["first", "undecided", "second", "undecided"]
    assert found["a", "one"].first_auroc is None and found["a", "one"].standard_error is None
