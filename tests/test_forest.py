"""Random forests against plain versions, on rows made up for the test."""

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.operators import models as M
from riskqa.operators.forest import BINS, best_splits, borders, descend


def gini(rows, weights):
    weighted = rows * weights
    return weighted.sum() - (weighted**2).sum() / weighted.sum()


def test_splits_equal_a_search_over_all_of_them():
    rng = np.random.default_rng(4)
    weights, counts = np.array([0.7, 1.8]), rng.integers(0, 9, (3, 5, 2, BINS)) * (rng.random((3, 5, 2, BINS)) < 0.3)
    counts[:, 4] = 0  # no row reaches this node
    allowed = np.array([[1, 1, 1], [1, 0, 1], [0, 1, 0], [1, 1, 0], [1, 1, 1]], bool)
    feature, cut, left, right = best_splits(counts, weights, allowed, min_leaf=12)
    for node in range(5):
        found = {}
        for f in np.flatnonzero(allowed[node]):
            for b in range(BINS):
                a, z = counts[f, node, :, : b + 1].sum(axis=1), counts[f, node, :, b + 1 :].sum(axis=1)
                if min(a.sum(), z.sum()) >= 12:
                    found[f, b] = gini(a + z, weights) - gini(a, weights) - gini(z, weights)
        if node == 4:
            assert not found and cut[node] == -1
        else:
            assert np.isclose(found[feature[node], cut[node]], max(found.values()))
            assert (left[node] == counts[feature[node], node, :, : cut[node] + 1].sum(axis=1)).all()
            assert (right[node] == counts[feature[node], node, :, cut[node] + 1 :].sum(axis=1)).all()


def test_borders_part_all_values_if_they_are_few():
    assert borders(np.array([3.0, 1.0, np.nan, 1.0, 2.0])).tolist() == [1.5, 2.5]
    assert borders(np.full(9, 5.0)).tolist() == []
    many = borders(np.arange(3_200.0))
    assert len(many) == BINS - 1 and np.allclose(np.diff(many), 100, atol=1)


def test_rows_reach_the_nodes_that_a_walk_from_the_root_finds():
    rng = np.random.default_rng(6)
    bins, feature, cut = rng.integers(0, BINS, (6, 300)).astype(np.uint8), rng.integers(0, 6, 63), rng.integers(0, BINS, 63).astype(np.uint8)
    cut[[4, 20]] = BINS  # no split: every row goes left
    for levels in range(1, 7):
        for row, place in zip(bins.T, descend(bins, feature, cut, levels)):
            node = 0
            for _ in range(levels):
                node = 2 * node + (1 if row[feature[node]] <= cut[node] else 2)
            assert node == 2**levels - 1 + place


def test_every_row_is_counted_and_a_saved_forest_scores_alike(spark, tmp_path):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame(rng.normal(60, 10, (25_000, 6)), columns=list(specs.FEATURES)).assign(record_id=range(25_000))
    rows = spark.createDataFrame(frame.assign(label=np.where(frame.heart_rate + frame.body_temperature > 130, specs.POSITIVE, specs.NEGATIVE)))
    model = M.fit(M.forest_pipeline(trees=12, depth=4, min_leaf=50), rows, partitions=3)
    trees = model.stages[-1].nodes()
    assert len(trees) == 12
    for nodes in trees.values():
        assert abs(sum(nodes[0].impurityStats) / 25_000 - 1) < 0.05  # drawn with replacement: as many as there are, nearly
        for node in nodes.values():
            if node.leftChild > 0:
                assert np.allclose(np.add(nodes[node.leftChild].impurityStats, nodes[node.rightChild].impurityStats), node.impurityStats)
    scores = M.predict(model, rows, keep=["record_id", "label"]).toPandas()
    assert ((scores.prediction == scores.label).mean()) > 0.9
    model.save(f"{tmp_path}/model")
    again = M.predict(PipelineModel.load(f"{tmp_path}/model"), rows, keep=["record_id", "label"]).toPandas()
    assert again.equals(scores)
    assert M.predict(model, rows.filter(F.lit(False))).collect() == []
