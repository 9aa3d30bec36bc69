"""How much each feature adds to a forest's score: exact Shapley values from the paths of its trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa import specs

# Records and leaves that are looked at together, so that their part of the table stays in the processor's cache.
RECORDS, LEAVES = 128, 256


def forest_nodes(spark: SparkSession, model_path: str) -> dict[int, dict]:
    """The nodes of each tree of a saved pipeline's forest; their number follows from its trees and depth, not from the data."""
    return PipelineModel.load(model_path).stages[-1].nodes()


class Leaves:
    """All leaves of a forest: the range of each feature that leads there, and what a record adds by following it or not.

    A feature unknown to the model sends a record both ways, by the training weight that went each way. So a leaf counts with
    its value, times the share of weight for each unknown feature on its path, if the known features lead there. ``table`` holds
    each feature's Shapley value in that little game for every set of features that lead a record to the leaf.
    """

    def __init__(self, trees: dict[int, dict], n_features: int):
        low, high, share, value = [], [], [], []
        for nodes in trees.values():
            everywhere = (np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))
            todo = [(nodes[0], *everywhere)]
            while todo:
                node, above, upto, went = todo.pop()
                weight = sum(node.impurityStats)
                if node.leftChild < 0:
                    low.append(above), high.append(upto), share.append(went)
                    value.append(node.impurityStats[1] / weight / len(trees))
                    continue
                at, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
                for child, bound in ((node.leftChild, upto), (node.rightChild, above)):
                    own = [above.copy(), upto.copy(), went.copy()]
                    side = own[1] if bound is upto else own[0]
                    side[at] = min(side[at], cut) if bound is upto else max(side[at], cut)
                    own[2][at] *= sum(nodes[child].impurityStats) / weight
                    todo.append((nodes[child], *own))
        low, high, shares, self.value = np.array(low), np.array(high), np.array(share), np.array(value)
        self.base = float((self.value * shares.prod(axis=1)).sum())
        self.table = np.stack([self.contributions(shares, met) for met in range(1 << n_features)], axis=1)
        # Between two neighbouring cuts of a feature, a record meets the same leaves' ranges: one row of bits for each such step
        self.cuts = [np.setdiff1d([low[:, f], high[:, f]], [-np.inf, np.inf]) for f in range(n_features)]
        self.met = []
        for f, cuts in enumerate(self.cuts):
            upper = np.append(cuts, np.inf)[:, None]
            self.met.append(((low[:, f] < upper) & (upper <= high[:, f])).astype(np.uint8 if n_features <= 8 else np.int64) << f)

    def contributions(self, shares: np.ndarray, met: int) -> np.ndarray:
        """Shapley values per leaf for records that meet the ranges of the features in ``met``."""
        n = shares.shape[1]
        follows = [bool(met >> f & 1) for f in range(n)]
        out = np.zeros_like(shares)
        for f in range(n):
            others = [g for g in range(n) if g != f]
            for k in range(n):
                weight = factorial(k) * factorial(n - 1 - k) / factorial(n)
                for known in combinations(others, k):
                    if all(follows[g] for g in known):
                        unknown = shares[:, [g for g in others if g not in known]].prod(axis=1)
                        out[:, f] += weight * unknown * (follows[f] - shares[:, f])
        return out * self.value[:, None]

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contributions and score of every record."""
        n_leaves, n_sets, n = self.table.shape
        found, scores = np.zeros((len(x), n)), np.zeros(len(x))
        steps = [np.searchsorted(cuts, x[:, f]) for f, cuts in enumerate(self.cuts)]
        for first in range(0, n_leaves, LEAVES):
            leaves = slice(first, first + LEAVES)
            table, value = self.table[leaves].reshape(-1, n), self.value[leaves]
            rows, masks = np.arange(len(value)) * n_sets, [met[:, leaves] for met in self.met]
            for at in range(0, len(x), RECORDS):
                part = slice(at, at + RECORDS)
                met = sum(mask[step[part]] for mask, step in zip(masks, steps))
                found[part] += table.take(rows + met, axis=0).sum(axis=1)
                scores[part] += (met == n_sets - 1) @ value
        return found, scores


def explain_scores(rows: DataFrame, model_path: str, key: str = "record_id", features: Sequence[str] = specs.FEATURES) -> DataFrame:
    """Six rows per record, one per feature: ``base_score``, the feature's ``contribution`` and the forest's ``score``.

    ``features`` come in training order and are never null; each tree has the splits of a forest saved at ``model_path``.
    """
    spark = rows.sparkSession
    leaves = spark.sparkContext.broadcast(Leaves(forest_nodes(spark, model_path), len(features)))
    key_type = dict(rows.dtypes)[key]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = leaves.value.explain(batch[list(features)].to_numpy(float))
            yield pd.DataFrame({key: batch[key], "contributions": list(found), "score": scores})

    out = rows.select(key, *features).mapInPandas(explain, f"{key} {key_type}, contributions array<double>, score double")
    parts = [F.struct(F.lit(f).alias("feature"), F.col("contributions")[i].alias("contribution")) for i, f in enumerate(features)]
    return out.select(key, "score", F.inline(F.array(*parts))).select(key, "feature", F.lit(leaves.value.base).alias("base_score"), "contribution", "score")
