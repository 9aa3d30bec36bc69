"""Random forests of two classes, grown level by level from counts that Spark adds up over the whole table.

Values are put into at most 32 bins per feature, so a row takes a few bytes. For each level of all trees, every partition
counts its rows per node, feature, bin and class; the counts are added up per tree, and each node takes its best split.
Counts are whole numbers, so the same rows, partitions and seed give the same forest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil, exp, factorial, sqrt
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Rows from which the borders of the bins are taken; all rows are then counted.
BORDER_ROWS = 100_000
# The threshold of a node without a split: every row goes left, and all nodes below have its class weights.
NO_SPLIT = sys.float_info.max
# A row is drawn for a tree once for each of these that its random number of 16 bits exceeds (Poisson with mean 1).
DRAWS = np.floor(np.cumsum([exp(-1) / factorial(k) for k in range(8)]) * 65_536 - 0.5).astype(np.uint16)


def borders(values: np.ndarray) -> np.ndarray:
    """Thresholds between the bins of one feature: between all values if they are few, else at even shares of the rows."""
    distinct = np.unique(values[~np.isnan(values)])
    if len(distinct) > BINS:
        at = np.unique(np.nanquantile(values, np.arange(1, BINS) / BINS, method="lower"))
        after = np.searchsorted(distinct, at, side="right")
        return (at[after < len(distinct)] + distinct[after[after < len(distinct)]]) / 2
    return (distinct[:-1] + distinct[1:]) / 2


def times_drawn(seed: list[int], rows: int) -> np.ndarray:
    """How often each of some rows is drawn, with replacement, for a tree."""
    random = np.random.default_rng(seed).integers(0, 2**64, -(-rows // 4), np.uint64).view(np.uint16)[:rows]
    times = np.zeros(rows, np.uint8)
    for least in DRAWS:
        times += (random > least).view(np.uint8)
    return times


def descend(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The place within its level of the node that each row reaches in a tree; node i has the children 2i+1 and 2i+2.

    ``bins`` has one line of bytes per feature. All rows are compared at every node, and the answers are joined from the last
    level up: numpy does this many times faster than looking up each row's own nodes.
    """
    place = np.zeros((2**levels, 1), np.uint8)
    for level in reversed(range(levels)):
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        right = -(bins[feature[here]] > cut[here, None]).view(np.uint8)  # all bits set where a row goes right
        left = place[::2]
        place = left ^ ((left ^ (place[1::2] | np.uint8(2 ** (levels - 1 - level)))) & right)
    return place[0]


def best_splits(counts: np.ndarray, weights: np.ndarray, allowed: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Feature, last bin on the left (-1: no split) and the rows per class on both sides, for every node of a level.

    ``counts`` has the axes feature, node, class and bin; ``allowed`` says which features a node may use. The best split
    lowers the weighted Gini impurity most.
    """
    left = counts.cumsum(axis=3)
    right = left[..., -1:] - left

    def purity(rows):
        weighted = rows * weights[:, None]
        total = weighted.sum(axis=2)
        return np.divide((weighted**2).sum(axis=2), total, out=np.zeros_like(total), where=total > 0)

    whole = purity(left[..., -1:])
    gain = purity(left) + purity(right) - whole
    fits = (left.sum(axis=2) >= min_leaf) & (right.sum(axis=2) >= min_leaf) & allowed.T[:, :, None] & (gain > 1e-9 * whole)
    gain = np.where(fits, gain, -1.0).transpose(1, 0, 2).reshape(counts.shape[1], -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(gain))
    feature, cut = np.divmod(best, counts.shape[3])
    found = gain[nodes, best] > 0
    return np.where(found, feature, 0), np.where(found, cut, -1), left[feature, nodes, :, cut], right[feature, nodes, :, cut]


class Forest(Estimator):
    """Grows ``trees`` trees, each on its own draw of the rows with replacement.

    A node chooses among as many random features as the root of their number, rounded up (a single tree: among all).
    ``weight_col`` holds one weight per class of ``label_col`` (0 or 1); ``min_leaf`` is the least number of drawn rows in a leaf.
    """

    def __init__(self, features_col: str, label_col: str, weight_col: str, trees: int, depth: int, min_leaf: int, seed: int):
        super().__init__()
        self.features_col, self.label_col, self.weight_col = features_col, label_col, weight_col
        self.trees, self.depth, self.min_leaf, self.seed = trees, depth, min_leaf, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        rows = dataset.select(F.col(self.label_col).cast("int").alias("label"), vector_to_array(self.features_col).alias("x"))
        classes = dataset.groupBy(F.col(self.label_col).cast("int")).agg(F.count("*"), F.max(self.weight_col)).collect()  # two rows
        if not classes:
            raise ValueError("a forest needs labelled rows")
        weights = np.zeros(2)
        for label, _, weight in classes:
            weights[label] = weight
        share = min(1.0, BORDER_ROWS / sum(r[1] for r in classes))
        sample = np.array([r.x for r in (rows.sample(share, seed=self.seed) if share < 1 else rows).select("x").collect()])
        cuts = [borders(column) for column in sample.T]

        def to_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    columns = [np.searchsorted(c, batch[str(f)]) for f, c in enumerate(cuts)]
                    yield pd.DataFrame({"rows": [np.stack([*columns, batch.label], axis=1).astype(np.uint8).tobytes()]})

        columns = rows.select("label", *(F.col("x")[f].alias(str(f)) for f in range(len(cuts))))
        binned = columns.mapInPandas(to_bins, "rows binary").persist()
        try:
            return self._grow(binned, cuts, weights)
        finally:
            binned.unpersist()

    def _grow(self, binned: DataFrame, cuts: list[np.ndarray], weights: np.ndarray) -> ForestModel:
        n, trees, seed, min_leaf = len(cuts), self.trees, self.seed, self.min_leaf
        tried = ceil(sqrt(n)) if trees > 1 else n
        inner = 2**self.depth - 1
        feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS, np.uint8)
        stats = np.zeros((trees, 2 * inner + 1, 2))
        for level in range(self.depth):
            first, nodes = 2**level - 1, 2**level

            def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                counts = np.zeros((trees, n, nodes * 2 * BINS))
                for block in (b for batch in batches for b in batch["rows"]):
                    table = np.frombuffer(block, np.uint8).reshape(-1, n + 1).T.copy()
                    own, checksum = table.astype(np.intp), crc32(block)
                    for tree in range(trees):
                        times = times_drawn([seed, tree, checksum], table.shape[1]).astype(float)
                        at = (descend(table, feature[tree], cut[tree], level) * np.intp(2) + own[n]) * BINS
                        for f in range(n):
                            counts[tree, f] += np.bincount(at + own[f], times, counts.shape[2])
                yield pd.DataFrame({"tree": range(trees), "counts": [c.astype(np.int32).tobytes() for c in counts]})

            def choose(parts: pd.DataFrame) -> pd.DataFrame:
                tree = int(parts.tree.iloc[0])
                counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in parts.counts).reshape(n, nodes, 2, BINS)
                allowed = np.random.default_rng([seed, tree, level]).random((nodes, n)).argsort(axis=1) < tried
                found = best_splits(counts, weights, allowed, min_leaf)
                return pd.DataFrame({"tree": [tree], **{k: [v.ravel()] for k, v in zip(("feature", "cut", "left", "right"), found)}})

            found = binned.mapInPandas(count, "tree int, counts binary").groupBy("tree").applyInPandas(
                choose, "tree int, feature array<long>, cut array<long>, left array<long>, right array<long>")
            here = np.arange(first, first + nodes)
            for r in found.collect():  # one row per tree
                left, right = (np.reshape(side, (nodes, 2)) * weights for side in (r.left, r.right))
                if level == 0:
                    stats[r.tree, 0] = left[0] + right[0]
                split = (np.array(r.cut) >= 0) & ((level == 0) | (cut[r.tree, (here - 1) // 2] < BINS))
                feature[r.tree, here], cut[r.tree, here] = np.where(split, r.feature, 0), np.where(split, r.cut, BINS)
                own = stats[r.tree, here]
                stats[r.tree, 2 * here + 1] = np.where(split[:, None], left, own)
                stats[r.tree, 2 * here + 2] = np.where(split[:, None], right, own)
        padded = np.full((n, BINS + 1), NO_SPLIT)
        for f, c in enumerate(cuts):
            padded[f, : len(c)] = c
        return ForestModel(featuresCol=self.features_col, trees=trees, splitFeatures=feature.ravel().tolist(),
                           thresholds=padded[feature, cut].ravel().tolist(), classWeights=stats.ravel().tolist())


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A grown forest; adds ``_probability``, the mean over the trees of the class shares in a row's leaf."""

    featuresCol = Param(Params._dummy(), "featuresCol", "vector column with the features", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    splitFeatures = Param(Params._dummy(), "splitFeatures", "per tree and inner node, the feature it splits on", TypeConverters.toListInt)
    thresholds = Param(Params._dummy(), "thresholds", "per tree and inner node, the largest value that goes left", TypeConverters.toListFloat)
    classWeights = Param(Params._dummy(), "classWeights", "per tree, node and class, the training weight there", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol=None, trees=None, splitFeatures=None, thresholds=None, classWeights=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split features, thresholds and class weights, one row per tree."""
        trees = self.getOrDefault("trees")
        feature, threshold, weights = (np.array(self.getOrDefault(p)) for p in ("splitFeatures", "thresholds", "classWeights"))
        return feature.reshape(trees, -1), threshold.reshape(trees, -1), weights.reshape(trees, -1, 2)

    def nodes(self) -> dict[int, dict]:
        """The nodes of each tree by number, with the field names of Spark's saved trees; a leaf has the children -1."""
        out: dict[int, dict] = {}
        for tree, (feature, threshold, weights) in enumerate(zip(*self.arrays())):
            nodes, todo = out.setdefault(tree, {}), [0]
            while todo:
                i = todo.pop()
                leaf = i >= len(feature) or threshold[i] == NO_SPLIT
                split = None if leaf else SimpleNamespace(featureIndex=int(feature[i]), leftCategoriesOrThreshold=[float(threshold[i])])
                children = (-1, -1) if leaf else (2 * i + 1, 2 * i + 2)
                nodes[i] = SimpleNamespace(id=i, impurityStats=weights[i].tolist(), leftChild=children[0], rightChild=children[1], split=split)
                todo += [c for c in children if c > 0]
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, weights = self.arrays()
        inner = feature.shape[1]
        levels, leaves = (inner + 1).bit_length() - 1, weights[:, inner:]
        high = leaves[..., 1] / leaves.sum(axis=2)
        splits = threshold < NO_SPLIT
        cuts = [np.unique(threshold[splits & (feature == f)]) for f in range(feature.max() + 1)]
        cut = np.full(feature.shape, BINS, np.uint8)
        for f, c in enumerate(cuts):
            own = splits & (feature == f)
            cut[own] = np.searchsorted(c, threshold[own])

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=float)
            x = np.stack(rows.to_numpy())
            bins = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]).astype(np.uint8)
            return pd.Series(sum(h.take(descend(bins, f, c, levels)) for f, c, h in zip(feature, cut, high)) / len(high))

        high_risk = score(vector_to_array(self.getOrDefault("featuresCol")))
        return dataset.withColumn("_probability", array_to_vector(F.array(1 - high_risk, high_risk)))
