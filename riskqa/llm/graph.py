"""Pair search inside large groups, and connected components, both without a task that holds a whole group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa.llm.batches import saved, unused_name

# Rows of a group that one task compares with each other.
TILE_ROWS = 2_000


def deal_tiles(rows: DataFrame, group: list[str], item: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal the rows of each group so that every pair of the group meets in exactly one tile pair.

    A group of up to ``tile_rows`` rows is one tile. A larger one is cut by a hash of ``item`` into tiles, and each row is
    sent to the pairs that hold its tile. Groups of one row are left out. Adds ``tile`` (the pair's number in its group) and
    ``side``: 0 where a tile is paired with itself and all its pairs are to be compared, else 1 for rows of the first tile
    and 2 for rows of the second, to be compared across only.
    """
    sizes = rows.groupBy(*group).count().filter("count > 1")
    tiles = F.ceil(F.col("count") / tile_rows)
    own = F.pmod(F.xxhash64(item), F.col("tiles"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") == low, 1).otherwise(2)
    other = rows.join(sizes.select(*group, tiles.alias("tiles")), group).withColumn("own", own)
    other = other.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    dealt = other.withColumn("tile", low * F.col("tiles") + high).withColumn("side", side)
    return dealt.drop("own", "other", "tiles")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index of each node's component, for nodes 0 to n - 1 and links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its smallest neighbour, then
    the node itself and its smaller neighbours are. Every step works on single links, so no node's neighbours have to fit
    into one task, and the number of rounds grows with the logarithm of the largest component.
    """
    links = saved(turned(links.filter("a != b")).distinct())
    before = None
    while True:
        links = saved(to_smallest(larger_to_smallest(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def turned(links: DataFrame) -> DataFrame:
    """Each link from its larger node ``a`` to its smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return turned(moved.union(least)).distinct()
