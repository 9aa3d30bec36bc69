"""Near-duplicate embeddings by exact cosine similarity, in tiles ordered by principal components.

Vectors are turned onto the principal axes of the whole table. Close vectors lie close on the leading axes, so only
neighbouring cells of a grid over these are compared, tile by tile. A tile sums the leading components first; the norms
of what is left bound the rest of each product, and a tile is done once no pair can still reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import read_table, saved
from riskqa.llm.graph import components, deal_tiles, local_roots

THRESHOLD = 0.98
GRID_AXES = 2
# Components that are summed before each look at the bound.
STEPS = (8, 16, 32)
# Room for rounding wherever a bound, not the cosine itself, is compared.
SLACK = 1e-9


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of doubles."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For each vector size, the axes in order of the squares they hold over all rows, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, own in by_size(batch):
                rows = unit(matrix(own.column("vector")))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            cells = total.ravel()
            yield pa.RecordBatch.from_pydict({"size": np.full(len(cells), size), "cell": np.arange(len(cells)), "x": cells})

    cells = distinct.select("vector", "size").mapInArrow(moments, "size bigint, cell bigint, x double")
    found: dict[int, np.ndarray] = {}
    for row in cells.groupBy("size", "cell").agg(F.sum("x").alias("x")).collect():  # the squared size of a vector
        found.setdefault(row["size"], np.zeros(row["size"] ** 2))[row["cell"]] = row["x"]
    return {size: np.linalg.eigh(m.reshape(size, size))[1][:, ::-1] for size, m in found.items()}


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.filter(pa.array(sizes == size))


def grid_cells(distinct: DataFrame, axes, threshold: float) -> DataFrame:
    """``distinct`` with the cell of each vector on the leading axes; close vectors are at most one cell apart."""
    width = np.sqrt(2 - 2 * threshold) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own in by_size(batch):
                cells = np.floor(unit(matrix(own.column("vector"))) @ axes.value[size][:, :GRID_AXES] / width).astype(np.int64)
                yield own.append_column("cell", pa.array(cells.tolist(), pa.list_(pa.int64())))

    return distinct.mapInArrow(place, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, cell array<bigint>")


def compare_tile(rows: pa.Table, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a tile that are linked, as index pairs, and the root of each row's cluster in the tile."""
    side, visitor = rows["side"].to_numpy(), rows["visitor"].to_numpy()
    within = side[0] == 0
    left = np.flatnonzero(side < 2)
    right = left if within else np.flatnonzero(side == 2)
    vectors = unit(matrix(rows["vector"].combine_chunks()))
    turned = vectors @ axes
    squares = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
    alive = ~(visitor[left][:, None] & visitor[right][None, :])  # two visitors meet in a cell of their own
    if within:
        alive = np.triu(alive, 1)
    dots, at = np.zeros(alive.shape), 0
    for end in (*(s for s in STEPS if s < turned.shape[1]), turned.shape[1]):
        if not alive.any():
            break
        dots += turned[left, at:end] @ turned[right, at:end].T
        rest = np.sqrt(squares[:, end]) if end < turned.shape[1] else np.zeros(len(turned))
        alive &= dots + rest[left][:, None] * rest[right][None, :] >= threshold - SLACK
        at = end
    i, j = np.nonzero(alive)
    exact = np.concatenate([np.einsum("ij,ij->i", vectors[left[i[k : k + 50_000]]], vectors[right[j[k : k + 50_000]]]) for k in range(0, max(len(i), 1), 50_000)])
    a, b = left[i[exact >= threshold]], right[j[exact >= threshold]]
    return a, b, local_roots(len(turned), a, b)


def close_vectors(placed: DataFrame, axes, threshold: float) -> DataFrame:
    """``node``, ``links`` and ``root`` of each vector that is linked in a tile: how many vectors, and one to join it to."""
    ahead = [o for o in product((-1, 0, 1), repeat=GRID_AXES) if o > (0,) * GRID_AXES]
    shifts = F.array(*(F.array(*map(F.lit, o)) for o in [(0,) * GRID_AXES, *ahead]))
    rows = placed.withColumn("shift", F.explode(shifts)).withColumn("visitor", F.exists("shift", lambda x: x != 0))
    rows = rows.withColumn("cell", F.zip_with("cell", "shift", lambda c, s: c + s)).drop("shift")
    key = ["label", "size", "cell", "tile"]

    def run(tile: pa.Table) -> pa.Table:
        a, b, root = compare_tile(tile, axes.value[tile["size"][0].as_py()], threshold)
        node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        own = np.flatnonzero(links)
        return pa.table({"node": node[own], "links": links[own].astype(np.int64), "root": node[root[own]]})

    return deal_tiles(rows, key[:3], "node").groupBy(*key).applyInArrow(run, "node bigint, links bigint, root bigint")


def near_duplicate_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row: its close vectors of the same label.

    Rows without label or id, and vectors that are null, empty, zero or hold null or non-finite components, have no
    links. Vectors of different sizes are never linked. A repeated row counts as one more vector; ids must not be shared
    by different vectors.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(fit)
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = saved(distinct.withColumn("size", F.size("vector").cast("long")))
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(distinct))
    found = saved(close_vectors(grid_cells(distinct, axes, threshold), axes, threshold))
    clusters = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(clusters, "node", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c"))
    own = rows.withColumn("fit", F.coalesce(fit, F.lit(False)))
    joined = own.join(known.withColumn("fit", F.lit(True)), ["fit", "label", "vector"], "left")
    component = F.coalesce("c", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, how many others of its label are near duplicates, and the first of its cluster."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
