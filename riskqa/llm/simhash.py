"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into two pieces more than the bits they may differ in, so that any close pair agrees on two whole
pieces. Fingerprints that share a pair of pieces meet in a block, where their bit distance is counted. Equal
fingerprints are one item throughout, and each block passes on a few links that join its clusters, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table, saved, unused_name
from riskqa.llm.graph import components, deal_tiles, local_roots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Shingles of one text that are hashed at a time.
STEP = 100_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs without white space, A to Z in lower case. A bit is set if more than half of the shingles' hashes have
    it. A text with fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), STEP):
        shingles = [joined[a:b] for a, b in zip(starts[at : at + STEP], ends[at : at + STEP], strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, *, text: str = "text", into: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as a long; an existing column ``into`` is replaced."""

    def compute(texts: pa.Array) -> list[int]:
        return [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]

    return add_column(docs, text, into, "bigint", compute)


def block_masks(max_distance: int) -> list[int]:
    """A mask for every pair of the pieces into which a fingerprint is cut, as signed 64-bit numbers."""
    pieces = max_distance + 2
    edges = [round(64 * i / pieces) for i in range(pieces + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(parts, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` whose distance is small enough."""
    masks = block_masks(max_distance)
    blocks = F.array(*(F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)))
    rows = prints.select("fp", F.explode(blocks).alias("block")).select("fp", "block.k", "block.bits")
    tiles = deal_tiles(rows, ["k", "bits"], "fp")
    key = ["k", "bits", "tile"]
    # A tile's rows arrive together, in order
    dealt = tiles.repartition(*key).sortWithinPartitions(*key, "side", "fp").select(*key, "side", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows])
            cut = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            if len(cut):
                yield links_of_tiles(rows[: cut[-1]], max_distance)
                rows = rows[cut[-1] :]
            rest = rows
        if rest is not None:
            yield links_of_tiles(rest, max_distance)

    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def links_of_tiles(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links of whole tiles; ``rows`` holds three key columns, the side and the fingerprint, tile by tile."""
    ends = np.flatnonzero(np.append((rows[1:, :3] != rows[:-1, :3]).any(axis=1), True)) + 1
    starts = np.append(0, ends[:-1])
    small = ends - starts <= 8
    found = []
    inside = np.repeat(np.where(small, ends, 0), ends - starts)
    for shift in range(1, 8):  # all small tiles at once: each row with the one `shift` rows below
        i = np.flatnonzero(np.arange(len(rows)) + shift < inside)
        found.append(links_between(rows[i], rows[i + shift], max_distance))
    for a, b in zip(starts[~small], ends[~small], strict=True):
        tile = rows[a:b]
        within = tile[0, 3] == 0
        left = tile[tile[:, 3] < 2, 4]
        right = tile[tile[:, 3] == 2, 4]
        other = left if within else right
        i, j = np.nonzero(np.bitwise_count((left[:, None] ^ other[None, :]).view(np.uint64)) <= max_distance)
        nodes = np.concatenate([left, right])
        root = local_roots(len(nodes), i, j + (0 if within else len(left)))
        moved = root != np.arange(len(root))
        found.append(np.column_stack([nodes[moved], nodes[root[moved]]]))
    pairs = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def links_between(one: np.ndarray, two: np.ndarray, max_distance: int) -> np.ndarray:
    near = np.bitwise_count((one[:, 4] ^ two[:, 4]).view(np.uint64)) <= max_distance
    return np.column_stack([one[near, 4], two[near, 4]])


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links, per row of ``docs``.

    Texts without words share fingerprint 0 and are linked like any others. Rows without an id get a component but never
    name one; it is null where no member has an id. Repeated rows are kept.
    """
    printed = saved(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words=shingle_words).drop("text"))
    prints = saved(printed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")))
    linked = components(close_links(prints.select("fp"), max_distance))
    member = prints.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    member = member.select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
