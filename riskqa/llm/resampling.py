"""Importance resampling towards a target corpus: draw the documents whose word runs are more usual there than here.

Every run of one to three words falls into one of a fixed number of buckets by its checksum. A bucket's gain says how much more
often it occurs in the target; a document's weight is the sum over its runs, and random noise on top makes the best documents a
weighted sample without replacement. A run's checksum follows from those of the run before it and of its last word. For the most
frequent words, and for all pairs of the very most frequent, checksums are computed once and broadcast; all others are computed
where they occur. Both ways give the same checksum, so bucket totals are exact and the vocabulary only saves time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, as_texts, read_table, saved, text_bytes, unused_name
from riskqa.llm.words import WORD_BYTES

BUCKETS = 10_000
# At most so many words have their checksums broadcast, and so many of these also form the broadcast pairs.
HEAD_WORDS = 20_000
PAIRED_WORDS = 200


def after_zero(state: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The states with the change that ``tables`` hold for each of their four bytes."""
    return tables[0][state & 255] ^ tables[1][state >> 8 & 255] ^ tables[2][state >> 16 & 255] ^ tables[3][state >> 24]


def zero_tables(powers: int) -> list[np.ndarray]:
    """How a checksum changes when 1, 2, 4, 8... zero bytes follow: each table is the one before it applied twice."""
    byte = np.arange(256)
    one = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)])
    tables = [np.stack([one, byte, byte << 8, byte << 16])]
    while len(tables) < powers:
        tables.append(np.stack([after_zero(own, tables[-1]) for own in tables[-1]]))
    return tables


ZEROS = zero_tables(31)


def joined(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two strings in a row from the checksum of each and the ``length`` of the second, in bytes."""
    state = before.copy()
    for tables in ZEROS:
        if not length.any():
            break
        odd = np.flatnonzero(length & 1)
        state[odd] = after_zero(state[odd], tables)
        length = length >> 1
    return state ^ after


class Head:
    """The frequent words, most frequent first, with their checksums, and those of all pairs of the first ``paired``."""

    def __init__(self, frequent: list[bytes], paired: int):
        self.place = {w: i for i, w in enumerate(frequent)}
        self.words = np.fromiter(map(crc32, frequent), np.int64)
        first = frequent[:paired]
        self.paired = len(first)
        self.pairs = np.fromiter((crc32(a + b" " + b) for a in first for b in first), np.int64)


def run_checksums(own: pa.Array, head: Head) -> Iterator[np.ndarray]:
    """Checksums of all runs of one, two and three consecutive words."""
    coded = own.dictionary_encode()
    distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    place = np.fromiter(map(head.place.get, distinct, repeat(-1)), np.int64, len(distinct))
    one = looked_up(head.words, place, lambda rare: np.fromiter(map(crc32, compress(distinct, rare)), np.int64))[code]
    yield one
    place, length = place[code], pc.binary_length(own).to_numpy()
    space = np.full(len(one), crc32(b" "))
    after = joined(space, one, length)  # of a space and the word
    paired = np.where((place >= 0) & (place < head.paired), place, -1)
    pair = np.where((paired[:-1] >= 0) & (paired[1:] >= 0), paired[:-1] * head.paired + paired[1:], -1)
    two = looked_up(head.pairs, pair, lambda rare: joined(one[:-1][rare], after[1:][rare], length[1:][rare] + 1))
    yield two
    yield joined(two[:-1], after[2:], length[2:] + 1)


def looked_up(known: np.ndarray, place: np.ndarray, direct: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The entries of ``known`` at ``place``; where that is negative, what ``direct`` computes for these positions."""
    rare = place < 0
    out = np.empty(len(place), np.int64)
    out[~rare] = known[place[~rare]]
    out[rare] = direct(rare)
    return out


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of words of every text, and the words of all texts in a row."""
    data, starts = text_bytes(texts)
    lists = pc.ascii_split_whitespace(as_texts(np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8), starts))
    found = lists.flatten().cast(pa.large_binary())
    real = pc.binary_length(found).to_numpy() > 0
    upto = np.append(0, np.cumsum(real))[lists.offsets.to_numpy()]
    return np.diff(upto), found.filter(pa.array(real))


def feature_buckets(texts: pa.Array, head: Head, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of every text, and per word of all texts the buckets of the runs of 1, 2 and 3 words that begin there.

    Runs that would go on beyond their text have bucket ``buckets``.
    """
    n, own = split_words(texts)
    out = np.full((3, len(own)), buckets)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(own))
    for k, sums in enumerate(run_checksums(own, head)):
        out[k, : len(sums)] = np.where(left[: len(sums)] > k, sums % buckets, buckets)
    return n, out


def frequent_words(texts: DataFrame, text: str, limit: int) -> list[bytes]:
    """All words that make up at least one in ``limit`` of the words of all texts, most frequent first; there are at most ``limit``."""

    def count(texts: pa.Array) -> pa.Array:
        seen = split_words(texts)[1].cast(pa.binary()).value_counts()
        counts = pa.StructArray.from_arrays([seen.field("values"), seen.field("counts")], names=["word", "n"])
        return pa.ListArray.from_arrays(pa.array([0] + [len(counts)] * len(texts), pa.int32()), counts)

    counted = add_column(texts.select(F.col(text).alias("text")), "text", "words", "array<struct<word: binary, n: bigint>>", count)
    totals = saved(counted.select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n")))
    n = totals.agg(F.sum("n")).first()[0] or 0
    found = totals.filter(F.col("n") * limit >= n).collect()
    return [bytes(r["word"]) for r in sorted(found, key=lambda r: (-r["n"], r["word"]))]


def bucket_totals(texts: DataFrame, text: str, head: Broadcast, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def total(texts: pa.Array) -> list[list[dict]]:
        sums = np.bincount(feature_buckets(texts, head.value, buckets)[1].ravel(), minlength=buckets + 1)
        used = np.flatnonzero(sums[:buckets])
        return [[{"bucket": int(b), "n": int(sums[b])} for b in used]] + [[]] * (len(texts) - 1)

    counted = add_column(texts.select(F.col(text).alias("text")), "text", "buckets", "array<struct<bucket: int, n: bigint>>", total)
    out = np.zeros(buckets, np.int64)
    for row in counted.select(F.inline("buckets")).groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over its share here, rounded down."""
    here, there, n = int(own.sum()), int(target.sum()), len(own)
    return np.array([math.floor(1000 * math.log((t + 1) * (here + n) / ((s + 1) * (there + n)))) for s, t in zip(own.tolist(), target.tolist(), strict=True)])


def weigh_documents(
    docs: DataFrame, target: DataFrame, *, text: str = "text", target_text: str = "text", buckets: int = BUCKETS,
    head_words: int = HEAD_WORDS, paired_words: int = PAIRED_WORDS, into: str = "importance",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_features`` and ``weight``, all 0 for texts without words.

    An existing column ``into`` is replaced. Without target texts, rare runs weigh more than usual ones.
    """
    context = docs.sparkSession.sparkContext
    head = context.broadcast(Head(frequent_words(docs, text, head_words), paired_words))
    gains = context.broadcast(bucket_gains(bucket_totals(docs, text, head, buckets), bucket_totals(target, target_text, head, buckets)))

    def weigh(texts: pa.Array) -> pa.Array:
        n, found = feature_buckets(texts, head.value, buckets)
        ends = np.cumsum(n)
        upto = np.append(0, np.cumsum(np.append(gains.value, 0)[found].sum(axis=0)))
        features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
        return pa.StructArray.from_arrays([pa.array(c) for c in (n, features, upto[ends] - upto[ends - n])], names=["n_words", "n_features", "weight"])

    return add_column(docs, text, into, "struct<n_words: bigint, n_features: bigint, weight: bigint>", weigh)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise from a hash of the id, a thousand times and rounded down: the highest sums are a weighted sample."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """``rows`` with their position from 1 in that order; ranges of the order are sorted and counted apart from each other."""
    part, at = unused_name(rows, "part"), unused_name(rows, "at")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the partition above 33 bits and the row's place in it below
    number = F.monotonically_increasing_id()
    ranges = saved(ranges.withColumns({part: F.shiftright(number, 33), at: number.bitwiseAND((1 << 33) - 1)}))
    before, starts = 0, []
    for p, n in sorted(ranges.groupBy(part).count().collect()):  # one row per partition
        starts.append((p, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, f"{part} bigint, {into} bigint")
    return ranges.join(F.broadcast(offsets), part).withColumn(into, F.col(into) + F.col(at) + 1).drop(part, at)


def draw_towards(
    docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = 5, least_words: int = 20, seed: int = 42,
) -> DataFrame:
    """Per document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the first drawn, null if not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn, rounded down. Equal scores go by the
    smaller id; rows without an id come last among them and share their noise. A null text has no words.
    """
    weighed = weigh_documents(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), target, target_text=target_text)
    fit = F.col("importance.n_words") >= least_words
    scored = weighed.select("doc_id", "importance.n_features", "importance.weight", (F.col("importance.weight") + noise("doc_id", seed)).alias("score"), fit.alias("fit"))
    out = ranked(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = out.filter("fit").count() * percent // 100
    return out.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("fit")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn towards the word runs of the benchmark texts; every document with its weight."""
    return draw_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
