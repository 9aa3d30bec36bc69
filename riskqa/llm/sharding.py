"""Shards of nearly equal size whose documents are alike: a k-d tree over document metadata.

A node of the tree is split at the weighted median of its widest dimension until its shards reach the target size. The
median is found exactly by narrowing it down digit by digit, each time from sums over the whole table, so no node's rows
ever meet in one task. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskqa.llm.batches import read_table, saved, unused_name

# A place on a dimension has four digits: two of the metadata value, then one of the text's hash and one of the row's.
DIGIT_BITS = 12
DIGITS = 4
# Rows that one task numbers.
SLICE_ROWS = 10_000


def scaled_log(value: Column) -> Column:
    """A count from 0 up to 2**40 on a logarithmic scale from 0 to 1."""
    return F.least(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1) / 40, F.lit(1.0))


def accented_share(text: Column) -> Column:
    """The share of a text's bytes that go beyond one per character, which tells languages and scripts apart; 0 without text."""
    size = F.octet_length(text)
    return F.coalesce(F.try_divide(size - F.char_length(text), size), F.lit(0.0)).cast("double")


def kd_shards(rows: DataFrame, dimensions: list[str], n_shards: int, *, weight: str, text_hash: str, row_key: str, whole_share: float = 0.05) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``n_shards - 1``, of nearly equal sums of ``weight``.

    ``dimensions`` are columns from 0 to 1; null counts as 0, values beyond as the nearer end. Rows with equal ``text_hash`` and dimensions stay in one shard unless they
    make up more than ``whole_share`` of its weight: below that, copies stay together, above it, sizes stay even. Columns named ``shard``, ``leaves``, ``place`` are replaced. An empty table stays empty.
    """
    top = F.lit((1 << 2 * DIGIT_BITS) - 1)
    axis, at_cut = unused_name(rows, "axis"), unused_name(rows, "cut")
    out = rows.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)})
    low_digits = F.pmod(F.xxhash64(text_hash), F.lit(1 << DIGIT_BITS)) * (1 << DIGIT_BITS) + F.pmod(F.xxhash64(row_key), F.lit(1 << DIGIT_BITS))
    left = n_shards
    while left > 1:
        spread = [F.coalesce(F.max(d) - F.min(d), F.lit(0.0)) for d in dimensions]
        widest = F.array_position(F.array(*spread), F.array_max(F.array(*spread))).cast("int")
        nodes = saved(out.filter("leaves > 1").groupBy("shard", "leaves").agg(widest.alias("axis"), F.sum(weight).alias("total")))
        placed = out.join(F.broadcast(nodes.select("shard", F.col("axis").alias(axis))), "shard", "left")  # at most one row per shard
        value = F.coalesce(F.element_at(F.array(*dimensions), F.coalesce(axis, F.lit(1))), F.lit(0.0))
        place = (F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * top).cast("long") * (1 << 2 * DIGIT_BITS) + low_digits
        placed = saved(placed.withColumn("place", place).drop(axis))
        cuts = weighted_cuts(placed, nodes, weight, whole_share)
        # The left child keeps the node's number, the right one starts after the left child's shards
        fewer = F.floor(F.col("leaves") / 2).cast("int")
        right = F.col(at_cut).isNotNull() & (F.col("place") >= F.col(at_cut))
        child = F.when(F.col(at_cut).isNull(), F.col("leaves")).when(right, F.col("leaves") - fewer).otherwise(fewer)
        out = placed.join(F.broadcast(cuts.withColumnRenamed("cut", at_cut)), "shard", "left").withColumns({"shard": F.when(right, F.col("shard") + fewer).otherwise(F.col("shard")), "leaves": child})
        out = out.drop(at_cut, "place")
        left = (left + 1) // 2
    return out.drop("leaves")


def weighted_cuts(placed: DataFrame, nodes: DataFrame, weight: str, whole_share: float) -> DataFrame:
    """``shard`` and ``cut`` per node: rows from place ``cut`` on go right, so that the left child has its share."""
    zero = F.lit(0).cast("long")
    wanted = F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")
    size = F.col("total") / F.col("leaves")
    state = nodes.select("shard", wanted.alias("wanted"), size.alias("size"), zero.alias("prefix"), zero.alias("below"), zero.alias("here"))
    for digit in range(DIGITS - 1):
        state = saved(narrow(placed, state, weight, digit))
    exact = narrow(placed, state, weight, DIGITS - 1).select("shard", (F.col("prefix") + 1).alias("exact"))
    # All copies of the text at the cut go to the side where more of them belong, unless they weigh too much
    mostly_left = F.col("wanted") - F.col("below") > F.col("here") / 2
    whole = (F.col("prefix") + mostly_left.cast("long")) * (1 << DIGIT_BITS)
    cut = F.when(F.col("here") <= whole_share * F.col("size"), whole).otherwise(F.col("exact"))
    return saved(state.join(exact, "shard").select("shard", cut.alias("cut")))


def narrow(placed: DataFrame, state: DataFrame, weight: str, digit: int) -> DataFrame:
    """``state`` with one more digit of the place where each node's running weight reaches ``wanted``.

    ``below`` is the weight before all places with that ``prefix``, ``here`` the weight at them.
    """
    bits = DIGIT_BITS * (DIGITS - digit)
    rows = placed.join(F.broadcast(state.select("shard", "prefix")), "shard").filter(F.shiftright("place", bits) == F.col("prefix"))
    cells = rows.groupBy("shard", F.shiftright("place", bits - DIGIT_BITS).alias("next")).agg(F.sum(weight).alias("own"))
    upto = F.sum("own").over(Window.partitionBy("shard").orderBy("next"))  # one row per value of the digit
    cells = cells.withColumn("upto", upto).join(state.drop("prefix", "here"), "shard")
    reached = cells.filter(F.col("below") + F.col("upto") >= F.col("wanted")).groupBy("shard", "wanted", "size")
    first = reached.agg(F.min(F.struct("next", (F.col("below") + F.col("upto") - F.col("own")).alias("below"), "own")).alias("c"))
    return first.select("shard", "wanted", "size", F.col("c.next").alias("prefix"), F.col("c.below").alias("below"), F.col("c.own").alias("here"))


def number_rows(rows: DataFrame, shard: str, row_key: str, slices: int) -> DataFrame:
    """``rows`` with ``slot``: numbers from 0 without gaps in every shard, by slices that are numbered on their own."""
    part, at, start = (unused_name(rows, name) for name in ("slice", "own", "before"))
    sliced = rows.withColumn(part, F.pmod(F.xxhash64(row_key), F.lit(slices)))
    counts = sliced.groupBy(shard, part).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(shard).orderBy(part)) - F.col("n")  # one row per slice
    own = F.row_number().over(Window.partitionBy(shard, part).orderBy(row_key)) - 1
    numbered = sliced.withColumn(at, own).join(counts.select(shard, part, before.alias(start)), [shard, part])
    return numbered.withColumn("slot", F.col(start) + F.col(at)).drop(part, at, start)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, alike in size and script.

    All dimensions come from the text itself, so that equal texts have equal places.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        scaled_log(F.octet_length(text)).alias("by_size"),
        accented_share(text).alias("by_script"),
    )
    docs = saved(docs)
    sharded = saved(kd_shards(docs, ["by_size", "by_script"], 8, weight="size", text_hash="text_crc32", row_key="doc_id"))
    placed = number_rows(sharded, "shard", "doc_id", 1 + docs.count() // SLICE_ROWS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
