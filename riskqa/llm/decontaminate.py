"""Benchmark decontamination: which words of a document lie inside a benchmark passage.

A prefix-filtered set join on exact containment. The tokens of every benchmark window are ordered by how rare they are
in the whole corpus; a document can only hold a window if it holds the window's rarest token, so that token alone is
joined on. Its place in the window fixes where the window would start, the document's length bounds that, and the words
there are then compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table, saved, unused_name
from riskqa.llm.words import words

WINDOW = 10
# Benchmark text that one pass over the corpus looks for. A larger benchmark takes more passes, not more memory.
SLICE_BYTES = 16 << 20

FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def item_windows(items: list[tuple[str, bytes]], window: int) -> dict[tuple, list[str]]:
    """Every run of ``window`` words of an item (the whole item if it is shorter), with the items that hold it."""
    found: dict[tuple, set[str]] = defaultdict(set)
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            found[tuple(own[at : at + window])].add(item)
    return {w: sorted(i) for w, i in found.items()}


def count_words(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Occurrences in the whole corpus of each word of ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(texts: pa.Array) -> list[list[dict]]:
        seen: Counter = Counter()
        for t in texts.cast(pa.binary()).to_pylist():
            seen.update(filter(known.value.__contains__, words(t)))
        return [[{"word": w, "n": n} for w, n in seen.items()]] + [[]] * (len(texts) - 1)

    counts = add_column(docs.select(F.col(text).alias("text")), "text", "counted", "array<struct<word: binary, n: bigint>>", count)
    counts = counts.select(F.explode("counted").alias("c")).groupBy("c.word").agg(F.sum("c.n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}  # as many rows as the slice has words


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, into: str = "found", slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``spans`` (first and last word, from 0) and ``items``.

    A null or empty text has no words and no spans; a benchmark item without words or id is never found. Spans are
    disjoint and ascending, ``items`` ascending. An existing column ``into`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("words"))
    items = items.filter("item is not null and words is not null")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    slices = 1 + size // slice_bytes
    parts = [unused_name(docs, f"slice_{k}") for k in range(slices)]
    out = docs
    for k, part in enumerate(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "words"), F.lit(slices)) == k).collect()  # about slice_bytes
        windows = item_windows([(r["item"], bytes(r["words"])) for r in own], window)
        counts = count_words(docs, text, {w for run in windows for w in run})
        out = scan(out if not k else saved(out), text, windows, counts, part)
    spans, names = F.flatten(F.array(*(f"{p}.spans" for p in parts))), F.flatten(F.array(*(f"{p}.items" for p in parts)))
    if slices > 1:
        spans = union_of_spans(spans)
    found = F.struct(F.col(f"{parts[0]}.n_words").alias("n_words"), spans.alias("spans"), F.array_sort(F.array_distinct(names)).alias("items"))
    return out.withColumn(into, found).drop(*parts)


def union_of_spans(spans):
    """Overlapping spans from several passes as disjoint ones."""

    def take(done, span):
        last = F.element_at(done, -1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first: bigint, last: bigint>>"), take)


def scan(docs: DataFrame, text: str, windows: dict[tuple, list[str]], counts: dict[bytes, int], into: str) -> DataFrame:
    """One pass over the corpus for one slice of the benchmark."""
    keys: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for run in windows:
        at = min(range(len(run)), key=lambda i: (counts.get(run[i], 0), run[i]))
        if counts.get(run[at]):  # else no document holds it
            keys[run[at]].add((at, len(run)))
    index = docs.sparkSession.sparkContext.broadcast((windows, {w: sorted(places) for w, places in keys.items()}))

    def find(texts: pa.Array) -> list[dict]:
        windows, keys = index.value
        out = []
        for t in texts.cast(pa.binary()).to_pylist():
            own = words(t)
            items, hit = set(), set()
            for i in compress(range(len(own)), map(keys.__contains__, own)):
                for at, length in keys[own[i]]:
                    start = i - at
                    if start >= 0 and start + length <= len(own) and (found := windows.get(tuple(own[start : start + length]))):
                        items.update(found)
                        hit.add((start, start + length - 1))
            spans: list[dict] = []
            for first, last in sorted(hit):
                if spans and first <= spans[-1]["last"] + 1:
                    spans[-1]["last"] = max(last, spans[-1]["last"])
                else:
                    spans.append({"first": first, "last": last})
            out.append({"n_words": len(own), "spans": spans, "items": sorted(items)})
        return out

    return add_column(docs, text, into, FOUND, find)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in ten-word passages of benchmark items, and which items these are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
