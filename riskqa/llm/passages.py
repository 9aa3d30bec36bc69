"""Removal of passages that an earlier document already holds.

A passage is any run of 50 words. To find the recurring ones without comparing all of them, each run is filed under its
anchor: of the short phrases in it, the one with the least hash. Equal runs have equal anchors, and neighbouring runs
mostly share one, so a document is a few pieces of text, each under one anchor.

Pieces that recur as a whole are settled by their hash. Where an anchor's pieces differ, the runs that recur in several
documents are confirmed, compiled into Aho-Corasick automata, sharded by anchor, and the pieces are streamed through
their shard to find every occurrence.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table, saved, unused_name

WINDOW = 50
PHRASE = 8
# Runs of one anchor that make up a piece at most.
PIECE_RUNS = 40
# Pieces, and confirmed runs, that one automaton's task holds.
SHARD_PIECES = 1_000
SHARD_RUNS = 20_000
# Bytes that are hashed at a time.
STEP = 1 << 20

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * ODD[2]
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, ODD[0]), dtype=np.uint64)


def hash_words(text: bytes) -> np.ndarray:
    """The hash of each word of a text, in order."""
    out, data, at = [], np.frombuffer(text, np.uint8), 0
    while at < len(data):
        end = min(at + STEP, len(data))
        while end < len(data) and not WHITE[data[end]]:  # to the end of a word
            end += 1
        part = data[at:end]
        own = np.flatnonzero(~WHITE[part])
        if len(own):
            starts = np.append(0, np.flatnonzero(np.diff(own) > 1) + 1)
            lengths = np.diff(np.append(starts, len(own)))
            place = np.arange(len(own)) - np.repeat(starts, lengths)
            table = powers(1 << int(lengths.max() - 1).bit_length() if lengths.max() > 256 else 256)
            out.append(mixed(np.add.reduceat((part[own].astype(np.uint64) + np.uint64(1)) * table[place], starts)))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, put together from runs of powers of two."""
    runs, size, out, done = words, 1, None, 0
    while n:
        if n & 1:
            length = len(words) - done - size + 1
            out = runs.copy() if out is None else mixed(out[:length] * ODD[1] + runs[done : done + length])
            done += size
        n >>= 1
        if n:
            runs = mixed(runs[:-size] * ODD[0] + runs[size:])
            size *= 2
    return out


def least_of_runs(x: np.ndarray, n: int) -> np.ndarray:
    """The least value in every run of ``n`` values."""
    size = 1
    while 2 * size <= n:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - n + size], x[n - size :])


def pieces_of(text: bytes, window: int) -> list[dict]:
    """The pieces of a text: anchor, hash, first word and number of runs."""
    words = hash_words(text)
    if len(words) < window:
        return []
    phrase = min(PHRASE, window)
    runs = hash_runs(words, window)
    anchors = least_of_runs(hash_runs(words, phrase), window - phrase + 1)
    starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    counts = np.diff(np.append(starts, len(anchors)))
    if counts.max() > PIECE_RUNS:
        parts = -(-counts // PIECE_RUNS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + PIECE_RUNS * within
        counts = np.diff(np.append(starts, len(anchors)))
    # First and last run together hold all words of a piece
    whole = mixed(runs[starts] * ODD[0] + runs[starts + counts - 1] * ODD[1] + counts.astype(np.uint64))
    columns = (anchors[starts].view(np.int64), whole.view(np.int64), starts, counts)
    return [{"anchor": a, "piece": p, "start": s, "runs": n} for a, p, s, n in zip(*(c.tolist() for c in columns), strict=True)]


def recurring_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Pieces whose anchor more than one document holds, with ``first_doc``, the least id that holds the same piece."""
    found = add_column(docs, "text", "p", "array<struct<anchor: bigint, piece: bigint, start: int, runs: int>>", lambda t: [pieces_of(x or b"", window) for x in t.cast(pa.binary()).to_pylist()])
    pieces = saved(found.select("doc_id", F.explode("p").alias("p")).select("doc_id", "p.*"))
    anchors = pieces.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor")
    pieces = saved(pieces.join(anchors, "anchor"))
    return pieces.join(pieces.groupBy("anchor", "piece").agg(F.min("doc_id").alias("first_doc")), ["anchor", "piece"])


def texts_of_pieces(docs: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``anchor``, ``start`` and the ``words`` of each piece, joined by one space."""
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "runs")).alias("wanted"))  # of one document

    def cut(texts: pa.Array, wanted: pa.Array) -> list[list[dict]]:
        out = []
        for text, own in zip(texts.to_pylist(), wanted.to_pylist(), strict=True):
            words = text.encode().split()
            out.append([{"anchor": w["anchor"], "start": w["start"], "words": b" ".join(words[w["start"] : w["start"] + w["runs"] + window - 1])} for w in own])
        return out

    kind = "array<struct<anchor: bigint, start: int, words: binary>>"
    found = add_column(docs.join(wanted, "doc_id"), "text", "p", kind, cut, "wanted")
    return found.select("doc_id", F.explode("p").alias("p")).select("doc_id", "p.*")


def confirmed_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs that start in several documents: ``anchor``, ``words`` and ``first_doc``, the least id among these."""

    def hashes(texts: pa.Array) -> list[list[int]]:
        return [hash_runs(hash_words(t), window).view(np.int64).tolist() for t in texts.to_pylist()]

    runs = add_column(texts, "words", "runs", "array<bigint>", hashes).select("doc_id", "anchor", "start", F.posexplode("runs").alias("at", "run"))
    first = F.min(F.struct("doc_id", "start", "at")).alias("first")
    known = runs.groupBy("anchor", "run").agg(first, F.max("doc_id").alias("last")).filter("first.doc_id < last")
    places = known.groupBy("anchor", F.col("first.doc_id").alias("doc_id"), F.col("first.start").alias("start")).agg(F.collect_set("first.at").alias("at"))  # of one piece

    def cut(texts: pa.Array, at: pa.Array) -> list[list[bytes]]:
        split = ((t.split(), own) for t, own in zip(texts.to_pylist(), at.to_pylist(), strict=True))
        return [[b" ".join(words[i : i + window]) for i in own] for words, own in split]

    held = texts.dropDuplicates(["anchor", "doc_id", "start"]).join(places, ["anchor", "doc_id", "start"])
    return add_column(held, "words", "run", "array<binary>", cut, "at").select("anchor", F.col("doc_id").alias("first_doc"), F.explode("run").alias("words"))


def find_occurrences(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` word of all text in the pieces that an earlier document's run covers."""
    shards = 1 + texts.count() // SHARD_PIECES
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    texts, runs = texts.select("*", shard), runs.select("*", shard)
    # A shard with a very common anchor is split: its pieces into rows, its runs into columns, one automaton per cell
    rows = texts.groupBy("shard").agg(F.ceil(F.count("*") / (4 * SHARD_PIECES)).alias("n_rows"))
    cells = rows.join(runs.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_RUNS).alias("n_columns")), "shard")
    cells = saved(cells)
    number = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    texts = texts.join(cells, "shard").withColumn("row", F.pmod(F.xxhash64("doc_id", "start"), F.col("n_rows"))).withColumn("column", number("n_columns"))
    runs = runs.join(cells, "shard").withColumn("column", F.pmod(F.xxhash64("words"), F.col("n_columns"))).withColumn("row", number("n_rows"))
    key = ["shard", "row", "column"]

    def search(pieces: pa.Table, runs: pa.Table) -> pa.Table:
        found: dict[str, list[int]] = {"doc_id": [], "first": [], "last": []}
        if len(pieces) and len(runs):
            letters: dict[bytes, str] = {}  # each word is one letter of the automaton's alphabet
            automaton = ahocorasick.Automaton()
            for words, first_doc in zip(runs["words"].to_pylist(), runs["first_doc"].to_pylist(), strict=True):
                automaton.add_word("".join(letters.setdefault(w, letter(len(letters))) for w in words.split()), first_doc)
            automaton.make_automaton()
            for doc, start, words in zip(*(pieces[c].to_pylist() for c in ("doc_id", "start", "words")), strict=True):
                last = -2
                for end, first_doc in automaton.iter("".join(letters.get(w, "\0") for w in words.split())):
                    if first_doc < doc:
                        if start + end - window > last:
                            found["doc_id"].append(doc)
                            found["first"].append(start + end - window + 1)
                            found["last"].append(start + end)
                        last = found["last"][-1] = start + end
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    return texts.select(*key, "doc_id", "start", "words").groupBy(*key).cogroup(runs.select(*key, "first_doc", "words").groupBy(*key)).applyInArrow(search, "doc_id bigint, first bigint, last bigint")


def letter(n: int) -> str:
    """The n-th letter: characters from 1 on, without the surrogates."""
    return chr(n + 1 if n + 1 < 0xD800 else n + 1 + 0x800)


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, into: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_removed`` and ``kept``, the words that stay.

    Words are runs without white space, ``kept`` joins them by one space. Each word goes that lies in a run of ``window``
    words which also starts in a document with a smaller id. Runs are judged on the input, so a passage stays in the
    first document that has it. Ids are whole numbers; rows that share one must be repeats. Rows without an id lose
    nothing and count nowhere; null and empty texts have no words. An existing column ``into`` is replaced.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null and text is not null")
    pieces = saved(recurring_pieces(own, window))
    texts = saved(texts_of_pieces(own, pieces.filter("first_doc = doc_id"), window))
    whole = pieces.filter("first_doc < doc_id").select("doc_id", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("runs") + window - 2).cast("long").alias("last"))
    spans = whole.union(find_occurrences(texts, saved(confirmed_runs(texts, window)), window))
    gone, key = unused_name(docs, "gone"), unused_name(docs, "gone_id")
    spans = spans.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("first", "last")).alias(gone))  # of one document

    def remove(texts: pa.Array, gone: pa.Array) -> list[dict]:
        out = []
        for t, spans in zip(texts.cast(pa.binary()).to_pylist(), gone.to_pylist(), strict=True):
            words = (t or b"").split()
            stays = np.ones(len(words), bool)
            for span in spans or ():
                stays[span["first"] : span["last"] + 1] = False
            kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return out

    joined = docs.join(spans, F.col(doc_id).cast("long") == F.col(key), "left")
    return add_column(joined, text, into, "struct<n_words: bigint, n_removed: bigint, kept: string>", remove, gone).drop(gone, key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words remain once passages that earlier documents hold are removed, and their checksum."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
