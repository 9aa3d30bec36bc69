"""Packing of tokenized documents into fixed-size training sequences.

Best-fit decreasing: documents longer than a window are first cut into full windows; the pieces of a group, longest
first, each go to the open sequence with the least room that still holds them. A segment tree over the remaining
capacities finds that sequence.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, numbered, read_table, unused_name

WINDOW = 2048
END_ID = 1
# Text that is packed together. A group leaves at most a few sequences part-filled, out of several hundred.
GROUP_BYTES = 2 << 20
# Words whose ids a worker remembers.
REMEMBERED = 500_000

LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")
SPACE_IN_A_GAP = re.compile(r"\s (?:\s|\Z)")
# How a byte-level tokenizer splits text before it merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AFTER_TEXT = re.compile(r"(?<!\s)(?= )")


class Remembered(dict):
    """Ids, as little-endian unsigned 32-bit numbers, of each word that follows ``before``."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = LETTERS_THEN_MARKS.fullmatch(word)
        ids = self[parts[1]] + self.encode(parts[2]) if parts else self.encode(self.before + word)
        self[word] = ids
        return ids


def bytes_of_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 characters are themselves, the others
    follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer never joins text across a space that follows a visible character, so a document's ids are those
    of its words, each with the space before it. Words are merged by a second, faster reader of the same vocabulary,
    whose ids have to be in merge order. Documents with special tokens are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = bytes_of_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.merged = Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.later = Remembered(self.part, ""), Remembered(self.part, " ")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, text: str) -> bytes:
        return array("I", self.merged(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text)
        if SPACE_IN_A_GAP.search(text):
            return b"".join(map(self.first.__getitem__, AFTER_TEXT.split(text)))
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The worker's encoder, kept from one task to the next."""
    return Encoder(tokenizer_json)


def token_windows(docs: DataFrame, tokenizer: str, *, text: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into windows: one row per piece.

    ``tokenizer`` is the path of a byte-level tokenizer file, read where this is called. The rows keep the columns of
    ``docs`` but the text and gain ``start``, ``length``, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``doc_tokens``; input columns of these names are replaced. A null or empty text is ``end_id`` alone.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    closing = np.array([end_id], "<u4").tobytes()

    def encode(texts: pa.Array) -> list[list[dict]]:
        coder = encoder(broadcast.value)
        return [cut(coder.encode(t or "") + closing) for t in texts.to_pylist()]

    def cut(ids: bytes) -> list[dict]:
        return [{"start": at // 4, "ids": ids[at : at + 4 * window], "all": len(ids) // 4} for at in range(0, len(ids), 4 * window)]

    kept = [c for c in docs.columns if c not in {text, "start", "length", "ids", "doc_tokens"}]
    piece = unused_name(docs, "piece")
    coded = add_column(docs.select(*kept, text), text, piece, "array<struct<start: bigint, ids: binary, all: bigint>>", encode)
    return coded.select(*kept, F.explode(piece).alias(piece)).select(
        *kept,
        F.col(piece).start.alias("start"),
        (F.octet_length(F.col(piece).ids) / 4).cast("long").alias("length"),
        F.col(piece).ids.alias("ids"),
        F.col(piece)["all"].alias("doc_tokens"),
    )


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, for lengths in descending order and none over ``window``."""
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)  # open sequences by remaining capacity, summed up the tree
    open_with: list[list[int]] = [[] for _ in range(window + 1)]
    sequences, offsets, made = [], [], 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    def tightest(length: int) -> int | None:
        """The least remaining capacity, ``length`` at least, of any open sequence."""
        node = length + leaves
        while not tree[node]:
            while node & 1:  # a right child: nothing further right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    for length in lengths:
        room = tightest(length)
        if room is None:
            room, sequence = window, made
            made += 1
        else:
            sequence = open_with[room].pop()
            change(room, -1)
        sequences.append(sequence)
        offsets.append(window - room)
        if room > length:
            open_with[room - length].append(sequence)
            change(room - length, 1)
    return sequences, offsets


def pack(pieces: DataFrame, groups: int, *, key: list[str], window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in the packed sequences.

    ``key`` names columns that tell pieces apart; they deal the pieces out to ``groups`` groups, which are packed
    independently. Pieces need a ``length`` from 1 to ``window``. Equal pieces are all kept; columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = unused_name(pieces, "pack_group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*key), F.lit(groups)))
    schema = dealt.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sequence[order], offset[order] = best_fit(lengths[order].tolist(), window)
        sequence += table[group][0].as_py() << 32
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy(group).applyInArrow(run, schema).drop(group)


def pack_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its ids and its place."""
    row = unused_name(docs, "row")
    docs = numbered(docs, row)  # ids can be missing or repeated; such rows would all meet in one group
    size = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    pieces = token_windows(docs, tokenizer, text=text, window=window)
    return pack(pieces, 1 + size // GROUP_BYTES, key=[doc_id, row, "start"], window=window).drop(row)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    docs = numbered(read_table(spark, data_dir, "documents").select("doc_id", "text"), "row")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    pieces = token_windows(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")  # the checksum travels, not the ids
    packed = pack(pieces, 1 + size // GROUP_BYTES, key=["doc_id", "row", "start"])
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
