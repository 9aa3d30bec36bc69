"""Fill-in-the-middle training texts: a document's middle moves to its end, behind marks, so that a model learns to fill gaps.

A batch of texts is one array of bytes. Where a piece of a text begins, its output lies further along by another distance than
the byte before it: these differences are noted at the cuts, their running sum gives every byte its shift, and one scatter
writes all outputs of the batch. Restoring finds the marks, works out the same shifts and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, as_texts, read_table, text_bytes, unused_name

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of each mark
PLAIN, PSM, SPM = "plain", "psm", "spm"
FORMS = np.array([PLAIN, PSM, SPM])
MADE = "struct<form: string, n: bigint, prefix_chars: bigint, middle_chars: bigint, output: string>"


def places(size: int, cuts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes goes: the bytes from ``cuts[i]`` to ``cuts[i + 1]`` move by ``shifts[i]``.

    Equal cuts enclose empty pieces, whose differences add up to that of the piece that follows.
    """
    change = np.zeros(size + 1, np.int32 if size < 1 << 30 else np.int64)
    np.add.at(change, cuts, np.diff(shifts, prepend=0).astype(change.dtype))
    change[1:size] += 1  # each byte follows the one before it
    return np.cumsum(change[:size], dtype=change.dtype)


def piece_shifts(form: np.ndarray, begin: np.ndarray, to: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how much each text's prefix, middle and suffix move, and where its marks for them stand, both ``(texts, 3)``.

    A text begins at ``begin`` and its output at ``to``; ``lengths`` holds the bytes of the three pieces. Plain texts have no marks.
    """
    prefix, middle, suffix = lengths.T
    spm = form == SPM
    marks = np.stack([
        np.where(spm, to + MARK + suffix, to),
        to + 2 * MARK + prefix + suffix,
        np.where(spm, to, to + MARK + prefix),
    ], axis=1)
    from_ = np.stack([begin, begin + prefix, begin + prefix + middle], axis=1)
    return np.where((form == PLAIN)[:, None], (to - begin)[:, None], marks + MARK - from_), marks


def move_middles(texts: pa.Array, *draws: pa.Array, plain_share: int, spm_share: int) -> pa.Array:
    """The struct ``MADE`` of every text; ``draws`` are the four numbers that decide its cuts and form."""
    data, starts = text_bytes(texts)
    begin, size = starts[:-1], np.diff(starts)
    first, second, shape, order = (d.to_numpy(zero_copy_only=False).astype(np.int64) for d in draws)
    # Cuts are counted in characters: the bytes at which one begins, and the place of each text's first among them
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    head = np.searchsorted(heads, starts)
    n = np.diff(head)
    low, high = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    marked = np.zeros(len(n), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.fill_null(pc.match_substring(texts.cast(pa.large_binary()), mark.decode()), False).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (shape % 100 >= 100 - plain_share)
    form = FORMS[np.where(plain, 0, np.where(order % 100 < spm_share, 2, 1))]
    cuts = np.stack([begin, heads[head[:-1] + low], heads[head[:-1] + high]], axis=1)
    lengths = np.diff(cuts, axis=1, append=(begin + size)[:, None])

    ends = np.cumsum(size + np.where(plain, 0, 3 * MARK))
    to = np.append(0, ends[:-1]) if len(ends) else ends
    shifts, marks = piece_shifts(form, begin, to, lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    out[places(len(data), cuts.ravel(), shifts.ravel())] = data
    for i, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[marks[~plain, i][:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    count = lambda values: pa.array(values, pa.int64(), mask=plain)
    made = [pa.array(form, pa.string()), pa.array(n), count(low), count(high - low), as_texts(out, np.append(0, ends)).cast(pa.string())]
    return pa.StructArray.from_arrays(made, names=["form", "n", "prefix_chars", "middle_chars", "output"])


def move_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts from which the outputs were made, from the marks in them alone."""
    data, starts = text_bytes(outputs)
    to, size = starts[:-1], np.diff(starts)
    form = np.asarray(pc.fill_null(forms, PLAIN).to_pylist(), dtype=FORMS.dtype)
    found = [pc.find_substring(outputs.cast(pa.large_binary()), m.decode()) for m in (PREFIX, MIDDLE, SUFFIX)]
    prefix, middle, suffix = (pc.fill_null(f, 0).to_numpy(zero_copy_only=False).astype(np.int64) for f in found)
    plain = form == PLAIN
    ends = {PSM: (suffix, size, middle), SPM: (middle, size, prefix)}
    last = [np.where(form == SPM, a, b) for a, b in zip(ends[SPM], ends[PSM], strict=True)]
    lengths = np.stack([end - at - MARK for end, at in zip(last, (prefix, middle, suffix), strict=True)], axis=1)
    lengths[plain] = np.stack([size, 0 * size, 0 * size], axis=1)[plain]
    whole = np.append(0, np.cumsum(lengths.sum(axis=1)))
    begin = whole[:-1]
    shifts, _ = piece_shifts(form, begin, to, lengths)
    cuts = begin[:, None] + np.cumsum(lengths, axis=1) - lengths
    return as_texts(data[places(int(whole[-1]), cuts.ravel(), shifts.ravel())], whole).cast(pa.string())


def draw(key: Column, group: int) -> Column:
    """The 8-digit group number ``group`` of a hexadecimal hash, as a number."""
    return F.conv(F.substring(key, 1 + 8 * group, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_share: int = 10, spm_share: int = 20,
    into: str = "fim",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``form``, ``n``, ``prefix_chars``, ``middle_chars`` and the text ``output``.

    Two cuts and the form follow from a hash of ``seed`` and the id, so they repeat; a missing id counts as an empty one, and rows
    that share an id share their draws. ``plain_share`` per cent of the texts stay as they are, as do empty texts (null is empty)
    and texts that hold a mark; of the others, ``spm_share`` per cent begin with their suffix. An existing column ``into`` is replaced.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    names = [unused_name(docs, f"draw_{i}") for i in range(4)]
    drawn = docs.withColumns({name: draw(key, i) for i, name in enumerate(names)})

    def move(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        return move_middles(texts, *draws, plain_share=plain_share, spm_share=spm_share)

    return add_column(drawn, text, into, MADE, move, *names).drop(*names)


def restore_texts(docs: DataFrame, *, output: str, form: str, into: str = "restored") -> DataFrame:
    """``docs`` with the text column ``into``, rebuilt from the columns ``output`` and ``form``; null gives an empty text."""
    return add_column(docs, output, into, "string", move_back, form)


def documents_with_moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the form and cuts of its training text, with checksums of that text and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs).select("doc_id", "fim.*")
    restored = restore_texts(made, output="output", form="form")
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
