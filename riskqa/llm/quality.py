"""Text quality by compression: which of two dictionaries, of good or of bad text, compresses a document better."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table
from riskqa.llm.labelled import fit_logistic, held_out, sample

# Labelled documents of each class that training may use, and the share of each that goes into its dictionary.
SAMPLE_ROWS = 4_000
PASSAGE = 2_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Long texts are compressed in blocks, so that they lean on the dictionaries throughout and not on themselves.
BLOCK = 4_096


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_checksum=False, write_content_size=False, write_dict_id=False)


def sizes(text: bytes, good: bytes, bad: bytes) -> dict[str, float]:
    """What the good dictionary saves over the bad one, and the better of both sizes, as shares of the text.

    The second tells repetitive text, which any dictionary compresses well, from text that only fits the good one. An
    empty text has difference 0 and size 1.
    """
    by_good, by_bad = compressor(good).compress, compressor(bad).compress
    blocks = [text[at : at + BLOCK] for at in range(0, len(text), BLOCK)]
    with_good, with_bad = sum(len(by_good(b)) for b in blocks), sum(len(by_bad(b)) for b in blocks)
    if not text:
        return {"difference": 0.0, "size": 1.0}
    return {"difference": (with_bad - with_good) / len(text), "size": min(with_good, with_bad) / len(text)}


def train_quality(labelled: DataFrame) -> QualityModel:
    """Dictionaries from one half of a labelled sample, the score's calibration from the other.

    ``labelled`` is a bounded sample as ``riskqa.llm.labelled.sample`` makes it. Of each document a passage of
    ``PASSAGE`` characters from a random place goes into a dictionary.
    """
    length = F.length("text")
    at = 1 + F.pmod(F.xxhash64("text"), F.greatest(length - PASSAGE + 1, F.lit(1)))
    passages = labelled.filter("half = 0").select("label", F.substring("text", at.cast("int"), F.lit(PASSAGE)).alias("text"))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in passages.orderBy(F.xxhash64("text")).collect():
        texts[row["label"]].append(row["text"].encode())
    model = QualityModel(*(dictionary(texts[label]) for label in (1, 0)))
    rest = compressed_sizes(labelled.filter("half = 1"), model, into="x")
    rest = rest.select("x.difference", F.log("x.size").alias("size"), "label", "weight").toPandas()
    known = (rest[c].to_numpy() for c in ("label", "weight"))
    return replace(model, coefficients=fit_logistic(rest[["difference", "size"]].to_numpy(), *known))


def dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the plain text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[-DICTIONARY_BYTES:] or b" " * 8


def compressed_sizes(docs: DataFrame, model: QualityModel, *, text: str = "text", into: str) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast((model.good, model.bad))

    def compute(texts: pa.Array) -> list[dict]:
        return [sizes(t or b"", *held.value) for t in texts.cast(pa.binary()).to_pylist()]

    return add_column(docs, text, into, "struct<difference: double, size: double>", compute)


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with column ``into``: the probability, from 0 to 1, that the text is of good quality.

    Null and empty texts get the score of an incompressible text that neither dictionary favours. An existing column
    ``into`` is replaced.
    """
    difference, size, intercept = model.coefficients
    scored = compressed_sizes(docs, model, text=text, into=into)
    odds = F.col(into).difference * difference + F.log(F.col(into)["size"]) * size + intercept
    return scored.withColumn(into, 1 / (1 + F.exp(-odds)))


def trained_on(spark: SparkSession, data_dir: str, docs: DataFrame) -> QualityModel:
    """A model from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id", 5, 0))
    return train_quality(sample(docs, labels, "quality", SAMPLE_ROWS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, trained_on(spark, data_dir, docs), into="score")
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
