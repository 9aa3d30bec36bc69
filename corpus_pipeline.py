"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is written as Parquet and read back as the
next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import numbered, read_table, unused_name
from riskqa.llm.decontaminate import find_passages
from riskqa.llm.packing import pack_documents
from riskqa.llm.quality import score_quality, trained_on
from riskqa.llm.secrets import redact_secrets
from riskqa.llm.simhash import near_duplicates
from riskqa.session import shared_dir

# Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = unused_name(docs, "quality")
    scored = score_quality(docs, trained_on(spark, sf_dir, docs), into=score)
    return scored.filter(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or any row if none has an id."""
    row = unused_name(docs, "row")
    rows = numbered(docs, row)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))  # no two rows share one
    first = near_duplicates(rows.select(key.alias("key"), "text"), doc_id="key").filter("doc_id.row = component_id.row")
    return rows.join(first.select(F.col("doc_id.row").alias(row)), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = unused_name(docs, "found")
    searched = find_passages(docs, read_table(spark, sf_dir, "benchmark"), into=found)
    return searched.filter(F.size(f"{found}.spans") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their text replaced and ``n_chars`` brought up to date."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in pieces, with their place in sequences of 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
