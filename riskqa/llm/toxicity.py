"""Toxic passages: the runs of words that score highest under a toxic against a clean vocabulary.

Each word scores the log-odds of toxic against clean documents, drawn towards the corpus by a Dirichlet prior. Words
without clear evidence score a little below zero, so a run only grows where toxic words are dense. One linear scan finds
every maximal run; extreme-value statistics tell how often chance alone would give such a run in a text of that length.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table
from riskqa.llm.labelled import fit_logistic, held_out, probability, sample
from riskqa.llm.words import words

SAMPLE_ROWS = 10_000
# Strength of the prior, as a share of all counts; standard errors of evidence that a scoring word needs; the score of others.
PRIOR = 0.1
EVIDENCE = 3.0
DRIFT = -0.5
# Runs that chance would give in fewer than this many texts of the same length are reported.
EXPECTED = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    scores: dict[bytes, float]
    scale: float
    coefficients: tuple[float, ...] = (0.0, 0.0)


def word_scores(labelled: DataFrame) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Log-odds of the words that set toxic documents apart, and how often clean documents hold them."""

    def count(texts: pa.Array) -> list[list[bytes]]:
        return [list(set(words(t))) for t in texts.cast(pa.binary()).to_pylist()]

    each = add_column(labelled.select("text", "label"), "text", "word", "array<binary>", count)
    n = each.select("label", F.explode("word").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    total = n.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = (float(x or 0) for x in total)
    if not toxic or not clean:
        return {}, {}
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    all_prior = PRIOR * (toxic + clean)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (toxic + all_prior - a)) - F.log(b / (clean + all_prior - b))
    told = n.withColumn("score", odds).filter(F.col("score") > EVIDENCE * F.sqrt(1 / a + 1 / b))
    rows = told.select("word", "score", (b / (clean + all_prior)).alias("share")).collect()  # words of a bounded sample
    return {bytes(r["word"]): r["score"] for r in rows}, {bytes(r["word"]): r["share"] for r in rows}


def score_scale(scores: dict[bytes, float], shares: dict[bytes, float]) -> float:
    """The positive root of ``sum(share * exp(scale * score)) = 1`` over the words of clean text."""
    rest = 1 - sum(shares.values())
    excess = lambda x: sum(p * exp(min(x * scores[w], 700)) for w, p in shares.items()) + rest * exp(x * DRIFT) - 1
    low, high = 1e-6, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def maximal_runs(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs, as first word, last word and score, from the positions and scores of the scoring words.

    Every other word scores ``DRIFT``. One pass with a stack of runs: a new run joins an earlier one as soon as the text
    between them costs less than the earlier run is worth. Each run knows the nearest earlier one with a lower sum before
    it, so that no search passes the same runs twice.
    """
    runs: list[tuple] = []  # first, last, sum before the run, sum at its end, place of the nearest lower run or -1
    total, before = 0.0, 0
    for at, score in hits:
        start = total + DRIFT * (at - before)
        total, before = start + score, at + 1
        first, lower = at, len(runs) - 1
        while lower >= 0 and runs[lower][2] >= start:
            lower = runs[lower][4]
        while lower >= 0 and runs[lower][3] < total:
            joined = lower
            first, _, start, _, lower = runs[joined]
            del runs[joined:]
        runs.append((first, at, start, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in runs]


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score`` from 0 to 1, ``strength`` and the significant ``passages``.

    A passage has its first and last word (from 0) and ``expected``, the number of such runs that chance would give in a
    clean text of that length. ``strength`` is minus the logarithm of the least such number, 0 without any scoring word;
    null and empty texts have strength 0. An existing column ``into`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[dict]:
        model = held.value
        out = []
        for t in texts.cast(pa.binary()).to_pylist():
            own = words(t)
            hits = [(i, model.scores[w]) for i, w in enumerate(own) if w in model.scores]
            found = [(a, b, len(own) * exp(-model.scale * s)) for a, b, s in maximal_runs(hits)]
            strength = max((-log(max(e, 1e-300)) for _, _, e in found), default=0.0)
            out.append({
                "score": probability(model.coefficients, strength, float(bool(hits))),
                "strength": strength,
                "passages": [{"first": a, "last": b, "expected": e} for a, b, e in found if e < EXPECTED],
            })
        return out

    kind = "struct<score: double, strength: double, passages: array<struct<first: bigint, last: bigint, expected: double>>>"
    return add_column(docs, text, into, kind, compute)


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Word scores from one half of a labelled sample, the calibration of document scores from the other."""
    scores, shares = word_scores(labelled.filter("half = 0"))
    model = ToxicityModel(scores, score_scale(scores, shares), (0.0, 0.0, 0.0))
    rest = find_toxic_passages(labelled.filter("half = 1"), model, into="found")
    rest = rest.select("found.strength", "label", "weight", F.size("found.passages").alias("n")).toPandas()
    x = np.column_stack([rest["strength"], (rest["strength"] != 0).astype(float)])
    return ToxicityModel(scores, model.scale, fit_logistic(x, rest["label"].to_numpy(), rest["weight"].to_numpy()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the held-out quarter of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id", 4, 2))
    found = find_toxic_passages(docs, train_toxicity(sample(docs, labels, "toxic", SAMPLE_ROWS)), into="found")
    return found.select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
        F.size("found.passages").cast("long").alias("n_passages"),
    )
