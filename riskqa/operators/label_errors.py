"""Records whose label is probably wrong, judged without anything known about their own patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.session import materialize

# Features enter the sums as whole numbers of this unit: whole numbers add up alike in any order and can be taken off again.
UNIT = 0.001


def score_without_own_patient(rows: DataFrame, features=specs.FEATURES, label: str = specs.LABEL) -> DataFrame:
    """``rows`` with ``score``, the probability of high risk by a naive Bayes model of all other patients' records.

    Per class and feature the model needs only a count, a sum and a sum of squares. Taking a patient's own sums off the totals
    gives the model that never saw the patient, exactly, without a fit per patient. ``score`` is null where the other patients
    lack a class. Features are never null.
    """
    whole = {f: F.round(F.col(f) / UNIT).cast("long") for f in features}
    sums = {}
    for c in specs.CLASSES:
        own = F.col(label) == c
        sums[f"n_{c}"] = F.count_if(own).cast("decimal(38,0)")
        for f in features:
            sums[f"sum_{c}_{f}"] = F.coalesce(F.sum(F.when(own, whole[f].cast("decimal(20,0)"))), F.lit(0)).cast("decimal(38,0)")
            square = (whole[f] * whole[f]).cast("decimal(20,0)")
            sums[f"squares_{c}_{f}"] = F.coalesce(F.sum(F.when(own, square)), F.lit(0)).cast("decimal(38,0)")
    patients = materialize(rows.groupBy("patient_id").agg(*[v.alias(k) for k, v in sums.items()]))
    total = patients.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("decimal(38,0)").alias(k) for k in sums]).first()
    others = patients.select("patient_id", *[(F.lit(total[k]) - F.col(k)).cast("double").alias(k) for k in sums])
    joined = rows.join(others.select("patient_id", F.struct(*sums).alias("others")), "patient_id")

    def likelihood(c: str) -> Column:
        n = F.greatest(F.col(f"others.n_{c}"), F.lit(1.0))  # none of a class gives no score, below
        out = F.log(n)
        for f in features:
            part = lambda what, of: F.col(f"others.{what}_{of}_{f}")
            mean = part("sum", c) / n
            all_n = F.greatest(F.col(f"others.n_{specs.POSITIVE}") + F.col(f"others.n_{specs.NEGATIVE}"), F.lit(1.0))
            all_mean = (part("sum", specs.POSITIVE) + part("sum", specs.NEGATIVE)) / all_n
            spread = (part("squares", specs.POSITIVE) + part("squares", specs.NEGATIVE)) / all_n - all_mean * all_mean
            # One more record with the spread of both classes keeps small classes from having none
            var = (part("squares", c) - n * mean * mean + F.greatest(spread, F.lit(1.0))) / (n + 1)
            away = whole[f] - mean
            out = out - (away * away / var + F.log(var)) / 2
        return out

    both = (F.col(f"others.n_{specs.POSITIVE}") > 0) & (F.col(f"others.n_{specs.NEGATIVE}") > 0)
    odds = F.least(likelihood(specs.NEGATIVE) - likelihood(specs.POSITIVE), F.lit(700.0))
    return joined.withColumn("score", F.when(both, 1 / (1 + F.exp(odds)))).drop("others")


def find_label_errors(rows: DataFrame, label: str = specs.LABEL) -> DataFrame:
    """``record_id``, ``patient_id``, label, ``score`` and whether the label is ``suspect``.

    It is if the other class has more confidence than the record's own, and at least the mean confidence that records
    labelled with that other class have in it.
    """
    scored = materialize(score_without_own_patient(rows, label=label).select("record_id", "patient_id", label, "score"))
    high = F.col(label) == specs.POSITIVE
    own = F.when(high, F.col("score")).otherwise(1 - F.col("score"))
    least = {r[label]: r.least for r in scored.groupBy(label).agg(F.avg(own).alias("least")).collect()}  # one row per class
    other_least = F.when(high, F.lit(least.get(specs.NEGATIVE))).otherwise(F.lit(least.get(specs.POSITIVE)))
    suspect = (1 - own >= other_least) & (1 - own > own)
    return scored.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
