"""Which combinations of request attributes explain a rise in errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa.session import materialize

ATTRIBUTES = ("client_id", "source_system", "model_version", "service", "environment")
SIDES = ("baseline", "current")
COUNTS = tuple(f"{side}_{what}" for side in SIDES for what in ("events", "errors"))
# A cause explains more than this share of all current errors.
LEAST_SHARE = 0.05


def fill_model_version(events: DataFrame, requests: DataFrame) -> DataFrame:
    """``events`` whose missing ``model_version`` is that of the requests with their ``request_id``, where these agree."""
    asked = requests.groupBy("request_id").agg(F.min("model_version").alias("asked"), F.max("model_version").alias("last"))
    asked = asked.filter("asked = last").drop("last")
    # Only events without a version are joined
    open_, known = events.filter("model_version is null"), events.filter("model_version is not null")
    return known.unionByName(open_.join(asked, "request_id", "left").withColumn("model_version", F.col("asked")).drop("asked"))


def find_failure_causes(events: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, least_share: float = LEAST_SHARE) -> DataFrame:
    """The combinations of attribute values whose errors rose most beyond the overall rise, with their counts.

    ``events`` has ``period`` and ``status_code``. A combination cannot explain more errors than it has, nor can any that adds
    values to it, so only values with more than the least share of current errors enter the cube of combinations: at most 20 of
    each attribute for a share of 5%. Attributes that a cause leaves open are null. Without a rise there are no rows.
    """
    side = {s: F.col("period") == s for s in SIDES}
    failed = F.col("status_code") >= 400
    counts = [F.count_if(side[s] & cond).alias(f"{s}_{what}") for s in SIDES for what, cond in (("events", F.lit(True)), ("errors", failed))]
    cells = materialize(events.filter(F.col("period").isin(*SIDES)).groupBy(*attributes).agg(*counts))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    total = cells.agg(*sums).first()
    none = cells.select(*attributes, *COUNTS, F.lit(0.0).alias("excess_errors")).limit(0)
    if not total.baseline_events or not total.current_events:
        return none
    before = total.baseline_errors / total.baseline_events
    rise = total.current_errors / total.current_events - before
    if rise <= 0:
        return none

    least = least_share * total.current_errors
    named = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]
    values = cells.select("current_errors", F.inline(F.array(*named))).filter("value is not null").groupBy("attribute", "value")
    frequent = values.agg(F.sum("current_errors").alias("n")).filter(F.col("n") > least).collect()
    kept = {a: F.when(F.col(a).isin([r.value for r in frequent if r.attribute == a]), F.col(a)) for a in attributes}
    cube = cells.withColumns(kept).cube(*attributes).agg(F.grouping_id().alias("open"), *sums)
    # A null is a value left open only where the cube has rolled the attribute up
    fixed = sum((F.col(a).isNotNull().cast("int") for a in attributes), F.lit(0))
    rate = F.coalesce(F.try_divide("baseline_errors", "baseline_events"), F.lit(before))
    excess = F.col("current_events") * (F.try_divide("current_errors", "current_events") - rate - rise)
    combinations = cube.filter((fixed > 0) & (fixed + F.bit_count("open") == len(attributes))).withColumn("excess_errors", excess)
    large = materialize(combinations.filter(F.col("excess_errors") > least).drop("open"))

    # Few combinations are left: each attribute set has at most one in ``least_share``
    own, other = large.alias("own"), F.broadcast(large.alias("other"))
    adds, keeps = F.lit(True), F.lit(True)
    for a in attributes:
        same = F.col(f"own.{a}") == F.col(f"other.{a}")
        adds &= F.col(f"own.{a}").isNull() | F.coalesce(same, F.lit(False))
        keeps &= F.col(f"other.{a}").isNull() | F.coalesce(same, F.lit(False))
    more = F.col("other.excess_errors") > F.col("own.excess_errors")
    as_much = F.col("other.excess_errors") >= F.col("own.excess_errors")
    return own.join(other, adds & ~keeps & more | keeps & ~adds & as_much, "left_anti")
