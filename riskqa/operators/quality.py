"""Data-quality operators on an observation table: profiles, range checks, label checks,
expectation suites and readiness gates.

Each operator fuses its measures into one aggregate (one scan, partial
aggregation before the shuffle) and turns the single wide row into result rows
with ``inline``. Absent columns are findings, not errors: the schema is
consulted before expressions are built.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.labels import canonical_label, lenient_label, strip_text
from riskqa.functions.times import parse_record_time, period
from riskqa.functions.values import clean_double, pct
from riskqa.operators.ordering import exact_quantiles

DOUBLE_TYPES = ("double", "float")
NUMERIC_TYPES = ("double", "float", "bigint", "int", "smallint", "tinyint") 


def _types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _missing(df_types: dict, name: str) -> Column:
    c = F.col(name)
    if df_types.get(name) in DOUBLE_TYPES:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _numeric(df_types: dict, name: str) -> Column:
    """The column as a double with NaN as null; text is parsed when it is a number."""
    t = df_types.get(name)
    c = F.col(name)
    if t in NUMERIC_TYPES:
        return clean_double(c)
    return clean_double(c.try_cast("double"))


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


# ---------------------------------------------------------------- profiles


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: Spark type, missing count and percent, distinct non-missing count.

    Distinct counts unpivot to (column, value): the exact count deduplicates
    with partial aggregation, and ``approx=True`` keeps one HyperLogLog sketch
    per column group instead, so per-row cost does not grow with table width.
    """
    types = _types(df)
    cols = df.columns
    base = [F.count(F.lit(1)).alias("_rows")] + [_count_if(_missing(types, c)).alias(f"m_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*base)
    rows = wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("type"),
                    F.col(f"m_{i}").alias("missing"),
                    pct(F.col(f"m_{i}"), F.col("_rows")).alias("missing_pct"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    distinct = approx_distinct_counts(df, rsd) if approx else distinct_counts(df)
    return rows.join(distinct, "column_name", "left").select(
        "column_name", "type", "missing", "missing_pct", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct")
    )


def _non_missing_long(df: DataFrame) -> DataFrame:
    """(column_name, d, l, s): each non-missing value in a slot of its own type."""
    types = _types(df)
    structs = []
    for c in df.columns:
        t = types[c]
        structs.append(
            F.when(
                ~_missing(types, c),
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col(c) if t in DOUBLE_TYPES else F.lit(None).cast("double")).alias("d"),
                    (F.col(c).cast("long") if t in ("bigint", "int", "smallint", "tinyint") else F.lit(None).cast("long")).alias("l"),
                    (F.col(c).cast("string") if t not in NUMERIC_TYPES else F.lit(None).cast("string")).alias("s"),
                ),
            )
        )
    return df.select(F.explode(F.array_compact(F.array(*structs))).alias("v")).select("v.*")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct counts per column, one sketch per column group."""
    long = _non_missing_long(df)
    value = F.coalesce(F.col("d").cast("string"), F.col("l").cast("string"), F.col("s"))
    return long.groupBy("column_name").agg(F.approx_count_distinct(value, rsd).alias("distinct"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column, by unpivot and two-level aggregation."""
    return _non_missing_long(df).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))


def numeric_profile(df: DataFrame, cols: list[str] | None = None, probs=(0.25, 0.5, 0.75), approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Count, missing, mean, sample deviation, min, max and percentiles of double columns.

    Exact percentiles rank collapsed (column, value) counts without a global
    sort; ``approx=True`` uses ``percentile_approx`` in the same aggregate.
    """
    types = _types(df)
    cols = cols or [c for c in df.columns if types[c] in DOUBLE_TYPES]
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("v")
    ).select("v.*")
    v = F.col("value")
    ok = v.isNotNull() & ~F.isnan(v)
    val = F.when(ok, v)
    aggs = [
        _count_if(ok).alias("count"),
        _count_if(~ok).alias("missing"),
        F.avg(val).alias("mean"),
        F.stddev_samp(val).alias("stddev"),
        F.min(val).alias("min"),
        F.max(val).alias("max"),
    ]
    names = [f"p{int(round(p * 100))}" for p in probs]
    if approx:
        aggs.append(F.percentile_approx(val, list(probs), accuracy).alias("_q"))
    stats = long.groupBy("column_name").agg(*aggs)
    if approx:
        stats = stats.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]).drop("_q")
    else:
        q = exact_quantiles(long, ["column_name"], "value", list(probs))
        stats = stats.join(q, "column_name", "left").select(
            "*", *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)]
        ).drop(*[f"q{i}" for i in range(len(probs))])
    ordered = ["column_name", "count", "missing", "mean", "stddev", "min"] + names + ["max"]
    return stats.select(*ordered)


def feature_readiness(df: DataFrame, features=specs.FEATURES) -> DataFrame:
    """Per feature: nulls before and after numeric coercion, min, median, max and a status."""
    types = _types(df)
    present = [f for f in features if f in types]
    out = []
    if present:
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f).alias("feature"),
                            F.col(f).isNull().alias("raw_null"),
                            _numeric(types, f).alias("value"),
                        )
                        for f in present
                    ]
                )
            ).alias("v")
        ).select("v.*")
        stats = long.groupBy("feature").agg(
            _count_if(F.col("raw_null")).alias("nulls_raw"),
            _count_if(F.col("value").isNull()).alias("nulls_coerced"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        med = exact_quantiles(long, ["feature"], "value", [0.5])
        out.append(
            stats.join(med, "feature", "left").select(
                "feature", "nulls_raw", "nulls_coerced", "min", F.col("q0").alias("median"), "max",
                F.when(F.col("nulls_coerced") > 0, F.lit("review")).otherwise(F.lit("pass")).alias("status"),
            )
        )
    absent = [f for f in features if f not in types]
    if absent:
        spark = df.sparkSession
        out.append(
            spark.createDataFrame(
                [(f, None, None, None, None, None, "hold") for f in absent],
                "feature string, nulls_raw bigint, nulls_coerced bigint, min double, median double, max double, status string",
            )
        )
    result = out[0]
    for extra in out[1:]:
        result = result.unionByName(extra)
    return result


# ---------------------------------------------------------------- ranges and labels


def range_check(df: DataFrame, ranges: dict) -> DataFrame:
    """Per ruled column present: non-null values outside the inclusive range, and their percent of all rows."""
    types = _types(df)
    ruled = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in types]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, lo, hi) in enumerate(ruled):
        v = _numeric(types, c)
        aggs.append(_count_if(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))).alias(f"v_{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(lo).cast("double").alias("min_value"),
                    F.lit(hi).cast("double").alias("max_value"),
                    F.col(f"v_{i}").alias("violations"),
                    pct(F.col(f"v_{i}"), F.col("_rows")).alias("violation_pct"),
                )
                for i, (c, lo, hi) in enumerate(ruled)
            ]
        )
    )


def feature_range_profile(df: DataFrame, ranges: dict, features=specs.FEATURES) -> DataFrame:
    """Per feature present, after numeric coercion: observed min and max (4 decimals), missing
    count and out-of-range count, beside the allowed inclusive range (null when unruled).

    One aggregate over the table; the per-feature rows come from ``inline`` of its single row.
    """
    types = _types(df)
    present = [f for f in features if f in types]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(present):
        v = _numeric(types, f)
        lo, hi = ranges.get(f, (None, None))
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (v < F.lit(float(lo)))
        if hi is not None:
            outside = outside | (v > F.lit(float(hi)))
        aggs += [
            F.min(v).alias(f"lo_{i}"),
            F.max(v).alias(f"hi_{i}"),
            _count_if(v.isNull()).alias(f"m_{i}"),
            _count_if(v.isNotNull() & outside).alias(f"o_{i}"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(f).alias("feature"),
                    F.round(F.col(f"lo_{i}"), 4).alias("observed_min"),
                    F.round(F.col(f"hi_{i}"), 4).alias("observed_max"),
                    F.col(f"m_{i}").alias("missing_count"),
                    F.col(f"o_{i}").alias("out_of_range_count"),
                    F.lit(ranges.get(f, (None, None))[0]).cast("double").alias("valid_min"),
                    F.lit(ranges.get(f, (None, None))[1]).cast("double").alias("valid_max"),
                )
                for i, f in enumerate(present)
            ]
        )
    )


def range_gate(df: DataFrame, ranges: dict, features=specs.FEATURES) -> DataFrame:
    """range_check with a review status per column, ``not_in_dataset`` for absent ones, and totals."""
    types = _types(df)
    checked = range_check(df, ranges).select("column_name", "violations")
    spark = df.sparkSession
    absent = [c for c in ranges if c not in types]
    rows = checked
    if absent:
        rows = rows.unionByName(
            spark.createDataFrame([(c, 0) for c in absent], "column_name string, violations bigint")
        )
    feats = [c for c in features if c in ranges]
    totals = rows.agg(
        F.sum(F.when(F.col("column_name").isin(*feats), F.col("violations")).otherwise(F.lit(0))).cast("long").alias("f"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("a"),
    ).select(_rows([
        F.struct(F.lit("_features").alias("column_name"), F.col("f").alias("violations")),
        F.struct(F.lit("_all").alias("column_name"), F.col("a").alias("violations")),
    ]))
    status = (
        F.when(F.col("column_name").isin(*absent), F.lit("not_in_dataset"))
        .when(F.col("violations") > 0, F.lit("review"))
        .otherwise(F.lit("pass"))
    )
    return rows.unionByName(totals).select("column_name", "violations", status.alias("status"))


def range_label_impact(df: DataFrame, ranges: dict, label: str = specs.LABEL) -> DataFrame:
    """Range violations per (ruled column, lenient label); a sentinel row when there are none."""
    types = _types(df)
    ruled = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in types]
    names = []
    for c, lo, hi in ruled:
        v = _numeric(types, c)
        names.append(F.when(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))), F.lit(c)))
    lab = lenient_label(F.col(label)) if label in types else F.lit("nan")
    exploded = df.select(lab.alias("label"), F.explode(F.array_compact(F.array(*names))).alias("column_name"))
    counts = exploded.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("violations"))
    sentinel = df.sparkSession.createDataFrame([("none", "none", 0)], "column_name string, label string, violations bigint")
    sentinel = _sentinel_if_empty(counts, sentinel)
    return counts.select("column_name", "label", "violations").unionByName(sentinel)


def _sentinel_if_empty(result: DataFrame, sentinel: DataFrame) -> DataFrame:
    """The sentinel row only when ``result`` has no rows (joined on a one-row count)."""
    n = result.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return _one(sentinel).join(n, "_one").filter(F.col("_n") == 0).drop("_one", "_n")


def label_support(df: DataFrame, label: str = specs.LABEL) -> DataFrame:
    """Positive, negative, invalid and missing counts of the canonical label, and the positive rate."""
    lab = canonical_label(F.col(label))
    agg = df.agg(
        _count_if(lab == F.lit(specs.POSITIVE)).alias("positive"),
        _count_if(lab == F.lit(specs.NEGATIVE)).alias("negative"),
        _count_if(lab == F.lit("invalid")).alias("invalid"),
        _count_if(lab.isNull()).alias("missing"),
    )
    return agg.withColumn("positive_rate_pct", pct(F.col("positive"), F.col("positive") + F.col("negative")))


def value_distribution(df: DataFrame, col: str = specs.LABEL, name: str = "label") -> DataFrame:
    """Count and percent of all rows per exact value, null included."""
    counts = df.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total")).withColumn("_one", F.lit(1))
    return _one(counts).join(total, "_one").select(name, "count", pct(F.col("count"), F.col("_total")).alias("pct"))


def label_transitions(df: DataFrame, label: str = specs.LABEL) -> DataFrame:
    """Count and percent per (raw label, canonical label) pair, nulls kept."""
    counts = df.groupBy(F.col(label).alias("raw_label"), canonical_label(F.col(label)).alias("canonical_label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = counts.agg(F.sum("count").alias("_total")).withColumn("_one", F.lit(1))
    return _one(counts).join(total, "_one").select(
        "raw_label", "canonical_label", "count", pct(F.col("count"), F.col("_total")).alias("pct")
    )


def label_basis_check(df: DataFrame, label: str = specs.LABEL) -> DataFrame:
    """Raw label counts with their canonical label; ready with no invalid or missing label and both classes."""
    counts = df.groupBy(F.col(label).alias("raw_label")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("canonical_label", canonical_label(F.col("raw_label")))
    flags = counts.agg(
        F.sum(F.when(F.col("canonical_label") == "invalid", F.col("count")).otherwise(0)).alias("_inv"),
        F.sum(F.when(F.col("canonical_label").isNull(), F.col("count")).otherwise(0)).alias("_mis"),
        F.sum(F.when(F.col("canonical_label") == specs.POSITIVE, F.col("count")).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("canonical_label") == specs.NEGATIVE, F.col("count")).otherwise(0)).alias("_neg"),
    ).withColumn("_one", F.lit(1))
    ready = (
        (F.coalesce(F.col("_inv"), F.lit(0)) == 0)
        & (F.coalesce(F.col("_mis"), F.lit(0)) == 0)
        & (F.coalesce(F.col("_pos"), F.lit(0)) > 0)
        & (F.coalesce(F.col("_neg"), F.lit(0)) > 0)
    )
    return _one(counts).join(flags, "_one").select("raw_label", "count", "canonical_label", ready.alias("ready"))


def label_gate(df: DataFrame, label: str = specs.LABEL, min_support: int = specs.MIN_CLASS_SUPPORT) -> DataFrame:
    """Per lenient label (both classes always listed): count, percent, allowed, enough support, overall."""
    lab = lenient_label(F.col(label)) if label in df.columns else F.lit("nan")
    counts = df.groupBy(lab.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    zeros = df.sparkSession.createDataFrame([(c, 0) for c in specs.CLASSES], "label string, count bigint")
    counts = counts.unionByName(zeros).groupBy("label").agg(F.sum("count").cast("long").alias("count"))
    allowed = F.col("label").isin(*specs.CLASSES)
    enough = F.col("count") >= F.lit(min_support)
    bad = (~allowed & (F.col("count") > 0)) | (allowed & ~enough)
    totals = counts.agg(F.sum("count").alias("_total"), F.max(F.when(bad, 1).otherwise(0)).alias("_bad")).withColumn("_one", F.lit(1))
    return _one(counts).join(totals, "_one").select(
        "label",
        "count",
        pct(F.col("count"), F.col("_total")).alias("pct"),
        allowed.alias("allowed"),
        enough.alias("enough_support"),
        F.when(F.col("_bad") == 1, F.lit("fail")).otherwise(F.lit("pass")).alias("overall"),
    )


# ---------------------------------------------------------------- readiness gates


def _required_missing(types: dict, name: str) -> Column:
    c = F.col(name)
    if name in (specs.LABEL, "timestamp") and types.get(name) == "string":
        return c.isNull() | (strip_text(c) == "")
    return _missing(types, name)


def _content_ok(types: dict, name: str) -> Column:
    """Aggregate: a feature or id has any value; a timestamp any parsable value; a label all allowed values."""
    c = F.col(name)
    if name == specs.LABEL:
        return F.coalesce(F.bool_and(lenient_label(c).isin(*specs.CLASSES)), F.lit(True))
    if name == "timestamp":
        parsed = parse_record_time(c) if types.get(name) == "string" else c.cast("timestamp")
        return F.coalesce(F.bool_or(parsed.isNotNull()), F.lit(False))
    return F.coalesce(F.bool_or(_numeric(types, name).isNotNull()), F.lit(False))


def schema_gate(df: DataFrame, required=specs.REQUIRED) -> DataFrame:
    """Per required column: presence and content status; pass only when both hold."""
    types = _types(df)
    present = [c for c in required if c in types]
    wide = df.agg(F.lit(1).alias("_x"), *[_content_ok(types, c).alias(f"ok_{i}") for i, c in enumerate(present)])
    structs = []
    for c in required:
        if c in types:
            ok = F.col(f"ok_{present.index(c)}")
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"), ok.alias("content_ok")))
        else:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"), F.lit(False).alias("content_ok")))
    rows = wide.select(_rows(structs))
    return rows.withColumn(
        "status", F.when(F.col("present") & F.col("content_ok"), F.lit("pass")).otherwise(F.lit("fail"))
    )


def missing_gate(df: DataFrame, required=specs.REQUIRED, label: str = specs.LABEL) -> DataFrame:
    """Per required column: missing values and a status; overall fail on missing labels, review on others."""
    types = _types(df)
    present = [c for c in required if c in types]
    wide = df.agg(F.lit(1).alias("_x"), *[_count_if(_required_missing(types, c)).alias(f"m_{i}") for i, c in enumerate(present)])
    structs = []
    for c in required:
        m = F.col(f"m_{present.index(c)}") if c in types else F.lit(0).cast("long")
        status = (
            F.lit("fail_missing_column")
            if c not in types
            else F.when(m > 0, F.lit("review")).otherwise(F.lit("pass"))
        )
        structs.append(F.struct(F.lit(c).alias("column_name"), m.alias("missing"), status.alias("status")))
    label_bad = F.lit(label not in types)
    other_bad = F.lit(any(c not in types for c in required if c != label))
    for c in present:
        m = F.col(f"m_{present.index(c)}") > 0
        if c == label:
            label_bad = label_bad | m
        else:
            other_bad = other_bad | m
    overall = F.when(label_bad, F.lit("fail")).when(other_bad, F.lit("review")).otherwise(F.lit("pass"))
    rows = wide.select(overall.alias("_overall"), _rows(structs))
    return rows.select("column_name", "missing", "status", F.col("_overall").alias("overall"))


def missing_label_impact(df: DataFrame, required=specs.REQUIRED, label: str = specs.LABEL) -> DataFrame:
    """Lenient label mix among rows missing any required value; a sentinel row when there are none."""
    types = _types(df)
    present = [c for c in required if c in types]
    any_missing = F.lit(False)
    for c in present:
        any_missing = any_missing | _required_missing(types, c)
    lab = lenient_label(F.col(label)) if label in types else F.lit("nan")
    counts = df.filter(any_missing).groupBy(lab.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total")).withColumn("_one", F.lit(1))
    result = _one(counts).join(total, "_one").select("label", "count", pct(F.col("count"), F.col("_total")).alias("pct"))
    sentinel = df.sparkSession.createDataFrame([("none", 0, 0.0)], "label string, count bigint, pct double")
    return result.unionByName(_sentinel_if_empty(counts, sentinel))


GATE_OWNERS = {
    "schema": "data-engineering",
    "missing": "data-engineering",
    "range": "domain-review",
    "label": "labeling",
}


def readiness_decision(df: DataFrame, ranges: dict, required=specs.REQUIRED, label: str = specs.LABEL,
                       min_support: int = specs.MIN_CLASS_SUPPORT, owners: dict | None = None) -> DataFrame:
    """Schema, missing, range and label gates from one fused aggregate, plus the overall decision."""
    owners = owners or GATE_OWNERS
    types = _types(df)
    present = [c for c in required if c in types]
    all_present = len(present) == len(required)
    aggs = [F.lit(1).alias("_x")]
    schema_ok = F.lit(all_present)
    for c in present:
        schema_ok = schema_ok & _content_ok(types, c)
    aggs.append(schema_ok.alias("schema_ok"))
    label_missing = F.lit(label not in types)
    other_missing = F.lit(not all_present)
    for c in present:
        if c == label:
            label_missing = label_missing | F.coalesce(F.bool_or(_required_missing(types, c)), F.lit(False))
        else:
            other_missing = other_missing | F.coalesce(F.bool_or(_required_missing(types, c)), F.lit(False))
    aggs += [label_missing.alias("label_missing"), other_missing.alias("other_missing")]
    viol = F.lit(False)
    for c, (lo, hi) in ranges.items():
        if c in types:
            v = _numeric(types, c)
            viol = viol | (v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))))
    aggs.append(F.coalesce(F.bool_or(viol), F.lit(False)).alias("range_viol"))
    lab = lenient_label(F.col(label)) if label in types else F.lit("nan")
    aggs += [
        F.coalesce(F.bool_or(~lab.isin(*specs.CLASSES)), F.lit(False)).alias("label_bad"),
        _count_if(lab == F.lit(specs.POSITIVE)).alias("n_pos"),
        _count_if(lab == F.lit(specs.NEGATIVE)).alias("n_neg"),
    ]
    w = df.agg(*aggs)
    schema = F.when(F.col("schema_ok"), F.lit("pass")).otherwise(F.lit("fail"))
    missing = F.when(F.col("label_missing"), F.lit("fail")).when(F.col("other_missing"), F.lit("review")).otherwise(F.lit("pass"))
    rng = F.when(F.col("range_viol"), F.lit("review")).otherwise(F.lit("pass"))
    lbl = F.when(
        F.col("label_bad") | (F.col("n_pos") < min_support) | (F.col("n_neg") < min_support), F.lit("fail")
    ).otherwise(F.lit("pass"))
    gates = w.select(schema.alias("schema"), missing.alias("missing"), rng.alias("range"), lbl.alias("label"))
    statuses = [F.col(g) for g in ("schema", "missing", "range", "label")]
    decision = (
        F.when(F.array_contains(F.array(*statuses), "fail"), F.lit("hold_for_data_recheck"))
        .when(F.array_contains(F.array(*statuses), "review"), F.lit("conditional_model_evaluation"))
        .otherwise(F.lit("ready_for_model_evaluation"))
    )
    structs = [
        F.struct(F.lit(g).alias("gate"), F.col(g).alias("status"), F.lit(owners[g]).alias("owner"))
        for g in ("schema", "missing", "range", "label")
    ]
    structs.append(F.struct(F.lit("decision").alias("gate"), decision.alias("status"), F.lit(None).cast("string").alias("owner")))
    return gates.select(_rows(structs))


def dataset_quality_report(df: DataFrame, required=specs.REQUIRED, label: str = specs.LABEL) -> DataFrame:
    """One-row readiness report: size, absent required columns and four label and schema checks."""
    types = _types(df)
    absent = [c for c in required if c not in types]
    lab = canonical_label(F.col(label)) if label in types else F.lit(None).cast("string")
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(lab == F.lit("invalid")).alias("invalid_labels"),
        _count_if(lab.isNull()).alias("missing_labels"),
        _count_if(lab == F.lit(specs.POSITIVE)).alias("_pos"),
    )
    absent_col = F.array(*[F.lit(c) for c in absent]) if absent else F.array().cast("array<string>")
    out = agg.select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        absent_col.alias("absent_required"),
        F.lit(not absent).alias("required_present"),
        (F.col("invalid_labels") == 0).alias("no_invalid_label"),
        (F.col("missing_labels") == 0).alias("no_missing_label"),
        (F.col("_pos") > 0).alias("has_positive"),
        "invalid_labels",
        "missing_labels",
    )
    ready = F.col("required_present") & F.col("no_invalid_label") & F.col("no_missing_label") & F.col("has_positive")
    return out.withColumn("ready", ready)


# ---------------------------------------------------------------- expectations

EXIST = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"
SUPPORTED = (EXIST, NOT_NULL, IN_SET, BETWEEN)
# Rules measured in one pass over a table; each adds an expression to the plan.
RULES_PER_SCAN = 500


def _rule_value(df_types: dict, column: str, label: str) -> Column:
    """The value a rule sees: the canonical label for the label column, else the raw column."""
    if column == label:
        return canonical_label(F.col(column))
    return F.col(column)


def _offends(df_types: dict, rule: dict, label: str) -> Column | None:
    """Row-level predicate: the row is unexpected under the rule (None when not row-level)."""
    t, c = rule["expectation_type"], rule["column_name"]
    if c not in df_types or t not in (NOT_NULL, IN_SET, BETWEEN):
        return None
    v = _rule_value(df_types, c, label)
    if t == NOT_NULL:
        return v.isNull() | F.isnan(v) if (df_types[c] in DOUBLE_TYPES and c != label) else v.isNull()
    if t == IN_SET:
        values = [str(x) for x in (rule.get("value_set") or [])]
        return v.isNotNull() & ~v.cast("string").isin(*values)
    lo, hi = rule.get("min_value"), rule.get("max_value")
    if lo is None or hi is None:
        return None
    num = _numeric(df_types, c) if c != label else clean_double(v.try_cast("double"))
    return num.isNotNull() & ((num < F.lit(lo)) | (num > F.lit(hi)))


def expectation_results(df: DataFrame, rules: list[dict], label: str = specs.LABEL) -> DataFrame:
    """One result row per rule, measured in one aggregate over the table for every ``RULES_PER_SCAN`` rules."""
    return reduce(DataFrame.union, (_measured(df, part, label) for part in list(batched(rules, RULES_PER_SCAN)) or [()]))


def _measured(df: DataFrame, rules: tuple[dict, ...], label: str) -> DataFrame:
    types = _types(df)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for r in rules:
        p = _offends(types, r, label)
        if p is not None:
            aggs.append(_count_if(p).alias(f"u_{r['rule_id']}"))
    wide = df.agg(*aggs)
    n = F.col("_n")
    structs = []
    for r in rules:
        t, c = r["expectation_type"], r["column_name"]
        present = c in types
        if t not in SUPPORTED:
            u = F.lit(None).cast("long")
        elif t == EXIST:
            u = F.lit(0 if present else 1).cast("long")
        elif not present or (t == BETWEEN and (r.get("min_value") is None or r.get("max_value") is None)):
            u = n
        else:
            u = F.col(f"u_{r['rule_id']}")
        if t == EXIST:
            ratio = F.lit(0.0 if present else 100.0)
        elif t not in SUPPORTED:
            ratio = F.lit(None).cast("double")
        else:
            ratio = pct(u, n)
        observed = F.lit("unsupported") if t not in SUPPORTED else u.cast("string")
        success = F.lit(False) if t not in SUPPORTED else (u == 0)
        structs.append(
            F.struct(
                F.lit(r["rule_id"]).cast("long").alias("rule_id"),
                F.lit(r["suite"]).alias("suite"),
                F.lit(t).alias("expectation_type"),
                F.lit(c).alias("column_name"),
                success.alias("success"),
                u.alias("unexpected_count"),
                ratio.alias("unexpected_ratio"),
                observed.alias("observed_value"),
                F.lit(r.get("qa_reason")).cast("string").alias("qa_reason"),
            )
        )
    return wide.select(_rows(structs))


def suite_decision(results: DataFrame, target: str = specs.LABEL) -> DataFrame:
    """Per suite: pass and fail counts, failed rule ids, and the evaluation decision."""
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    return results.groupBy("suite").agg(
        _count_if(~failed).alias("passed"),
        _count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("rule_id")))).alias("failed_rules"),
        F.max(F.when(failed & (F.col("column_name") == F.lit(target)), 1).otherwise(0)).alias("_target_failed"),
    ).select(
        "suite",
        "passed",
        "failed",
        "failed_rules",
        F.when(F.col("_target_failed") == 1, F.lit("hold_evaluation"))
        .when(F.col("failed") > 0, F.lit("conditional_evaluation"))
        .otherwise(F.lit("evaluation_ready"))
        .alias("decision"),
    )


def unexpected_samples(df: DataFrame, rules: list[dict], k: int = 5, order_by: str = "record_id",
                       label: str = specs.LABEL) -> DataFrame:
    """Up to ``k`` offending values per rule, by ``order_by``; null shows as ``<missing>``.

    The per-rule limit is a ranked filter, which Spark applies within each map
    partition before the shuffle, so a rule with many offenders moves only ``k``
    rows per partition.
    """
    types = _types(df)
    structs = []
    for r in rules:
        p = _offends(types, r, label)
        if p is None:
            continue
        v = _rule_value(types, r["column_name"], label).cast("string")
        structs.append(
            F.when(p, F.struct(F.lit(r["rule_id"]).cast("long").alias("rule_id"), F.coalesce(v, F.lit("<missing>")).alias("value")))
        )
    if not structs:
        return df.sparkSession.createDataFrame([], "rule_id bigint, rank int, record_id bigint, value string")
    found = [df.select(F.col(order_by).alias("record_id"), F.explode(F.array_compact(F.array(*part))).alias("h"))
             for part in batched(structs, RULES_PER_SCAN)]
    hits = reduce(DataFrame.union, found).select("h.rule_id", "record_id", "h.value")
    w = Window.partitionBy("rule_id").orderBy("record_id")
    ranked = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("rule_id", F.col("rank").cast("int"), "record_id", "value")


# ---------------------------------------------------------------- catalogue and deltas


def column_roles(features=specs.FEATURES, label: str = specs.LABEL) -> dict[str, str]:
    roles = {f: "feature" for f in features}
    roles[label] = "label"
    roles.update({c: "traceability" for c in specs.TRACEABILITY})
    roles.update({c: "quality_reference" for c in specs.QUALITY_REFERENCE})
    return roles


def column_catalog(df: DataFrame, ranges: dict, order_by: str = "record_id") -> DataFrame:
    """Per column: role, type, missing share, first non-missing sample by ``order_by``, and range rule."""
    types = _types(df)
    roles = column_roles()
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        miss = _missing(types, c)
        aggs.append(_count_if(miss).alias(f"m_{i}"))
        aggs.append(F.min_by(F.col(c).cast("string"), F.when(~miss, F.col(order_by))).alias(f"s_{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        role = roles.get(c, "derived" if c.startswith("derived_") else "extra")
        rule = f"{ranges[c][0]}..{ranges[c][1]}" if c in ranges else "not_applicable"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(role).alias("role"),
                F.lit(types[c]).alias("type"),
                F.col(f"m_{i}").alias("missing"),
                pct(F.col(f"m_{i}"), F.col("_rows")).alias("missing_pct"),
                F.coalesce(F.col(f"s_{i}"), F.lit("all_missing")).alias("sample"),
                F.lit(rule).alias("rule"),
            )
        )
    return wide.select(_rows(structs))


def with_record_period(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Add the baseline/current side from the record time text (unparsable rows get null)."""
    return df.withColumn("period", period(parse_record_time(F.col(col))))


def dataset_quality_delta(df: DataFrame, ranges: dict, features=specs.FEATURES) -> DataFrame:
    """Baseline versus current: missing rows, per-feature missing and medians, with a review flag."""
    types = _types(df)
    sided = with_record_period(df).filter(F.col("period").isNotNull())
    any_missing = F.lit(False)
    for f in features:
        any_missing = any_missing | _missing(types, f)
    viol = F.lit(False)
    for c, (lo, hi) in ranges.items():
        if c in types:
            v = _numeric(types, c)
            viol = viol | (v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))))
    flags = sided.agg(
        _count_if(any_missing & (F.col("period") == "baseline")).alias("_bm"),
        _count_if(any_missing & (F.col("period") == "current")).alias("_cm"),
        F.coalesce(F.bool_or(viol), F.lit(False)).alias("_viol"),
    )
    long = sided.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v"),
    ).select("period", "v.feature", "v.value")
    miss = long.groupBy("feature").agg(
        _count_if((F.col("period") == "baseline") & (F.col("value").isNull() | F.isnan("value"))).alias("baseline_missing"),
        _count_if((F.col("period") == "current") & (F.col("value").isNull() | F.isnan("value"))).alias("current_missing"),
    )
    med = exact_quantiles(long, ["feature", "period"], "value", [0.5])
    medians = med.groupBy("feature").agg(
        F.max(F.when(F.col("period") == "baseline", F.col("q0"))).alias("baseline_median"),
        F.max(F.when(F.col("period") == "current", F.col("q0"))).alias("current_median"),
    )
    review = (F.col("_cm") > F.col("_bm")) | F.col("_viol")
    out = miss.join(medians, "feature", "left").withColumn("_one", F.lit(1)).join(_one(flags), "_one")
    return out.select(
        "feature",
        "baseline_missing",
        "current_missing",
        "baseline_median",
        "current_median",
        (F.col("current_median") - F.col("baseline_median")).alias("median_delta"),
        review.alias("review"),
    )
