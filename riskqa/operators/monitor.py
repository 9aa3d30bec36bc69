"""Service monitoring over the prediction log: snapshots, deltas, buckets, breakdowns and reports.

All aggregates are conditional aggregates in one pass, so a whole log reduces
to a few rows per group with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.text import dash, key_values
from riskqa.functions.times import parse_event_time, period
from riskqa.functions.values import clean_double, safe_div

SNAPSHOT_COLUMNS = (
    "request_count",
    "error_count",
    "validation_failure_count",
    "error_rate",
    "average_latency_ms",
    "high_risk_count",
    "low_risk_count",
    "high_risk_rate",
    "average_score",
    "valid_request_count",
    "valid_high_risk_count",
    "valid_low_risk_count",
    "valid_high_risk_rate",
    "valid_average_score",
)


def with_event_time(events: DataFrame, col: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the parsed event instant and the baseline/current/unknown period."""
    return events.withColumn(name, parse_event_time(F.col(col))).withColumn(
        "period", period(F.col(name), unknown="unknown")
    )


def _sum_if(cond: Column) -> Column:
    return F.count_if(cond)


def snapshot_parts(scope: Column | None = None, prefix: str = "") -> list[Column]:
    """Additive partial aggregates of a snapshot (counts and sums), optionally under a condition."""
    inside = scope if scope is not None else F.lit(True)
    vf = F.col("validation_failure")
    score = clean_double(F.col("score"))
    pred = F.col("prediction")
    valid = inside & (vf == F.lit(False))
    return [
        _sum_if(inside).alias(f"{prefix}n"),
        _sum_if(inside & (F.col("status_code") >= 400)).alias(f"{prefix}errors"),
        _sum_if(inside & (vf == F.lit(True))).alias(f"{prefix}vf"),
        F.sum(F.when(inside, clean_double(F.col("latency_ms")))).alias(f"{prefix}lat_sum"),
        F.count(F.when(inside, clean_double(F.col("latency_ms")))).alias(f"{prefix}lat_n"),
        _sum_if(inside & (pred == F.lit(specs.POSITIVE))).alias(f"{prefix}high"),
        _sum_if(inside & (pred == F.lit(specs.NEGATIVE))).alias(f"{prefix}low"),
        F.sum(F.when(inside, score)).alias(f"{prefix}score_sum"),
        F.count(F.when(inside, score)).alias(f"{prefix}score_n"),
        _sum_if(valid).alias(f"{prefix}valid_n"),
        _sum_if(valid & (pred == F.lit(specs.POSITIVE))).alias(f"{prefix}valid_high"),
        _sum_if(valid & (pred == F.lit(specs.NEGATIVE))).alias(f"{prefix}valid_low"),
        F.sum(F.when(valid, score)).alias(f"{prefix}valid_score_sum"),
        F.count(F.when(valid, score)).alias(f"{prefix}valid_score_n"),
    ]


def snapshot_from_parts(prefix: str = "", out_prefix: str = "") -> list[Column]:
    """Snapshot columns from the partial aggregates; every ratio or mean is 0 with nothing to divide."""

    def c(name: str) -> Column:
        return F.coalesce(F.col(f"{prefix}{name}"), F.lit(0))

    cols = {
        "request_count": c("n").cast("long"),
        "error_count": c("errors").cast("long"),
        "validation_failure_count": c("vf").cast("long"),
        "error_rate": safe_div(c("errors"), c("n")),
        "average_latency_ms": safe_div(c("lat_sum"), c("lat_n")),
        "high_risk_count": c("high").cast("long"),
        "low_risk_count": c("low").cast("long"),
        "high_risk_rate": safe_div(c("high"), c("high") + c("low")),
        "average_score": safe_div(c("score_sum"), c("score_n")),
        "valid_request_count": c("valid_n").cast("long"),
        "valid_high_risk_count": c("valid_high").cast("long"),
        "valid_low_risk_count": c("valid_low").cast("long"),
        "valid_high_risk_rate": safe_div(c("valid_high"), c("valid_high") + c("valid_low")),
        "valid_average_score": safe_div(c("valid_score_sum"), c("valid_score_n")),
    }
    return [v.alias(f"{out_prefix}{k}") for k, v in cols.items()]


def quality_snapshot(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Volume, errors, validation failures, latency, prediction mix and mean score per group."""
    by = list(by or [])
    parts = events.groupBy(*by).agg(*snapshot_parts())
    return parts.select(*by, *snapshot_from_parts())


def side_snapshots(events: DataFrame, sides=("baseline", "current"), side_col: str = "period", by=None) -> DataFrame:
    """One row per group with ``<side>_<metric>`` columns; an absent side gives a zero snapshot."""
    by = list(by or [])
    aggs = []
    for side in sides:
        aggs += snapshot_parts(F.col(side_col) == F.lit(side), prefix=f"{side}__")
    parts = events.groupBy(*by).agg(*aggs)
    cols = []
    for side in sides:
        cols += snapshot_from_parts(prefix=f"{side}__", out_prefix=f"{side}_")
    return parts.select(*by, *cols)


def compare_snapshots(events: DataFrame, limits: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """Current-minus-baseline deltas with an alert for each rise strictly above its limit."""
    lim = dict(specs.SNAPSHOT_LIMITS)
    lim.update(limits or {})
    by = list(by or [])
    s = side_snapshots(events, by=by)
    d = {
        "error_rate_delta": F.col("current_error_rate") - F.col("baseline_error_rate"),
        "latency_delta_ms": F.col("current_average_latency_ms") - F.col("baseline_average_latency_ms"),
        "positive_rate_delta": F.col("current_high_risk_rate") - F.col("baseline_high_risk_rate"),
        "score_delta": F.col("current_average_score") - F.col("baseline_average_score"),
    }
    out = s.select(*by, *[v.alias(k) for k, v in d.items()])
    alerts = F.array_compact(
        F.array(
            F.when(F.col("error_rate_delta") > lim["error_rate_delta"], F.lit("error_rate_rise")),
            F.when(F.col("latency_delta_ms") > lim["latency_delta_ms"], F.lit("latency_rise")),
            F.when(F.col("positive_rate_delta") > lim["positive_rate_delta"], F.lit("positive_rate_rise")),
            F.when(F.col("score_delta") > lim["mean_score_delta"], F.lit("score_rise")),
        )
    )
    return out.withColumn("alerts", alerts)


def score_shift(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean score and positive rate per side, with current-minus-baseline deltas."""
    by = list(by or [])
    s = side_snapshots(events, by=by)
    return s.select(
        *by,
        F.col("baseline_average_score").alias("baseline_mean_score"),
        F.col("current_average_score").alias("current_mean_score"),
        (F.col("current_average_score") - F.col("baseline_average_score")).alias("mean_score_delta"),
        F.col("baseline_high_risk_rate").alias("baseline_positive_rate"),
        F.col("current_high_risk_rate").alias("current_positive_rate"),
        (F.col("current_high_risk_rate") - F.col("baseline_high_risk_rate")).alias("positive_rate_delta"),
    )


def bucket_labels(edges=specs.SCORE_EDGES) -> list[str]:
    return [f"{edges[i]:.1f}-{edges[i + 1]:.1f}" for i in range(len(edges) - 1)]


def bucket_index(col: Column, edges=specs.SCORE_EDGES) -> Column:
    """Index of ``[edge_i, edge_i+1)`` with the last bucket closed; values outside clamp to the ends."""
    expr = None
    for i, e in enumerate(edges[1:-1]):
        expr = F.when(col < F.lit(e), F.lit(i)) if expr is None else expr.when(col < F.lit(e), F.lit(i))
    last = len(edges) - 2
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def score_buckets(events: DataFrame, edges=specs.SCORE_EDGES, by: list[str] | None = None) -> DataFrame:
    """Counts per score bucket for scopes ``all`` and ``valid``; empty buckets show 0."""
    by = list(by or [])
    score = clean_double(F.col("score"))
    idx = bucket_index(score, edges)
    valid = F.col("validation_failure") == F.lit(False)
    labels = bucket_labels(edges)
    aggs = []
    for i in range(len(labels)):
        hit = score.isNotNull() & (idx == F.lit(i))
        aggs.append(_sum_if(hit).alias(f"all_{i}"))
        aggs.append(_sum_if(hit & valid).alias(f"valid_{i}"))
    wide = events.groupBy(*by).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(scope).alias("scope"), F.lit(lab).alias("bucket"), F.col(f"{scope}_{i}").alias("count"))
                for scope in ("all", "valid")
                for i, lab in enumerate(labels)
            ]
        )
    )
    return wide.select(*by, rows.alias("r")).select(*by, "r.scope", "r.bucket", "r.count")


def failure_breakdown(events: DataFrame) -> DataFrame:
    """Validation failures per (client, source system, failed field, owner), null keys kept."""
    keys = ["client_id", "source_system", "failed_field", "owner"]
    failed = events.filter(F.col("validation_failure") == F.lit(True))
    groups = failed.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"))
    totals = failed.agg(
        F.count(F.lit(1)).alias("_total"), F.count_distinct("failed_field").alias("distinct_failed_fields")
    ).withColumn("_one", F.lit(1))
    out = groups.withColumn("_one", F.lit(1)).join(totals, "_one")
    return out.select(
        *keys,
        "failures",
        safe_div(F.col("failures"), F.col("_total")).alias("share"),
        F.col("distinct_failed_fields").cast("long"),
    )


def daily_version_health(events: DataFrame) -> DataFrame:
    """Snapshot per UTC calendar day of the event time and model version."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_time")) / F.lit(86400)).cast("int"))
    dated = events.filter(F.col("event_time").isNotNull()).withColumn("day", day)
    snap = quality_snapshot(dated, by=["day", "model_version"])
    return snap.select(
        "day", "model_version", "request_count", "error_count", "error_rate", "average_latency_ms",
        "high_risk_rate", "average_score",
    )


def metric_timeseries(events: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Cumulative snapshot values at each tick (end of each step) from the first to the last event step.

    Events reduce to one partial-sum row per step; the running totals run over
    the step grid, whose size is the time span over the step, not the data size.
    """
    timed = events.filter(F.col("event_time").isNotNull()).withColumn(
        "_step", F.floor(F.unix_seconds(F.col("event_time")) / F.lit(step_seconds)).cast("long")
    )
    per_step = timed.groupBy("_step").agg(*snapshot_parts())
    span = per_step.agg(F.min("_step").alias("_lo"), F.max("_step").alias("_hi"))
    grid = span.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_step"))
    filled = grid.join(per_step, "_step", "left")
    w = Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["n", "errors", "lat_sum", "lat_n", "high", "low"]
    cum = filled.select("_step", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in sums])
    tick = F.timestamp_seconds((F.col("_step") + 1) * F.lit(step_seconds))
    return cum.select(
        tick.alias("tick"),
        F.col("n").cast("long").alias("request_count"),
        safe_div(F.col("errors"), F.col("n")).alias("error_rate"),
        safe_div(F.col("lat_sum"), F.col("lat_n")).alias("average_latency_ms"),
        safe_div(F.col("high"), F.col("high") + F.col("low")).alias("high_risk_rate"),
    )


def _time_order(*extra: str) -> list[Column]:
    return [F.col("event_time").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in extra]


def failure_examples(events: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` failed requests by event time then request id (a top-k, not a sort)."""
    failed = events.filter(F.col("validation_failure") == F.lit(True))
    top = failed.orderBy(*_time_order("request_id")).limit(k)
    w = Window.orderBy(*_time_order("request_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        dash(F.col("request_id")).alias("request_id"),
        dash(F.col("client_id")).alias("client_id"),
        dash(F.col("failed_field")).alias("failed_field"),
        dash(F.col("error_detail")).alias("error_detail"),
        dash(F.col("owner")).alias("owner"),
    )


def recent_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The last ``k`` events by time, request id and latency, numbered from the oldest."""
    order = [F.col("event_time").asc_nulls_last(), F.col("request_id").asc_nulls_last(), F.col("latency_ms").asc_nulls_last()]
    desc = [F.col("event_time").desc_nulls_first(), F.col("request_id").desc_nulls_first(), F.col("latency_ms").desc_nulls_first()]
    top = events.orderBy(*desc).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
        "request_id",
        "timestamp",
        "status_code",
    )


def failed_trace_context(events: DataFrame, n: int = 10) -> DataFrame:
    """Every event that shares a trace with the first ``n`` failed requests (by time, request, trace)."""
    failed = events.filter(F.col("validation_failure") == F.lit(True))
    first_per_trace = failed.groupBy("trace_id").agg(
        F.min(
            F.struct(
                F.col("event_time").isNull().alias("no_time"),
                F.col("event_time").alias("t"),
                F.col("request_id").alias("r"),
            )
        ).alias("first")
    )
    chosen = first_per_trace.orderBy(F.col("first").asc(), F.col("trace_id").asc()).limit(n).select("trace_id")
    return events.join(F.broadcast(chosen), "trace_id", "left_semi").select(
        "trace_id", "request_id", "timestamp", "status_code", "validation_failure", "prediction"
    )


def evidence_lines(events: DataFrame) -> DataFrame:
    """A ``model`` line per event, and an ``input_error`` line per failed event."""
    score = F.when(F.col("score").isNotNull(), F.format_string("%.4f", F.col("score")))
    model = key_values(
        [
            ("request_id", F.col("request_id")),
            ("trace_id", F.col("trace_id")),
            ("model_version", F.col("model_version")),
            ("score", score),
            ("prediction", F.col("prediction")),
            ("status", F.col("status_code")),
        ]
    )
    err = key_values(
        [
            ("request_id", F.col("request_id")),
            ("failed_field", F.col("failed_field")),
            ("error_category", F.col("error_category")),
            ("error_detail", F.col("error_detail")),
            ("owner", F.col("owner")),
        ]
    )
    lines = F.array_compact(
        F.array(
            F.struct(F.lit("model").alias("kind"), model.alias("line")),
            F.when(
                F.col("validation_failure") == F.lit(True),
                F.struct(F.lit("input_error").alias("kind"), err.alias("line")),
            ),
        )
    )
    return events.select("request_id", F.explode(lines).alias("e")).select("e.kind", "request_id", "e.line")


def attach_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """One constant ``label_<key>`` column per label."""
    return df.withColumns({f"label_{k}": F.lit(v) for k, v in labels.items()})
