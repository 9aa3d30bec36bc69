"""When the service broke its limits, and which service a latency rise comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskqa.functions.times import current_start, epoch_nanos
from riskqa.functions.values import clean_double, safe_div
from riskqa.operators.traces import CLIENT, SERVER

HOUR = 3600


def find_incidents(events: DataFrame, limits: dict[str, float | None]) -> DataFrame:
    """A row per unbroken run of clock hours in which a signal stays above its limit.

    ``events`` has ``event_time``; events without one are left out. ``limits`` gives the highest allowed ``error_rate`` and
    ``latency`` of an hour; a signal without a limit has no incidents. An hour without events ends an incident. The owner
    is the one with most failed events of the incident, the first by name on a tie.
    """
    return incidents_of_hours(hourly_health(events), limits)


def hourly_health(events: DataFrame) -> DataFrame:
    """Sums that make up incidents, per clock hour and owner; they add up over any split of the events."""
    hour = F.floor(F.unix_seconds("event_time") / HOUR)
    latency = clean_double(F.col("latency_ms"))
    return events.filter(F.col("event_time").isNotNull()).groupBy(hour.alias("hour"), "owner").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 400).alias("failed"),
        F.sum(latency).alias("latency_sum"), F.count(latency).alias("latency_count"),
    )


def incidents_of_hours(health: DataFrame, limits: dict[str, float | None]) -> DataFrame:
    """The incidents that follow from the rows of ``hourly_health``."""
    hours = health.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("requests", "failed", "latency_sum", "latency_count")]).select(
        "hour", "requests", (F.col("failed") / F.col("requests")).alias("error_rate"),
        F.try_divide("latency_sum", "latency_count").alias("latency"),
    )
    signals = [
        F.struct(F.lit(name).alias("signal"), F.col(name).alias("value"), F.lit(limits.get(name)).cast("double").alias("limit"))
        for name in ("error_rate", "latency")
    ]
    broken = hours.select("hour", "requests", F.inline(F.array(*signals))).filter(F.col("value") > F.col("limit"))
    # One row per hour and signal is left, so each window orders at most the hours of the log
    run = F.col("hour") - F.row_number().over(Window.partitionBy("signal").orderBy("hour"))
    broken = broken.withColumn("run", run)
    incidents = broken.groupBy("signal", "run").agg(
        F.timestamp_seconds(F.min("hour") * HOUR).alias("started_at"),
        F.timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended_at"),
        F.sum("requests").alias("requests"), F.max("value").alias("peak"),
    )
    owners = health.filter("failed > 0 and owner is not null").select("hour", "owner", "failed")
    owned = broken.select("signal", "run", "hour").join(owners, "hour").groupBy("signal", "run", "owner").agg(F.sum("failed").alias("n"))
    called = owned.groupBy("signal", "run").agg(F.min(F.struct(-F.col("n"), F.col("owner").alias("owner"))).alias("most"))
    return incidents.join(called, ["signal", "run"], "left").select(
        "signal", "started_at", "ended_at", "requests", "peak", F.col("most.owner").alias("owner")
    )


def explain_latency_rise(spans: DataFrame) -> DataFrame:
    """Per service, the mean time its server spans spend themselves before and after the cut-over, and its share of the rise.

    A server span's own time is its duration less the parts covered by its calls, parts under several calls counted once.
    Repeated rows count once; spans without an end, or with one before their start, are left out.
    """
    cols = ["trace_id", "request_id", "span_id", "parent_span_id", "service", "kind", "start_ns", "end_ns"]
    unique = spans.filter(F.col("end_ns") >= F.col("start_ns")).select(*cols, F.xxhash64(*spans.columns).alias("row")).dropDuplicates()
    servers = unique.filter(F.col("kind") == SERVER).drop("parent_span_id", "kind")
    calls = unique.filter(F.col("kind") == CLIENT).select(
        "trace_id", "request_id", F.col("parent_span_id").alias("span_id"), F.col("start_ns").alias("call_start"), F.col("end_ns").alias("call_end")
    )
    span = ["trace_id", "request_id", "span_id", "row"]
    called = F.col("call_start").isNotNull()
    joined = servers.join(calls, span[:3], "left").withColumns({
        "call_start": F.when(called, F.greatest("call_start", "start_ns")), "call_end": F.when(called, F.least("call_end", "end_ns")),
    })
    earlier = Window.partitionBy(*span).orderBy("call_start", "call_end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("call_end") - F.greatest("call_start", F.max("call_end").over(earlier))
    covered = joined.withColumn("covered", F.when(F.col("call_end") > F.col("call_start"), F.greatest(fresh, F.lit(0))).otherwise(0))
    own = covered.groupBy(*span, "service", "start_ns", "end_ns").agg(F.sum("covered").alias("covered"))
    own_ms = (F.col("end_ns") - F.col("start_ns") - F.col("covered")) / F.lit(1e6)
    before = F.col("start_ns") < epoch_nanos(current_start())
    per = own.groupBy("service").agg(
        F.count(F.when(before, 1)).alias("baseline_spans"), F.count(F.when(~before, 1)).alias("current_spans"),
        F.coalesce(F.avg(F.when(before, own_ms)), F.lit(0.0)).alias("baseline_ms"),
        F.coalesce(F.avg(F.when(~before, own_ms)), F.lit(0.0)).alias("current_ms"),
    ).withColumn("delta_ms", F.col("current_ms") - F.col("baseline_ms"))
    rise = F.greatest("delta_ms", F.lit(0.0))
    total = F.sum(rise).over(Window.partitionBy(F.lit(1)))  # over one row per service
    return per.withColumn("rise_share", safe_div(rise, total))
