"""The streaming operators. Each takes a streaming DataFrame and output folders and returns the
started queries; batch operators supply every expression, so a stream and a batch job over the same
rows give the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskqa import specs
from riskqa.operators import drift as D
from riskqa.operators import incidents, monitor
from riskqa.operators import requests as R
from riskqa.operators import traces as T
from riskqa.operators.monitor import bucket_index, bucket_labels, snapshot_from_parts, snapshot_parts
from riskqa.session import materialize
from riskqa.sources import eventlog
from riskqa.streaming.common import append_to_files, write_batch_partition

INGEST_COLUMNS = ["line_id", "timestamp", "request_id", "trace_id", "model_version", "score", "status_code", "validation_failure"]


def stream_log_ingest(lines: DataFrame, out: str, quarantine: str, checkpoint: str, labels: dict,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Tail raw log lines: valid events with constant label columns to one sink, invalid lines with a
    reason to a quarantine sink; each sink has its own checkpoint."""
    parsed = eventlog.parse_event_lines(lines)
    valid = monitor.attach_labels(eventlog.valid_events(parsed).select(*INGEST_COLUMNS), labels)
    bad = eventlog.quarantined_lines(parsed)
    return [
        append_to_files(valid, out, f"{checkpoint}/events", available_now),
        append_to_files(bad, quarantine, f"{checkpoint}/quarantine", available_now),
    ]


def stream_running_metrics(events: DataFrame, out: str, checkpoint: str, edges=specs.SCORE_EDGES,
                           available_now: bool = True) -> StreamingQuery:
    """Snapshot and score buckets over everything seen so far: additive sums in state (complete mode,
    no watermark, so late and repeated events count), derived rows written per batch."""
    score = F.when(~F.isnan("score"), F.col("score"))
    idx = bucket_index(score, edges)
    valid = F.col("validation_failure") == F.lit(False)
    labels = bucket_labels(edges)
    bucket_parts = []
    for i in range(len(labels)):
        hit = score.isNotNull() & (idx == F.lit(i))
        bucket_parts.append(F.count_if(hit).alias(f"all_{i}"))
        bucket_parts.append(F.count_if(hit & valid).alias(f"valid_{i}"))
    state = events.groupBy().agg(*snapshot_parts(), *bucket_parts)

    def emit(batch: DataFrame, batch_id: int) -> None:
        snap = batch.select(*snapshot_from_parts())
        buckets = batch.select(F.inline(F.array(*[
            F.struct(F.lit(s).alias("scope"), F.lit(lab).alias("bucket"), F.coalesce(F.col(f"{s}_{i}"), F.lit(0)).cast("long").alias("count"))
            for s in ("all", "valid") for i, lab in enumerate(labels)
        ])))
        write_batch_partition(snap, batch_id, f"{out}/snapshot")
        write_batch_partition(buckets, batch_id, f"{out}/buckets")

    w = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(emit)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def stream_span_emit(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Expand each arriving event into its spans, appended exactly once."""
    return append_to_files(T.events_to_spans(monitor.with_event_time(events)), out, checkpoint, available_now)


def stream_input_drift(events: DataFrame, profile: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Valid requests' feature values against a frozen profile, kept current: per-bin counts and
    per-feature sums in state; mean deltas and empty bins filled in per batch."""
    values = D.request_feature_values(events)
    frozen = profile.groupBy("feature").agg(
        F.first("mean").alias("mean"), F.min("lower").alias("_lo"), F.max("upper").alias("_hi"),
        F.sort_array(F.collect_list(F.struct("bin", "lower", "upper"))).alias("_bins"),
    )
    # The profile is features x bins rows, so the stream-static join broadcasts it.
    j = values.join(F.broadcast(frozen.select("feature", "_lo", "_hi", "_bins")), "feature")
    v = F.col("value")
    inner = F.aggregate(F.col("_bins"), F.lit(0), lambda acc, b: acc + F.when((b["bin"] > 0) & (v >= b["lower"]), 1).otherwise(0))
    idx = F.when(v < F.col("_lo"), F.lit(-1)).when(v > F.col("_hi"), F.size("_bins")).otherwise(inner)
    state = j.groupBy("feature", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("_sum"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        per_feature = batch.groupBy("feature").agg((F.sum("_sum") / F.sum("count")).alias("_vmean"))
        grid = frozen.select("feature", "mean", F.explode(F.sequence(F.lit(-1), F.size("_bins"))).alias("bin"))
        rows = grid.join(batch.select("feature", "bin", "count"), ["feature", "bin"], "left").join(per_feature, "feature", "left")
        result = rows.select(
            "feature", F.col("bin").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.when(F.col("_vmean").isNull(), F.lit(0.0)).otherwise(F.col("_vmean") - F.col("mean")).alias("mean_delta"),
        )
        write_batch_partition(result, batch_id, out)

    w = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(emit)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def stream_edge_latency(spans: DataFrame, out: str, checkpoint: str, lateness: str = "10 minutes",
                        window: str = "5 minutes", slide: str = "1 minute", match_within: str = "1 minute",
                        q: float = 0.9, available_now: bool = True) -> StreamingQuery:
    """Server-span latency quantile per edge over sliding windows, emitted when a window closes.

    The watermark bounds state: spans later than ``lateness`` may be dropped.
    Client and server spans are joined within ``match_within`` of each other,
    so join state is bounded too.
    """
    ts = F.timestamp_micros(F.floor(F.col("start_ns") / 1000).cast("long"))
    servers = (
        spans.filter(F.col("kind") == T.SERVER)
        .select("trace_id", "request_id", F.col("span_id").alias("_sid"), F.col("parent_span_id").alias("_parent"),
                F.col("service").alias("server"), ts.alias("server_ts"),
                ((F.col("end_ns") - F.col("start_ns")) / F.lit(1e6)).alias("latency_ms"))
        .filter(F.col("latency_ms").isNotNull())
        .withWatermark("server_ts", lateness)
        .dropDuplicatesWithinWatermark(["trace_id", "request_id", "_sid", "server_ts"])
    )
    clients = (
        spans.filter(F.col("kind") == T.CLIENT)
        .select(F.col("trace_id").alias("_ct"), F.col("request_id").alias("_cr"), F.col("span_id").alias("_cid"),
                F.col("service").alias("client"), ts.alias("client_ts"))
        .withWatermark("client_ts", lateness)
        .dropDuplicatesWithinWatermark(["_ct", "_cr", "_cid", "client_ts"])
    )
    cond = (
        (F.col("trace_id") == F.col("_ct")) & (F.col("request_id") == F.col("_cr")) & (F.col("_parent") == F.col("_cid"))
        & (F.col("client_ts") >= F.col("server_ts") - F.expr(f"interval {match_within}"))
        & (F.col("client_ts") <= F.col("server_ts") + F.expr(f"interval {match_within}"))
    )
    pairs = servers.join(clients, cond)
    agg = pairs.groupBy(F.concat_ws(" -> ", "client", "server").alias("edge"), F.window("server_ts", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("spans"), F.percentile("latency_ms", q).alias("p90_ms")
    )
    result = agg.select("edge", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "spans", "p90_ms")
    return append_to_files(result, out, checkpoint, available_now)


def stream_request_scoring(requests: DataFrame, contracts_path: str, bounds: dict, scorer, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Validate, score and threshold each arriving serving request and log one event per call.

    The contracts table is re-read at every micro-batch, so a newly published
    model version or threshold applies from the next batch on. ``scorer`` is
    any ``DataFrame -> DataFrame`` that adds ``score`` from the feature columns.
    """
    spark = requests.sparkSession

    def emit(batch: DataFrame, batch_id: int) -> None:
        contracts = spark.read.parquet(contracts_path).select("model_version", "threshold")
        ids = R.assign_correlation_ids(batch)
        feats = R.quarantine_requests(ids, bounds, numbers=True)
        scored = scorer(feats.filter("accepted")).join(F.broadcast(contracts), "model_version", "left")
        accepted = scored.select(
            "call_id", "received_at", "request_id", "trace_id", "model_version", "score", "threshold",
            F.when(F.col("threshold").isNull(), F.lit(None).cast("string"))
            .when(F.col("score") >= F.col("threshold"), F.lit(specs.POSITIVE)).otherwise(F.lit(specs.NEGATIVE)).alias("prediction"),
            F.when(F.col("threshold").isNull(), F.lit(503)).otherwise(F.lit(200)).cast("int").alias("status_code"),
            F.lit(False).alias("validation_failure"), F.lit(None).cast("string").alias("failed_field"),
            F.when(F.col("threshold").isNull(), F.lit("model_unavailable")).alias("error_category"),
        )
        rejected = feats.filter(~F.col("accepted")).select(
            "call_id", "received_at", "request_id", "trace_id", F.lit(None).cast("string").alias("model_version"),
            F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("string").alias("prediction"), F.col("status_code").cast("int"),
            F.lit(True).alias("validation_failure"), "failed_field", "error_category",
        )
        write_batch_partition(accepted.unionByName(rejected), batch_id, out)

    w = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def stream_incidents(events: DataFrame, limits: dict[str, float | None], out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Incidents of everything seen so far, written per batch to ``incidents``, and a notice to ``notices`` whenever one
    is ``opened``, ``closed`` or, after late events, ``withdrawn``.

    The state holds sums per hour and owner, to which every event adds once, however late. An incident is open while it takes in
    the newest hour of the log. A batch that runs again after a stop replaces what it wrote.
    """
    health = incidents.hourly_health(monitor.with_event_time(events))
    key = ["signal", "started_at"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hours = materialize(batch)
        newest = F.timestamp_seconds(F.lit(hours.agg(F.max("hour")).first()[0]) * incidents.HOUR)
        found = incidents.incidents_of_hours(hours, limits).withColumn("open", F.coalesce(F.col("ended_at") > newest, F.lit(False)))
        write_batch_partition(found, batch_id, f"{out}/incidents")
        now = spark.read.schema(found.schema).parquet(f"{out}/incidents/batch_id={batch_id}")
        before = now.limit(0)
        if batch_id:
            before = spark.read.schema(found.schema).parquet(f"{out}/incidents/batch_id={batch_id - 1}")
        both = now.select(*key, "owner", "open").join(before.select(*key, F.col("owner").alias("last_owner"), F.col("open").alias("was_open")), key, "full")
        opened, gone = F.col("was_open").isNull(), F.col("open").isNull()
        notices = F.when(gone, F.array(F.lit("withdrawn"))).otherwise(F.concat(
            F.when(opened, F.array(F.lit("opened"))).otherwise(F.array()),
            F.when(~F.col("open") & (opened | F.col("was_open")), F.array(F.lit("closed"))).otherwise(F.array()),
        ))
        told = both.select(*key, F.coalesce("owner", "last_owner").alias("owner"), F.explode(notices).alias("notice"))
        write_batch_partition(told, batch_id, f"{out}/notices")

    w = health.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(emit)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()
