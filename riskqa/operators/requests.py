"""Serving-request checks over whole request logs: payload validation, quarantine,
correlation ids, feature-contract skew and response audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions import json as J
from riskqa.functions.labels import strip_text


def with_payload_fields(df: DataFrame, features, payload: str = "payload") -> DataFrame:
    """Parse the payload once and add, per feature, its JSON type and numeric value as columns.

    The fields come out of a one-row generator rather than a projection: a
    filter on a verdict built from them (accepted, rejected) then reads the
    computed values, where a projection would let the optimizer inline the
    whole parsing expression into the filter and evaluate it twice per row.
    """
    parsed = df.withColumn("_v", J.parse(F.col(payload)))
    checked = F.struct(J.typed_fields(F.col("_v"), features).alias("_fields"))
    fields = [(f, F.col("_fields")[i]) for i, f in enumerate(features)]
    return parsed.select("*", F.inline(F.array(checked))).select(
        "*", *[x["type"].alias(f"_t_{f}") for f, x in fields], *[x["number"].alias(f"_n_{f}") for f, x in fields]).drop("_fields")


def _field_errors(features, bounds: dict | None = None) -> tuple[Column, Column]:
    """(``field:kind`` errors in feature order, first failing field) over ``with_payload_fields`` columns."""
    kinds = []
    for f in features:
        t, value = F.col(f"_t_{f}"), F.col(f"_n_{f}")
        kind = F.when(t.isNull(), F.lit("missing")).when(value.isNull(), F.lit("float_parsing"))
        if bounds and f in bounds:
            lo, hi = bounds[f]
            kind = kind.when((value < F.lit(lo)) | (value > F.lit(hi)), F.lit("out_of_bounds"))
        kinds.append((f, kind))
    errors = F.array_compact(F.array(*[F.when(k.isNotNull(), F.concat(F.lit(f + ":"), k)) for f, k in kinds]))
    first = F.coalesce(*[F.when(k.isNotNull(), F.lit(f)) for f, k in kinds])
    return errors, first


def _drop_payload_fields(df: DataFrame, features) -> DataFrame:
    return df.drop("_v", *[f"_t_{f}" for f in features], *[f"_n_{f}" for f in features])


def validate_requests(requests: DataFrame, features=specs.FEATURES, payload: str = "payload") -> DataFrame:
    """Per call: field errors in feature order, and 422 with any error, else 200."""
    errors, _ = _field_errors(features)
    return with_payload_fields(requests, features, payload).select(
        "call_id",
        errors.alias("errors"),
        F.when(F.size(errors) > 0, F.lit(422)).otherwise(F.lit(200)).cast("int").alias("status_code"),
    )


def quarantine_requests(requests: DataFrame, bounds: dict, features=specs.FEATURES, payload: str = "payload",
                        numbers: bool = False) -> DataFrame:
    """Per call: accepted or rejected under parse errors and inclusive serving bounds, naming the first failing field.

    With ``numbers``, the features are added as doubles under their names, null where a field holds no number.
    """
    _, first = _field_errors(features, bounds)
    checked = with_payload_fields(requests, features, payload).withColumn("failed_field", first)
    accepted = F.col("failed_field").isNull()
    out = checked.select(
        "*",
        accepted.alias("accepted"),
        F.when(~accepted, F.lit("request_validation")).alias("error_category"),
        F.when(accepted, F.lit(200)).otherwise(F.lit(422)).cast("int").alias("status_code"),
        *[F.col(f"_n_{f}").alias(f) for f in features if numbers],
    )
    return _drop_payload_fields(out, features)


def _present(c: Column) -> Column:
    """Text that is neither null nor empty after stripping white space."""
    return F.when(strip_text(c) != "", c)


def assign_correlation_ids(requests: DataFrame, payload: str = "payload", prefix: str = "trace-") -> DataFrame:
    """Request id from the body, else the header, else ``gen-<call_id>``; trace id from the body,
    else the header, else ``<prefix><request_id>``."""
    parsed = requests.withColumn("_v", J.parse(F.col(payload)))
    v = F.col("_v")
    body_req = _present(J.as_string(v, "request_id"))
    body_trace = _present(J.as_string(v, "trace_id"))
    head_req = _present(F.col("header_request_id"))
    head_trace = _present(F.col("header_trace_id"))
    generated = F.concat(F.lit("gen-"), F.col("call_id").cast("string"))
    request_id = F.coalesce(body_req, head_req, generated)
    source = F.when(body_req.isNotNull(), F.lit("body")).when(head_req.isNotNull(), F.lit("header")).otherwise(F.lit("generated"))
    with_ids = parsed.withColumn("_body_req", body_req).withColumn("_head_req", head_req)
    request_id = F.coalesce(F.col("_body_req"), F.col("_head_req"), generated)
    source = (F.when(F.col("_body_req").isNotNull(), F.lit("body")).when(F.col("_head_req").isNotNull(), F.lit("header"))
              .otherwise(F.lit("generated")))
    return with_ids.select(
        "*",
        request_id.alias("request_id"),
        source.alias("request_id_source"),
        F.coalesce(body_trace, head_trace, F.concat(F.lit(prefix), request_id)).alias("trace_id"),
    ).drop("_v", "_body_req", "_head_req")


def serving_skew(requests: DataFrame, contracts: DataFrame, payload: str = "payload",
                 ignore=("request_id", "trace_id")) -> DataFrame:
    """Per call: contract features missing from the payload, unexpected keys, order check and verdict.

    A payload that is no JSON object has no keys, as in ``validate_requests``.
    """
    keys = F.when(J.is_object(J.parse(F.col(payload))), F.json_object_keys(F.col(payload)))
    keys = F.coalesce(keys, F.array().cast("array<string>"))
    keys = F.filter(keys, lambda k: ~k.isin(*ignore))
    joined = requests.select("call_id", "model_version", keys.alias("_keys")).join(
        contracts.select("model_version", F.col("features").alias("_contract")), "model_version"
    )
    k, c = F.col("_keys"), F.col("_contract")
    missing = F.filter(c, lambda f: ~F.array_contains(k, f))
    unexpected = F.filter(k, lambda x: ~F.array_contains(c, x))
    same_order = F.filter(k, lambda x: F.array_contains(c, x)) == F.filter(c, lambda f: F.array_contains(k, f))
    return joined.select(
        "call_id",
        "model_version",
        missing.alias("missing_features"),
        unexpected.alias("unexpected_features"),
        same_order.alias("same_order"),
        ((F.size(missing) == 0) & (F.size(unexpected) == 0) & same_order).alias("passes"),
    )


AUDIT_CHECKS = (
    "status",
    "fields",
    "threshold",
    "prediction",
    "rejection_status",
    "rejection_field",
    "rejection_prediction",
    "unanswered",
)


def audit_pairs(requests: DataFrame, events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Requests with a client-known id, left-joined to every logged response with that id."""
    req = requests.filter(F.col("request_id_source") != "generated").select(
        "call_id", "request_id", F.col("model_version").alias("request_model_version"), "accepted"
    )
    req = req.join(contracts.select(F.col("model_version").alias("request_model_version"), F.col("threshold").alias("contract_threshold")),
                   "request_model_version", "left")
    resp = events.select(
        "request_id", F.lit(True).alias("_answered"), "status_code", "model_version", "score", "threshold", "prediction",
        "failed_field",
    )
    return req.join(resp, "request_id", "left")


def audit_responses(pairs: DataFrame) -> DataFrame:
    """Violation count per check (0 included), over every response row and every unanswered request."""
    answered = F.col("_answered").isNotNull()
    acc = answered & (F.col("accepted") == F.lit(True))
    rej = answered & (F.col("accepted") == F.lit(False))
    fields_null = (
        F.col("request_id").isNull() | F.col("model_version").isNull() | F.col("score").isNull()
        | F.col("threshold").isNull() | F.col("prediction").isNull()
    )
    expected = F.when(F.col("score") >= F.col("threshold"), F.lit(specs.POSITIVE)).otherwise(F.lit(specs.NEGATIVE))
    bad_pred = (~F.coalesce(F.col("prediction").isin(*specs.CLASSES), F.lit(False))) | (
        F.col("score").isNotNull() & F.col("threshold").isNotNull() & (F.col("prediction") != expected)
    )

    def n(cond):
        return F.count_if(cond)

    counts = {
        "status": n(acc & (F.col("status_code") != 200)),
        "fields": n(acc & fields_null),
        "threshold": n(acc & ~F.col("threshold").eqNullSafe(F.col("contract_threshold"))),
        "prediction": n(acc & bad_pred),
        "rejection_status": n(rej & (F.col("status_code") != 422)),
        "rejection_field": n(rej & F.col("failed_field").isNull()),
        "rejection_prediction": n(rej & F.col("prediction").isNotNull()),
        "unanswered": n(~answered),
    }
    wide = pairs.agg(*[v.alias(k) for k, v in counts.items()])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("violations")) for k in AUDIT_CHECKS]))
    )
