"""Raw JSONL prediction logs: strict parsing into typed events with a quarantine of bad lines,
and searching raw lines by field values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions import json as J
from riskqa.functions.labels import strip_text
from riskqa.functions.times import parse_event_time

_TYPE_CHECKS = {
    "string": lambda t: t == "STRING",
    "double": J.is_number_type,
    "int": J.is_integer_type,
    "boolean": lambda t: t == "BOOLEAN",
}


def _typed(v: Column, name: str, kind: str) -> Column:
    if kind == "string":
        return J.as_string(v, name)
    if kind == "double":
        return J.as_double(v, name)
    if kind == "int":
        return F.try_variant_get(v, f"$.{name}", "int")
    return F.try_variant_get(v, f"$.{name}", "boolean")


def parse_event_lines(lines: DataFrame, fields=specs.EVENT_FIELDS, required=specs.REQUIRED_EVENT_FIELDS,
                      text: str = "line") -> DataFrame:
    """Per non-blank line: ``reason`` (null when valid) and the typed event fields.

    A line is valid when it is a JSON object, every key is an event field, the
    required keys are present and every value is null or of the field's type;
    a number in quotes is a type error. The line is parsed once into a VARIANT
    column, and its fields come out of a one-row generator: a filter on the
    reason then reads them, where the optimizer would otherwise copy the whole
    parsing into the filter and run it again for every use.
    """
    nonblank = lines.filter(strip_text(F.col(text)) != "")
    parsed = nonblank.withColumn("_v", J.parse(F.col(text)))
    v = F.col("_v")
    names = [n for n, _ in fields]
    found = F.struct(
        J.is_object(v).alias("_obj"),
        F.coalesce(F.json_object_keys(F.col(text)), F.array().cast("array<string>")).alias("_keys"),
        *[J.field_type(v, n).alias(f"_t_{n}") for n in names],
        *[_typed(v, n, k).alias(f"_f_{n}") for n, k in fields],
    )
    typed_cols = parsed.select("*", F.inline(F.array(found)))
    keys = F.col("_keys")
    unknown = F.filter(keys, lambda k: ~k.isin(*names))
    missing = F.filter(F.array(*[F.lit(r) for r in required]), lambda r: ~F.array_contains(keys, r))
    bad = []
    for n, k in fields:
        t = F.col(f"_t_{n}")
        wrong = ~_TYPE_CHECKS[k](t)
        if k == "int":  # whole numbers too large for the field
            wrong = wrong | F.col(f"_f_{n}").isNull()
        bad.append(F.when(t.isNotNull() & (t != "VOID") & wrong, F.lit(n)))
    type_errors = F.array_compact(F.array(*bad))
    reason = (
        F.when(~F.col("_obj"), F.lit("not_a_json_object"))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown_key:"), F.array_join(unknown, ",")))
        .when(F.size(missing) > 0, F.concat(F.lit("missing_key:"), F.array_join(missing, ",")))
        .when(F.size(type_errors) > 0, F.concat(F.lit("type_error:"), F.array_join(type_errors, ",")))
    )
    typed = [F.col(f"_f_{n}").alias(n) for n in names]
    out = typed_cols.select(*lines.columns, reason.alias("reason"), *typed)
    return out


def valid_events(parsed: DataFrame) -> DataFrame:
    """Valid lines as events, the timestamp parsed as an instant."""
    return parsed.filter(F.col("reason").isNull()).withColumn("timestamp", parse_event_time(F.col("timestamp")))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")


def search_lines(lines: DataFrame, equals: dict, flags: dict | None = None, fields=("request_id", "trace_id", "failed_field"),
                 text: str = "line") -> DataFrame:
    """Lines that parse as JSON objects whose string fields equal ``equals`` and whose
    boolean fields are JSON booleans equal to ``flags``; selected fields as text."""
    v = J.parse(F.col(text))
    cond = J.is_object(v)
    for k, val in equals.items():
        cond = cond & (J.field_type(v, k) == "STRING") & (J.as_string(v, k) == F.lit(val))
    for k, val in (flags or {}).items():
        cond = cond & (J.field_type(v, k) == "BOOLEAN") & (F.try_variant_get(v, f"$.{k}", "boolean") == F.lit(val))
    return lines.filter(cond).select("line_id", *[J.as_string(v, f).alias(f) for f in fields])
