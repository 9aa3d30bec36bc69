"""Metric text in the exposition format: parse archived dumps into a long table, and write samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa.functions.labels import strip_text
from riskqa.functions.values import DECIMAL_TEXT

_LABEL_PAIR = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"'
_SPECIAL = r"(?i)^[+-]?(inf|infinity|nan)$"


def parse_value(text: Column) -> Column:
    """A sample value: decimal numbers, ``NaN`` and ``+Inf``/``-Inf``; anything else is null."""
    return F.when(text.rlike(DECIMAL_TEXT) | text.rlike(_SPECIAL), text.try_cast("double"))


def escaped(value: Column) -> Column:
    """A label value as it stands between quotes: backslashes, quotes and line breaks behind a backslash."""
    value = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.replace(value, F.lit("\n"), F.lit("\\n"))


def unescaped(value: Column) -> Column:
    """A label value as it was before ``escaped``."""
    # Double backslashes step aside first, so that none is taken for the start of another pair
    aside = F.replace(value, F.lit("\\\\"), F.lit("\0"))
    plain = F.replace(F.replace(aside, F.lit("\\n"), F.lit("\n")), F.lit('\\"'), F.lit('"'))
    return F.replace(plain, F.lit("\0"), F.lit("\\"))


def labels_map(sample: Column) -> Column:
    """``{k: v}`` from the ``k="v"`` pairs inside braces; the first of repeated keys wins."""
    inside = F.regexp_extract(sample, r"\{(.*)\}", 1)
    keys = F.regexp_extract_all(inside, F.lit(_LABEL_PAIR), 1)
    vals = F.regexp_extract_all(inside, F.lit(_LABEL_PAIR), 2)
    entries = F.transform(keys, lambda k, i: F.struct(k.alias("key"), unescaped(vals[i]).alias("value")))
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.map_from_entries(first)


def parse_metric_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Samples from metric text: blank and ``#`` lines skipped, split at the last space."""
    line = F.col(text)
    kept = lines.filter((strip_text(line) != "") & ~line.startswith("#"))
    has_space = F.instr(line, " ") > 0
    sample = F.when(has_space, F.regexp_extract(line, r"^(.*) ([^ ]*)$", 1)).otherwise(line)
    raw_value = F.when(has_space, F.regexp_extract(line, r"^(.*) ([^ ]*)$", 2))
    metric = F.when(has_space & (F.instr(sample, "{") > 0), F.substring_index(sample, "{", 1)).otherwise(sample)
    labels = F.when(has_space, labels_map(sample)).otherwise(F.create_map().cast("map<string,string>"))
    return kept.select(
        *[c for c in lines.columns if c != text],
        metric.alias("metric"),
        labels.alias("labels"),
        parse_value(raw_value).alias("value"),
    )


def sample_lines(samples: DataFrame) -> DataFrame:
    """Exposition lines: one ``# TYPE`` line per metric, then ``metric{k="v",...} value`` lines,
    with an ordering key ``(metric, 0 for TYPE else 1, labels text)``."""
    pairs = F.array_join(
        F.transform(F.array_sort(F.map_entries("labels")), lambda e: F.concat(e["key"], F.lit('="'), escaped(e["value"]), F.lit('"'))),
        ",",
    )
    label_text = F.when(F.size("labels") > 0, F.concat(F.lit("{"), pairs, F.lit("}"))).otherwise(F.lit(""))
    value = F.when(F.isnan("value"), F.lit("NaN")).otherwise(F.col("value").cast("string"))
    body = samples.select(
        "metric", F.lit(1).alias("_k"), label_text.alias("_l"),
        F.concat(F.col("metric"), label_text, F.lit(" "), value).alias("line"),
    )
    types = samples.groupBy("metric").agg(F.first("type").alias("type")).select(
        "metric", F.lit(0).alias("_k"), F.lit("").alias("_l"), F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" "), F.col("type")).alias("line")
    )
    return body.unionByName(types)


def write_metric_text(samples: DataFrame, path: str) -> None:
    """Write samples as one exposition text file. Exports are a few rows per metric, so one file is fine."""
    sample_lines(samples).orderBy("metric", "_k", "_l").coalesce(1).select("line").write.text(path)
