"""Archived text extracts of the vitals: delimited files that differ in their columns, kept line by line in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.labels import strip_text
from riskqa.functions.times import parse_record_time
from riskqa.functions.values import DECIMAL_TEXT

# Column of the typed table: header name in the files.
HEADER_NAMES = {
    "patient_id": "Patient ID",
    "timestamp": "Timestamp",
    "heart_rate": "Heart Rate",
    "respiratory_rate": "Respiratory Rate",
    "body_temperature": "Body Temperature",
    "oxygen_saturation": "Oxygen Saturation",
    "systolic_blood_pressure": "Systolic Blood Pressure",
    "diastolic_blood_pressure": "Diastolic Blood Pressure",
    "label": "Risk Category",
}
# Texts that stand for a missing value.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")
LABEL_TEXTS = {"High Risk": specs.POSITIVE, "Low Risk": specs.NEGATIVE}

# A comma and the field after it: plain text and quoted parts, in which commas do not count.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_WHOLE_NUMBER = r"^\s*[+-]?\d+(\.0*)?\s*$"
_SECONDS = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _open_quote(line: Column) -> Column:
    return F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1


def split_fields(line: Column) -> Column:
    """The fields of a delimited line, without enclosing quotes and with doubled quotes made single."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
    return F.transform(fields, lambda f: F.when(quoted(f), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """One row per line below a header, as typed columns; ``reason`` tells why a line is malformed, which leaves
    it without values, else null.

    A file's header is its first line that is not blank. Fields that a line or its file lacks, texts for a missing value
    and numbers or times that do not parse are null.
    """
    filled = lines.filter(strip_text(F.col("line")) != "").select("line_id", "file_name", "line")
    headers = filled.groupBy("file_name").agg(F.min_by("line", "line_id").alias("_header"), F.min("line_id").alias("_first"))
    header = F.regexp_replace("_header", "^\ufeff", "")
    headers = headers.select(F.col("file_name").alias("_file"), "_first", _open_quote(header).alias("_torn"), split_fields(header).alias("_names"))
    rows = filled.join(headers, F.col("file_name").eqNullSafe(F.col("_file")) & (F.col("line_id") > F.col("_first")))
    rows = rows.withColumn("_fields", split_fields(F.col("line")))
    reason = (
        F.when(F.col("_torn"), "unclosed quote in the header")
        .when(_open_quote(F.col("line")), "unclosed quote")
        .when(F.size("_fields") > F.size("_names"), "more fields than the header")
    )

    def text(name: str) -> Column:
        place = F.array_position("_names", HEADER_NAMES[name])
        value = F.get("_fields", (place - 1).cast("int"))
        return F.when(~value.isin(*MISSING_TEXTS), value)

    def typed(name: str) -> Column:
        value = text(name)
        if name == "patient_id":
            return F.when(value.rlike(_WHOLE_NUMBER), F.trim(F.regexp_replace(value, r"\.0*\s*$", "")).try_cast("long"))
        if name == "timestamp":
            return F.when(value.rlike(_SECONDS), parse_record_time(value))
        if name == "label":
            return F.coalesce(*[F.when(value == raw, F.lit(label)) for raw, label in LABEL_TEXTS.items()], value)
        return F.when(value.rlike(DECIMAL_TEXT), F.trim(value).try_cast("double"))

    return rows.select("line_id", "file_name", *[F.when(reason.isNull(), typed(n)).alias(n) for n in HEADER_NAMES], reason.alias("reason"))
