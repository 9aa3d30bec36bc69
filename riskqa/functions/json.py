"""JSON typing helpers on Spark's VARIANT type.

``try_parse_json`` keeps each JSON token's type, so a number in quotes, a
boolean or a null can be told apart from a number without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskqa.functions.values import DECIMAL_TEXT

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of the text, or null when the text is not exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as a field with another one after it. An object that
    repeats a key has no certain value and counts as no JSON.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    fields = F.array(F.try_variant_get(framed, "$", "map<string, variant>"))
    # A function of the fields names them twice but has the text parsed once
    return F.get(F.filter(fields, lambda found: F.size(found) == 2), F.lit(0))["value"]


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The field as a VARIANT; SQL null when absent, a VOID variant when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    """Type name of a field (``BIGINT``, ``DECIMAL(4,1)``, ``STRING``, ``VOID`` for null); null when absent."""
    return F.when(field(v, key).isNotNull(), F.schema_of_variant(field(v, key)))


def is_number_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_integer_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def as_string(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def as_double(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "double")


def number(value: Column, kind: Column) -> Column:
    """A VARIANT of that type as a double if it is a number, or text holding a plain decimal number; anything else is null."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_number_type(kind), F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def typed_fields(v: Column, keys) -> Column:
    """An array with the ``type`` (as ``field_type``) and the ``number`` of each of these fields, each worked out once."""
    typed = F.transform(F.array(*[field(v, k) for k in keys]), lambda x: F.struct(
        x.alias("value"), F.when(x.isNotNull(), F.schema_of_variant(x)).alias("type")))
    return F.transform(typed, lambda x: F.struct(x["type"].alias("type"), number(x["value"], x["type"]).alias("number")))
