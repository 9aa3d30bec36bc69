"""Delimited-text datasets and JSON-lines event files.

Raw extracts often arrive as text with a header row. Every column is read as
text first and then converted by name with ``try_cast``, so one bad cell
becomes a null in that cell instead of failing the file or shifting columns.
Event logs are written as JSON lines with null fields kept, so a reader sees
every key of the event schema on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dataset(spark: SparkSession, path: str, types: dict[str, str] | None = None, sep: str = ",", null_token: str | None = None) -> DataFrame:
    """A header-row text dataset with each named column converted to its type (failures to null).

    Columns not named in ``types`` stay text; named columns the file lacks are
    skipped. An empty cell is missing, as raw extracts mean it, unless
    ``null_token`` names the text that marks a null (then empty text stays
    empty text).
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if null_token is not None:
        reader = reader.option("nullValue", null_token).option("emptyValue", "")
    df = reader.csv(path)
    casts = {c: F.col(c).try_cast(t) for c, t in (types or {}).items() if c in df.columns}
    return df.withColumns(casts) if casts else df


def write_dataset_text(df: DataFrame, path: str, name_col: str | None = None, sep: str = ",",
                       null_token: str | None = None) -> None:
    """Write a header-row text dataset, one folder per value of ``name_col`` if given, replacing
    only the folders this write produces. With ``null_token``, nulls are written as that text so
    that ``read_dataset`` with the same token tells them apart from empty text."""
    # Whitespace around a value is data (labels arrive with tabs and no-break spaces), so keep it.
    writer = (
        df.write.mode("overwrite").option("header", True).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if null_token is not None:
        writer = writer.option("nullValue", null_token)
    if name_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(name_col)
    writer.csv(path)


def write_events(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write events as JSON lines, overwriting or appending, with null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_events(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines written by ``write_events`` back into ``schema``; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
