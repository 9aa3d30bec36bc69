"""Arrow-batched per-row computations, new column names, and saved intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from riskqa.session import shared_dir

# Text handed to one computation at a time; bounds a Python worker's memory whatever the batch holds.
CHUNK_BYTES = 4 << 20


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def add_column(df: DataFrame, source: str, name: str, dtype: str, compute: Callable[..., list | pa.Array], *more: str) -> DataFrame:
    """``df`` with column ``name``, which ``compute`` makes from chunks of column ``source`` and of the columns ``more``.

    An existing column of that name is replaced; all others pass through.
    """
    field = StructField(name, DataType.fromDDL(dtype))
    kept = [f for f in df.schema.fields if f.name.lower() != name.lower()]
    schema = StructType([*kept, field])
    names, arrow = [f.name for f in kept], to_arrow_type(field.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, source):
                made = compute(*map(part.column, (source, *more)))
                made = made.cast(arrow) if isinstance(made, pa.Array) else pa.array(made, type=arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), made], names=[*names, name])

    return df.mapInArrow(run, schema)


def chunks(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``CHUNK_BYTES`` of column ``source``, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(source)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins, with the end of the last; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage of a table that several later steps read: a lost executor then costs only a re-read.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a different number for every row, saved so that a row keeps its number when tasks run again."""
    return saved(df.withColumn(name, F.monotonically_increasing_id()))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
