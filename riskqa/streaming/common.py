"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a directory or glob; ``max_files`` bounds files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append-mode file sink: exactly once with the checkpoint."""
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that folder on a replay; no rows still leave their schema."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch written by ``write_batch_partition``."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id")


def run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
