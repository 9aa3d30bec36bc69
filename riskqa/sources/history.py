"""A lasting history of prediction events, stored by day, that takes in deliveries without counting an event twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa.functions.times import parse_event_time


def event_key(events: DataFrame, columns: list[str]) -> Column:
    """Equal for events that are equal in all columns: null equals null, NaN equals NaN, maps in any order."""
    def plain(name: str) -> Column:
        kind = dict(events.dtypes)[name]
        if kind.startswith("map"):
            return F.array_sort(F.map_entries(name))
        return F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)  # -0.0 equals 0.0

    return F.sha2(F.to_json(F.struct(*(plain(c).alias(c) for c in columns)), {"ignoreNullFields": "false"}), 256)


def add_delivery(events: DataFrame, path: str) -> DataFrame:
    """Add the events that the history at ``path`` does not hold yet, and return the whole history.

    A delivery may repeat events, come late or be loaded again after a failure. An event lies under the UTC date of its
    timestamp (``event_date``), null if that is no time. One delivery is loaded at a time.
    """
    spark, columns = events.sparkSession, events.columns
    seconds = F.unix_seconds(parse_event_time(F.col("timestamp")))
    dated = events.withColumn("event_date", F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))
    dated.limit(0).write.mode("ignore").partitionBy("event_date").parquet(path)
    history = lambda: spark.read.schema(dated.schema).parquet(path).select("event_date", *columns)
    days = dated.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
    old = history().filter(F.col("event_date").isNull() | F.col("event_date").between(F.lit(days["first"]), F.lit(days["last"])))
    new = dated.withColumn("_key", event_key(dated, columns)).dropDuplicates(["_key"])
    new = new.join(old.select(event_key(old, columns).alias("_key")), "_key", "left_anti").drop("_key")
    # Days of any size are dealt out to files of a common size
    new.hint("rebalance", F.col("event_date")).write.mode("append").partitionBy("event_date").parquet(path)
    return history()
