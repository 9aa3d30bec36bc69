"""The chain of spans that sets a request's duration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa.session import materialize

REQUEST = ["trace_id", "request_id"]


def clean_spans(spans: DataFrame) -> DataFrame:
    """One row per span of a request: the one that starts first, then ends last, then has the lowest parent."""
    ended = spans.filter("end_ns > start_ns").select(*REQUEST, "span_id", "parent_span_id", "service", "name", "start_ns", "end_ns")
    rest = F.struct("start_ns", (-F.col("end_ns")).alias("back"), "parent_span_id", "service", "name")  # null parents come first
    one = ended.groupBy(*REQUEST, "span_id").agg(F.min(rest).alias("s"))
    return one.select(*REQUEST, "span_id", "s.parent_span_id", "s.service", "s.name", "s.start_ns", (-F.col("s.back")).alias("end_ns"))


def mark_path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The children that take over, from children sorted by parent and from the last end to the first.

    Going back in time, a child is on the path if it ends before the one taken last begins. Only that start is kept in mind.
    """
    parent, free = None, 0
    for batch in batches:
        taken = np.zeros(len(batch), bool)
        for i, (own, start, end) in enumerate(zip(zip(*(batch[c] for c in (*REQUEST, "parent_span_id")), strict=True), batch["start_ns"], batch["end_ns"], strict=True)):
            if own != parent:
                parent, free = own, end
            if end <= free:
                taken[i], free = True, start
        yield batch[taken]


def trace_critical_path(spans: DataFrame) -> DataFrame:
    """``trace_id``, ``request_id``, ``span_id``, ``service``, ``name`` and ``path_ms`` of every span with time of its own on the path.

    The longest span without a parent in its request starts the path. Each round hands stretches of time from the spans on the
    path to their children, over all requests at once; the last round is that of the deepest calls. Requests without such a first
    span, as in loops of parents, have no rows.
    """
    own = materialize(clean_spans(spans))
    has_parent = own.select(*REQUEST, F.col("span_id").alias("parent_span_id"))
    first = own.join(has_parent, [*REQUEST, "parent_span_id"], "left_anti")
    longest = F.struct((F.col("start_ns") - F.col("end_ns")).alias("back"), "start_ns", "span_id", *[c for c in own.columns if c not in (*REQUEST, "start_ns", "span_id")])
    path = materialize(first.groupBy(*REQUEST).agg(F.min(longest).alias("root")).select(*REQUEST, "root.*").select(own.columns))
    children = own.filter("parent_span_id is not null and parent_span_id != span_id")
    lengths = None
    while not path.isEmpty():
        stretch = path.select(*REQUEST, F.col("span_id").alias("parent_span_id"), F.col("start_ns").alias("from"), F.col("end_ns").alias("upto"))
        within = children.join(stretch, [*REQUEST, "parent_span_id"]).withColumns({
            "start_ns": F.greatest("start_ns", "from"), "end_ns": F.least("end_ns", "upto"),
        })
        within = within.filter("end_ns > start_ns").select(own.columns)
        order = [*REQUEST, "parent_span_id", F.desc("end_ns"), "start_ns", "span_id"]
        taken = materialize(within.repartition(*REQUEST, "parent_span_id").sortWithinPartitions(*order).mapInPandas(mark_path, own.schema))
        time = path.select(*REQUEST, "span_id", "service", "name", (F.col("end_ns") - F.col("start_ns")).alias("ns"))
        handed = taken.groupBy(*REQUEST, F.col("parent_span_id").alias("span_id")).agg(F.sum(F.col("end_ns") - F.col("start_ns")).alias("handed"))
        kept = time.join(handed, [*REQUEST, "span_id"], "left").withColumn("ns", F.col("ns") - F.coalesce("handed", F.lit(0))).drop("handed")
        lengths = kept if lengths is None else lengths.unionByName(kept)
        path = taken
    if lengths is None:
        lengths = own.select(*REQUEST, "span_id", "service", "name", F.lit(0).alias("ns"))
    return lengths.filter("ns > 0").select(*REQUEST, "span_id", "service", "name", (F.col("ns") / F.lit(1e6)).alias("path_ms"))
