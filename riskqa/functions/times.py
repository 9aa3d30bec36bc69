"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskqa import specs

_VITALS_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX"
_EVENT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_record_time(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` text read as UTC; anything else (minute 60, day-first, empty) is null."""
    return F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit(_VITALS_PATTERN))


def parse_event_time(col: Column) -> Column:
    """ISO-8601 text ending ``Z`` or ``+00:00`` read as an instant; unparsable text is null."""
    return F.try_to_timestamp(col, F.lit(_EVENT_PATTERN))


def current_start() -> Column:
    return F.to_timestamp(F.lit(specs.CURRENT_START + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def period(ts: Column, unknown: str | None = None) -> Column:
    """``baseline`` before the cut-over instant, ``current`` from it on; ``unknown`` (or null) otherwise."""
    start = current_start()
    return (
        F.when(ts < start, F.lit("baseline"))
        .when(ts >= start, F.lit("current"))
        .otherwise(F.lit(unknown).cast("string"))
    )


def epoch_nanos(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)
