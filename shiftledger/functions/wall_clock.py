"""Time differences on the wall clock, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1000 * 1000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp_ntz column."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * MICROS_PER_MINUTE + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def elapsed_micros(later: Column, earlier: Column) -> Column:
    return micros(later) - micros(earlier)
