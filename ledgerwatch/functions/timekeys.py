"""Zone-free time keys for ``timestamp_ntz`` columns.

``unix_micros`` only accepts zoned timestamps, and casting a zone-less time to
a zoned one shifts times that fall in a daylight-saving gap of the session
zone.  These helpers build the keys from calendar fields instead, which never
consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp (null stays null)."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * MICROS_PER_DAY
        + F.hour(ts).cast("long") * MICROS_PER_HOUR
        + F.minute(ts).cast("long") * MICROS_PER_MINUTE
        + (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    )


def calendar_day(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def hours_micros(hours: Column | int) -> Column:
    """A number of hours as microseconds."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return h.cast("long") * MICROS_PER_HOUR
