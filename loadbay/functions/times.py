"""Build dates and local timestamps from their components, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian day numbers of 1970-01-01, 0001-01-01 and 9999-12-31.
JULIAN_EPOCH = 2440588
MIN_JULIAN_DAY = 1721426
MAX_JULIAN_DAY = 5373484

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def julian_day_to_date(julian_day: Column) -> Column:
    """Convert a Julian day number to a date, or null outside the years 1 to 9999."""
    return F.when(
        julian_day.between(MIN_JULIAN_DAY, MAX_JULIAN_DAY),
        F.date_from_unix_date(julian_day - JULIAN_EPOCH),
    )


def start_of_day(year: str, month: str, day: str) -> Column:
    """Return midnight as a TIMESTAMP_NTZ, or null unless the columns form a valid date in the years 1 to 9999."""
    zero = F.lit(0)
    return F.when(
        F.col(year).between(1, 9999),
        F.try_make_timestamp_ntz(year, month, day, zero, zero, zero),
    )


def epoch_to_local_time(epoch_seconds: Column, utc_offset_hours: int = 0) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ at a fixed UTC offset, or null outside the years 1 to 9999."""
    local_seconds = epoch_seconds + utc_offset_hours * SECONDS_PER_HOUR
    start, end = (
        (day - JULIAN_EPOCH) * SECONDS_PER_DAY
        for day in (MIN_JULIAN_DAY, MAX_JULIAN_DAY + 1)
    )
    return F.when(
        local_seconds.between(start, end - 1),
        F.timestamp_add("SECOND", local_seconds, F.expr("TIMESTAMP_NTZ'1970-01-01'")),
    )
