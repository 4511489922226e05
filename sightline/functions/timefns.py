"""Clock values and event-time conversions.

Jobs take their clock (``as_of``) as an argument. Inside the library a clock
is an integer count of microseconds since the epoch, UTC, so no conversion
depends on the time zone of the Python process.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

# Epoch seconds accepted as event times: from 1970-01-01 up to, but not
# including, 10000-01-01 00:00:00 UTC.
MAX_EPOCH_SECONDS = 253402300800


def to_micros(value) -> int:
    """Microseconds since the epoch for a datetime, ISO text or integer."""
    if isinstance(value, bool):
        raise TypeError("a clock value cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace(" ", "T", 1))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"cannot read a clock value from {value!r}")


def interval_micros(value) -> int:
    """Microseconds in a timedelta, an integer, or text such as '1 hour' or '90 minutes'."""
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(value).lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"cannot read an interval from {value!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def ts_lit(micros: int) -> Column:
    """A timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(int(micros)))


def micros_to_iso(micros: int) -> str:
    """ISO text of a clock in microseconds."""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).isoformat(sep=" ")


def truncate_hour_micros(micros: int) -> int:
    """The start of the hour holding a clock in microseconds."""
    return micros - micros % _UNITS["hour"]


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to the microsecond, ties to even.

    The fraction is taken exactly (``t - floor(t)`` is exact for a double), then
    scaled and rounded half to even, as Python's ``datetime.fromtimestamp``
    does. NULL when the value is NULL, NaN, negative or not before year 10000.
    """
    valid = (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS) & ~F.isnan(seconds)
    # out-of-range values are replaced before any arithmetic that could overflow
    safe = F.when(valid, seconds).otherwise(F.lit(0.0))
    whole = F.floor(safe)
    fraction_micros = F.bround((safe - whole) * 1e6, 0).cast("long")
    micros = whole * 1_000_000 + fraction_micros
    return F.when(valid, F.timestamp_micros(micros))
