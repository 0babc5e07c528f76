"""Time parts computed in UTC without depending on the session time zone.

Epoch milliseconds are split with integer arithmetic, and zone-less date-time
strings are read as UTC wall clock, so the same input gives the same dates
and hours whatever `spark.sql.session.timeZone` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000
DAY_S = 86_400

# Layout of date-time strings in change messages.
WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("int").cast("string"), 2, "0")


def in_calendar_ms(ms: Column) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return ms.between(-62_135_596_800_000, 253_402_300_799_999)


def day_start_ms(ms: Column) -> Column:
    """Epoch ms of the UTC midnight on or before `ms`."""
    return ms - F.pmod(ms, F.lit(DAY_MS))


def epoch_ms_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; null when out of the date range."""
    days = ((ms - F.pmod(ms, F.lit(DAY_MS))) / DAY_MS).try_cast("int")
    in_range = days.between(-719162, 2932896)  # 0001-01-01 .. 9999-12-31
    return F.when(in_range, F.date_from_unix_date(days))


def epoch_ms_hour(ms: Column) -> Column:
    """Two-digit UTC hour of epoch milliseconds."""
    return _two_digits(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS)


def epoch_ms_minute(ms: Column) -> Column:
    return _two_digits(F.pmod(ms, F.lit(HOUR_MS)) / MINUTE_MS)


def epoch_ms_second(ms: Column) -> Column:
    return _two_digits(F.pmod(ms, F.lit(MINUTE_MS)) / 1000)


def ms_to_next_midnight(ms: Column) -> Column:
    """Whole seconds from an event to the next UTC midnight (a day's state lifetime)."""
    return ((day_start_ms(ms) + F.lit(DAY_MS) - ms) / 1000).cast("long")


def utc_wall_clock(s: Column) -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' string read as UTC; null when malformed."""
    return F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(WALL_CLOCK + "X"))


def instant_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    secs = F.unix_seconds(ts)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(DAY_S))) / DAY_S).try_cast("int"))


def instant_hour(ts: Column) -> Column:
    """Two-digit UTC hour of a timestamp."""
    return _two_digits(F.pmod(F.unix_seconds(ts), F.lit(DAY_S)) / 3600)


def previous_day(d: Column) -> Column:
    """The date before a date."""
    return F.date_sub(d, 1)
