"""Time expressions computed on epoch microseconds, so results never depend on
the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_duration_us(duration: str | int | float) -> int:
    """Microseconds of a duration such as ``'15 seconds'``, ``'5 minutes'`` or a number of seconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * MICROS_PER_SECOND))
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    scale = {"microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
             "minute": 60 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND,
             "day": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY}[unit]
    return int(round(float(amount) * scale))


def utc_instant(value) -> Column:
    """A literal instant from a datetime, date or ISO text; naive values are read as UTC.

    Casting text to a timestamp would use the session time zone; this does not.
    """
    import datetime as dt
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        t = value
    elif isinstance(value, dt.date):
        t = dt.datetime(value.year, value.month, value.day)
    else:
        t = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    us = int(t.timestamp()) * MICROS_PER_SECOND + t.microsecond
    return F.timestamp_micros(F.lit(us))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_micros(us: Column, step_us: int) -> Column:
    """Greatest multiple of ``step_us`` at or below ``us`` (exact integer arithmetic)."""
    return us - F.pmod(us, F.lit(step_us))


def floor_time(ts: Column, step_us: int) -> Column:
    """Epoch-aligned start of the ``step_us`` bucket holding ``ts``."""
    return F.timestamp_micros(floor_micros(micros(ts), step_us))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return utc_date_of_micros(micros(ts))


def utc_date_of_micros(us: Column) -> Column:
    """Calendar date in UTC of a count of epoch microseconds (exact integer arithmetic)."""
    return F.date_from_unix_date((floor_micros(us, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_micros(seconds: Column) -> Column:
    """Epoch seconds (decimal) as whole microseconds; null beyond what a bigint holds."""
    return (seconds.try_cast("decimal(19,6)") * F.lit(1_000_000)).try_cast("bigint")
