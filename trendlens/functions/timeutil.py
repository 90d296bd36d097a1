"""UTC calendar arithmetic on timestamps.

These work on the epoch microsecond count, so they give UTC days and hours
whatever the session time zone is, and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    us = _micros(ts)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of the day (0..23) of ``ts``."""
    return (F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_midnight(ts: Column) -> Column:
    """UTC midnight starting the day of ``ts``."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_DAY)))


def utc_week_start(ts: Column) -> Column:
    """Monday (UTC date) starting the ISO week of ``ts``.  1970-01-01 was a Thursday."""
    d = utc_day_number(ts)
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours from ``earlier`` to ``later`` as a double."""
    return (_micros(later) - _micros(earlier)).cast("double") / float(MICROS_PER_HOUR)


def to_utc_datetime(value) -> dt.datetime:
    """Normalise a report time given as text or datetime to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def period_cutoff(as_of: Column, hours: int, cutoff: str = "day") -> Column:
    """Start of a report period ending at ``as_of``.

    ``day``: UTC midnight of the day containing ``as_of - hours`` (every sample
    of that calendar day counts, so a daily report run right after collection
    still sees yesterday's sample).  ``exact``: ``as_of - hours``.
    """
    start = F.timestamp_micros(_micros(as_of) - F.lit(hours * MICROS_PER_HOUR))
    if cutoff == "exact":
        return start
    if cutoff == "day":
        return utc_midnight(start)
    raise ValueError(f"cutoff must be 'day' or 'exact', not {cutoff!r}")


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts_literal(value) -> Column:
    """A timestamp literal for a UTC instant, exact to the microsecond and independent
    of the session time zone; a literal lets Spark push the comparison into the scan."""
    micros = (to_utc_datetime(value) - EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(micros)))


def from_micros(micros: int) -> dt.datetime:
    """Aware UTC datetime of an epoch microsecond count."""
    return EPOCH + dt.timedelta(microseconds=int(micros))
