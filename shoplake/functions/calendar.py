"""UTC calendar keys computed from timestamps.

The keys are derived from the instant's microseconds since the epoch, so they
do not depend on ``spark.sql.session.timeZone``: a row lands on the same UTC
date and hour whatever the session or machine time zone is.  Each helper is a
plain arithmetic expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_units(ts: Column | str, unit: int) -> Column:
    """Whole ``unit``s since the epoch, rounded towards minus infinity."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return _floor_units(ts, MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (NULL for NULL)."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0-23."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_number(ts: Column | str) -> Column:
    """Whole hours since the epoch; a sortable bucket for the instant."""
    return _floor_units(ts, MICROS_PER_HOUR)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the instant's UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_month_label(ts: Column | str) -> Column:
    """'YYYY-MM' of the instant's UTC month."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def iso_weekday(date: Column | str) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(date)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in whole seconds (truncated), as a bigint."""
    return (F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))).cast("long")
