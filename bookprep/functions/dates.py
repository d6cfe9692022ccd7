"""Calendar helpers that never raise under ANSI mode: impossible dates become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from integer parts; NULL when a part is NULL or the parts form no date.

    ``try_make_timestamp_ntz`` returns NULL for 29 February outside leap years, 31 April,
    day 0 and month 13, where ``make_date`` and ``to_date`` would raise under ANSI mode.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def iso_week(date: Column) -> Column:
    """ISO 8601 week number (1-53): weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(date)


def iso_year(date: Column) -> Column:
    """ISO 8601 week-numbering year, which differs from the calendar year around 1 January."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def week_start(date: Column) -> Column:
    """Monday of the ISO week holding ``date``."""
    return F.date_trunc("week", date).cast("date")


def day_number(date: Column) -> Column:
    """Days since 1970-01-01; consecutive calendar days differ by one."""
    return F.unix_date(date)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def hours_since_utc_midnight(ts: Column, date: Column) -> Column:
    """Hours from ``date`` at 00:00 UTC to the instant ``ts``, as a double."""
    micros_per_day = 86_400_000_000
    micros_per_hour = 3_600_000_000
    return (F.unix_micros(ts) - F.unix_date(date).cast("long") * F.lit(micros_per_day)) / F.lit(
        float(micros_per_hour)
    )
