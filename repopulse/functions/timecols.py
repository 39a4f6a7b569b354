"""Date and time expressions.

Timestamps are wall-clock ``timestamp_ntz`` values, so every helper here uses
calendar fields (date, hour, weekday) that do not depend on the session time
zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: date | str | Column) -> Column:
    """A date literal (or column) for comparisons and date arithmetic."""
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, date) else date.fromisoformat(value))


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is 1).

    Both sides are effectively truncated to the hour before subtracting, so the
    result is negative when ``end`` lies in an earlier hour.  NULL in, NULL out.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (days * 24 + F.hour(end) - F.hour(start)).cast("long")


def weekday_sunday0(ts: Column) -> Column:
    """Day of the week with Sunday = 0 ... Saturday = 6, as a bigint."""
    return (F.dayofweek(ts) - 1).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(ts, "month")


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def date_id(day: Column) -> Column:
    """YYYYMMDD integer key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def export_date(file_name: Column) -> Column:
    """The date an export file was taken, read from its ``_YYYYMMDD`` suffix."""
    digits = F.regexp_extract(file_name, r"(\d{8})\.[A-Za-z]+$", 1)
    return F.when(digits != "", F.to_date(digits, "yyyyMMdd"))


def utc_instant(ts_ntz: Column) -> Column:
    """The instant a UTC wall-clock ``timestamp_ntz`` denotes, as a ``timestamp``.

    Built from calendar fields, so it does not depend on the session time
    zone; streaming watermarks need such an event time.
    """
    seconds = F.unix_date(F.to_date(ts_ntz)).cast("long") * 86400 + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.second(ts_ntz)
    return F.timestamp_micros(seconds * 1_000_000 + F.date_format(ts_ntz, "SSSSSS").cast("long"))
