"""Date parsing, UTC day arithmetic and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DD_DD_YYYY = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_SECONDS_PER_DAY = 86400


def iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; any other shape or an impossible date is NULL."""
    return F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-MM-dd"))


def parse_mixed_date(text: Column) -> Column:
    """Delivery-date text (slashes already turned into dashes) to DATE.

    ``yyyy-MM-dd`` is ISO. ``dd-dd-yyyy`` is day-month when the first part
    exceeds 12, otherwise month-day. Impossible dates and other shapes are NULL.
    """
    first = F.substring(text, 1, 2).try_cast("int")
    two_part = F.when(first > 12, F.try_to_date(text, "dd-MM-yyyy")).otherwise(
        F.try_to_date(text, "MM-dd-yyyy"))
    return (F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(_DD_DD_YYYY), two_part))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_midnight_seconds(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on a DATE."""
    return F.unix_date(day).cast("long") * _SECONDS_PER_DAY


def date_key(day: Column) -> Column:
    """Integer key ``yyyyMMdd`` of a DATE."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def in_calendar(day: Column, start: dt.date, end: dt.date) -> Column:
    """Definite test that a DATE lies in ``[start, end)``."""
    return F.coalesce((day >= F.lit(start)) & (day < F.lit(end)), F.lit(False))


def weekday_sunday0(day: Column) -> Column:
    """Day of week from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day) - 1).cast("int")


def month_abbrev(day: Column) -> Column:
    """Three-letter English month name."""
    return F.date_format(day, "MMM")


def day_abbrev(day: Column) -> Column:
    """Three-letter English day name."""
    return F.date_format(day, "EEE")


def iso_week_year(day: Column) -> Column:
    """ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")
