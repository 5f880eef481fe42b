"""UTC days and hours of timestamps, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_S = 3600


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 as an int."""
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    """Start of the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(_HOUR_S)) * F.lit(_HOUR_S))
