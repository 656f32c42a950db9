"""Date conversion and truncation expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def quarter_start(date: Column | str) -> Column:
    return trunc(date, "quarter")
