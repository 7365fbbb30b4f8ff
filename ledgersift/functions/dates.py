"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    get,
    lit,
    month,
    regexp_replace,
    sequence,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Keys outside this range are sentinel values, such as 99991231 for "no end date".
_FIRST_KEY, _LAST_KEY = 1900_01_01, 2099_12_31


def date_from_key(date_key: Column) -> Column:
    """Parse a yyyyMMdd date key. Return null unless it is a valid date from 1900 to 2099."""
    iso_date = regexp_replace(date_key.cast("string"), "(....)(..)(..)", "$1-$2-$3")
    return when(date_key.between(_FIRST_KEY, _LAST_KEY), iso_date.try_cast("date"))


def to_date_key(date: Column) -> Column:
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def day_name(date: Column) -> Column:
    return get(lit(list(DAY_NAMES)), weekday(date))


def is_weekend(date: Column) -> Column:
    return weekday(date) >= DAY_NAMES.index("Saturday")


def month_start() -> Column:
    return trunc("full_date", "month").alias("month_start")


def day_range_window(key: str, start: int, end: int) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` days relative to ``full_date``.

    Intended for daily aggregates, where the number of days bounds partition size even for hot keys.
    """
    return (
        Window.partitionBy(key).orderBy(unix_date("full_date")).rangeBetween(start, end)
    )


def trailing_period_ends(n_days: int) -> Column:
    """Return the end dates of all trailing ``n_days``-day periods that contain ``full_date``."""
    return sequence(col("full_date"), date_add("full_date", n_days - 1))
