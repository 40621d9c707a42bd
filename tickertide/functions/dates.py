"""UTC date and timestamp helpers. Epoch arithmetic keeps them independent of session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def start_of_day(day: date) -> datetime:
    """Return the start of a UTC day as a ``datetime`` for use in filters."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of a UTC day, which is midnight of the next day."""
    return start_of_day(day + timedelta(days=1))


def scan_start(as_of: date) -> datetime:
    """Return the lower scan bound of the daily run for ``as_of``: the start of the previous day."""
    return start_of_day(as_of - timedelta(days=1))


def day_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def expand_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Return the given dates plus each date shifted by each of the day offsets."""
    ordinals = {day.toordinal() + offset for day in days for offset in (0, *offsets)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 0 < ordinal <= date.max.toordinal()
    }


def parse_day(text: str) -> date:
    """Parse a user-supplied ``YYYY-MM-DD`` date, raising ``ValueError`` for anything else."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"not a year-month-day date: {text!r}")
    return date.fromisoformat(text)
