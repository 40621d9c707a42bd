"""Column expressions for parsing the keys, dates and times of quote pages and their news rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    lit,
    lower,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from tickertide.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)

# English month abbreviations used in news rows.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_MONTH_NAME_DATE_PATTERN = r"\A[A-Za-z]{3}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_TIME_PATTERN = r"\A(?:0[1-9]|1[0-2]):[0-5][0-9][AP]M\z"


def extract_page_ticker(page_key: Column) -> Column:
    """Extract the ticker from a page key: the prefix before the first underscore."""
    return substring_index(page_key, "_", 1)


def is_success(status: Column) -> Column:
    """Return whether a fetch received an HTTP 2xx status; never null."""
    return status.isNotNull() & status.between(200, 299)


def news_date(text: Column) -> Column:
    """Parse a date formatted like ``Jul-03-21`` or ``2021-07-03``; null for anything else."""
    month = array_position(lit(list(MONTHS)), lower(substring(text, 1, 3)))
    year = concat(lit("20"), substring(text, 8, 2))
    reordered = concat_ws("-", year, month, substring(text, 5, 2))
    iso_text = when(text.rlike(_MONTH_NAME_DATE_PATTERN), reordered).when(
        text.rlike(_ISO_DATE_PATTERN), text
    )
    return iso_text.try_cast("date")


def parse_published_at(day: Column, time_text: Column) -> Column:
    """Build a UTC timestamp from a date and a time like ``09:05PM``; null if either is invalid."""
    pm_offset = when(time_text.endswith("PM"), 12).otherwise(0)
    hour = substring(time_text, 1, 2).try_cast("int") % 12 + pm_offset
    minute = substring(time_text, 4, 2).try_cast("int")
    midnight = unix_date(day).cast("long") * SECONDS_PER_DAY
    epoch_seconds = midnight + hour * SECONDS_PER_HOUR + minute * SECONDS_PER_MINUTE
    return when(time_text.rlike(_CLOCK_TIME_PATTERN), timestamp_seconds(epoch_seconds))
