"""Helpers for timezone-naive timestamps. No expression here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, as_column

# The portal's only timestamp format, yyyy-MM-ddTHH:mm:ss.SSS. Year 0000 is invalid.
PORTAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a portal timestamp, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(PORTAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_portal_timestamp(timestamp: datetime) -> str:
    """Format a timestamp so that string comparison with portal timestamps is chronological."""
    return timestamp.isoformat(timespec="microseconds").removesuffix("000")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive ``datetime``."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Create an interval of ``count`` days."""
    return F.make_dt_interval(F.lit(count))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyyMM``."""
    return F.lpad((F.year(timestamp) * 100 + F.month(timestamp)).cast("string"), 6, "0")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.overlay(month_key(timestamp), F.lit("-"), 5, 0)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR
