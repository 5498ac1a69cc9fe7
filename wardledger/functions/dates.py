"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    try_to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.functions.text import strip

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365

# Default formats: yyyy-MM-dd, optionally followed by a time, and MM/dd/yyyy. Year 0000 is rejected.
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_US_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"


def parse_date(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date, returning null for malformed or invalid values instead of raising.

    `extra_formats` are Spark datetime patterns. They are tried in order before the two default formats, so
    that dates from a day-first source are never misread as MM/dd/yyyy.
    """
    text = as_column(text)
    date_str = regexp_extract(
        strip(text), rf"^(?:{_ISO_DATE_PATTERN}(?=[ T]|\z)|{_US_DATE_PATTERN}\z)", 0
    )
    iso_str = regexp_replace(date_str, r"^(..)/(..)/(....)", "$3-$1-$2")
    # Fast path: most values are already plain ISO dates and skip normalization.
    parsed_date = (
        when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text)
        .otherwise(iso_str)
        .try_cast(DateType())
    )
    return coalesce(
        *[try_to_date(strip(text), pattern) for pattern in extra_formats], parsed_date
    )


def to_utc_midnight(day: ColumnOrName | date) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    day = lit(day) if isinstance(day, date) else day
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def ceil_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the first date whose UTC midnight is at or after the timestamp."""
    return date_add(to_utc_date(timestamp_micros(unix_micros(timestamp) - 1)), 1)


def coerce_to_date(
    column: ColumnOrName, data_type: DataType, extra_formats: Sequence[str] = ()
) -> Column:
    """Convert a date, timestamp or string column to a date."""
    column = as_column(column)
    if isinstance(data_type, TimestampType):
        return to_utc_date(column)
    if isinstance(data_type, DateType | TimestampNTZType):
        return column.cast("date")
    return parse_date(column.cast("string"), extra_formats)


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in `dates`, where None matches nulls. Supports partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
    predicate = (
        isnotnull(column) & expr(f"`{column}` IN ({literals})")
        if literals
        else lit(False)
    )
    return predicate | isnull(column) if None in dates else predicate


def age_on(as_of: Column | date, birth_date: ColumnOrName = "dob") -> Column:
    """Compute age in whole 365-day years. It increments slightly before the birthday and is negative before birth."""
    return floor(datediff(lit(as_of), birth_date) / DAYS_PER_YEAR).cast("int")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
