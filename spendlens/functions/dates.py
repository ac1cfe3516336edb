"""Date expressions that are independent of the system clock and the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    timestamp_micros,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def in_year(column: str, year: int) -> Column:
    """Match dates in a calendar year, using a range predicate for Parquet row group pruning."""
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def month_of(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def add_years(column: Column | str, years: int) -> Column:
    """Add ``years`` to a date, returning null if the resulting year is outside 1 to 9999.

    February 29 becomes February 28 in non-leap years.
    """
    return when(
        (F.year(column) + years).between(1, 9999), add_months(column, 12 * years)
    )


def utc_day(column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def end_of_utc_day(column: Column | str) -> Column:
    """Return the timestamp of a date's last microsecond in UTC."""
    return timestamp_micros((unix_date(column) + 1) * (SECONDS_PER_DAY * 1_000_000) - 1)


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
