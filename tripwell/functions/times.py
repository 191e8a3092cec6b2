"""Date and time helpers for TIMESTAMP_NTZ columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    make_ym_interval,
    substring,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    year,
)
from pyspark.sql.types import TimestampType


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(timestamp), "month")


def to_utc_timestamp_ntz(column: str) -> Column:
    """Convert a time zone-aware timestamp column to TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(column), epoch)


def partition_month(df: DataFrame, column: str) -> Column:
    """Return the partition month. Time zone-aware timestamps use UTC so all sessions agree."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return month_start(to_utc_timestamp_ntz(column))
    return month_start(column)


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(timestamp) * 12 + F.month(timestamp)


def format_month(month: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(month.cast("string"), 1, 7)


def in_months(column: str, months: Iterable[date | str | None]) -> Column:
    """Check whether a date column is in `months` (None matches null). Allows partition pruning."""
    months = list(months)
    date_literals = ", ".join(
        f"DATE '{month}'" for month in months if month is not None
    )
    condition = expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
    return condition | isnull(column) if None in months else condition


def add_months(timestamp: Column, months: Column) -> Column:
    """Add whole months, preserving the time of day and clamping the day to the end of the month."""
    return timestamp + make_ym_interval(lit(0), months)


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock difference from `start` to `end` in fractional seconds."""
    return (col(end) - col(start)).try_cast("decimal(18,6)").cast("double")
