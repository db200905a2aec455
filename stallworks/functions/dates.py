"""Date arithmetic in UTC, independent of the session time zone.

The `_sql` variants return SQL expression strings, because catalog views are defined in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    month,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date_sql(ts_col: str) -> str:
    """Return the SQL expression for `utc_date`."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY}) AS INT))"


def utc_month_sql(ts_col: str) -> str:
    """Return the SQL expression for `utc_month`."""
    return f"trunc({utc_date_sql(ts_col)}, 'month')"


def calendar_days_sql(start_col: str, end_col: str) -> str:
    """Return the SQL expression for `calendar_days`."""
    return (
        f"CAST(datediff({utc_date_sql(end_col)}, {utc_date_sql(start_col)}) AS BIGINT)"
    )


def utc_date(ts_col: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return expr(utc_date_sql(ts_col))


def utc_month(ts_col: str) -> Column:
    """Return the first day of the UTC month of a timestamp column."""
    return expr(utc_month_sql(ts_col))


def utc_hour(ts_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    epoch_hours = floor(unix_seconds(ts_col) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def utc_midnight(date_col: Column) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def calendar_days(start_col: str, end_col: str) -> Column:
    """Count UTC calendar days between two timestamp columns: 23:59:59 to 00:00:01 is one day."""
    return expr(calendar_days_sql(start_col, end_col))


def elapsed_hours(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return (unix_micros(end_col) - unix_micros(start_col)) / (SECONDS_PER_HOUR * 1e6)


def month_number(date_col: str) -> Column:
    """Return a sequential month index for use in month differences and window range frames."""
    return year(date_col) * 12 + month(date_col)
