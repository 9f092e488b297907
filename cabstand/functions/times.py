"""Duration and date-part expressions for timezone-naive timestamps.

``timestamp_diff``, ``date_trunc`` and ``date_format`` are avoided because they would interpret
trip timestamps in the session time zone and shift those that fall in a daylight-saving gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, month, trunc, year

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_seconds_sql(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> str:
    """Return SQL for the whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def duration_minutes_sql(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> str:
    """Return SQL for the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return f"({duration_seconds_sql(start, end)} DIV 60)"


def duration_seconds(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return expr(duration_seconds_sql(start, end))


def duration_minutes(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return expr(duration_minutes_sql(start, end))


def clock_seconds(time: str) -> Column:
    """Convert a timezone-naive timestamp to seconds since 1970-01-01 00:00:00."""
    return duration_seconds(_EPOCH, time)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp; the inverse of :func:`clock_seconds`."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def day_of(time: str = "pickup_datetime") -> Column:
    """Cast the timestamp to a date."""
    return expr(f"CAST({time} AS DATE)")


def month_start(time: str = "pickup_datetime") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def hour_start(time: str = "pickup_datetime") -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def year_and_month(time: str = "pickup_datetime") -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns for monthly reports."""
    return [year(time).alias("year"), month(time).alias("month")]


def month_number(date_col: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col)


def within_days_sql(time: str, start_date: date, end_date: date) -> str:
    """Return a plain SQL range predicate for ``time`` between the given dates, inclusive."""
    return (
        f"({time} >= TIMESTAMP_NTZ '{start_date} 00:00:00'"
        f" AND {time} <= TIMESTAMP_NTZ '{end_date} 23:59:59.999999')"
    )


def within_years_sql(time: str, start_year: int, end_year: int) -> str:
    """Return a SQL range predicate for ``time`` between the given years, inclusive."""
    return within_days_sql(time, date(start_year, 1, 1), date(end_year, 12, 31))
