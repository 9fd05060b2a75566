"""Arithmetic on timezone-naive (wall-clock) timestamps.

Dispenser timestamps have no time zone. Spark's `date_trunc`, `date_format` and `unix_micros`
convert through the session time zone, which shifts timestamps that fall in a daylight saving time
gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a `TIMESTAMP_NTZ` literal for a date or datetime."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal for a timedelta."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from `start_col` to `end_col` in fractional seconds."""
    return F.expr(f"CAST(CAST({end_col} - {start_col} AS DECIMAL(20, 6)) AS DOUBLE)")


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    micros = width // timedelta(microseconds=1)
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ'0001-01-01') DIV INTERVAL {micros} MICROSECONDS"
    )


def start_of_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp_col}))")


def is_after_last_full_second(timestamp_col: str) -> Column:
    """Check whether the time of day is later than 23:59:59.000000."""
    midnight = f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{timestamp_col} > {midnight} + INTERVAL '23:59:59' HOUR TO SECOND")
