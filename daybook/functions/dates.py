"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, trunc, weekday

from daybook.journal import WEEKDAYS

MICROS_PER_MINUTE = 60_000_000


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` would attach a time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def epoch_micros(column: str) -> Column:
    """Convert a local timestamp to microseconds since 1970 for exact, cheap interval arithmetic."""
    return expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def from_epoch_micros(column: str) -> Column:
    """Convert the output of :func:`epoch_micros` back to ``timestamp_ntz``."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {column} * INTERVAL '0.000001' SECOND"
    )


def time_bucket_start(micros: Column, width: Column | int) -> Column:
    """Floor epoch microseconds to the start of a time bucket of ``width`` microseconds."""
    return micros - pmod(micros, lit(width))


def whole_minutes(start: str, end: str) -> Column:
    """Return the number of whole minutes between two timestamps."""
    return expr(f"({end} - {start}) div INTERVAL '1' MINUTE")


def weekday_name(day: Column | str) -> Column:
    """Return the weekday name (``'monday'`` to ``'sunday'``), regardless of locale."""
    return lit(list(WEEKDAYS))[weekday(day)]


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
