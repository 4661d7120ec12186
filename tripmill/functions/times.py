"""Date and time expressions.

TIMESTAMP_NTZ values are treated as wall-clock time throughout. `date_trunc` and `timestampdiff`
are avoided because they convert to the session time zone, which shifts times at DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    month,
    timestamp_add,
    to_date,
    trunc,
    year,
)

# Durations in seconds.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE


def month_start(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a date's month as an integer index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def epoch_seconds(time_col: str) -> Column:
    """Convert a timestamp column to Unix epoch seconds, rounding fractional seconds down."""
    # unix_timestamp truncates towards the epoch, which rounds pre-1970 timestamps up.
    seconds = f"unix_timestamp(`{time_col}`)"
    rounded_up = (
        f"year(`{time_col}`) < 1970 AND extract(SECOND FROM `{time_col}`) % 1 > 0"
    )
    return expr(f"{seconds} - int({seconds} <= 0 AND {rounded_up})")


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert Unix epoch seconds to TIMESTAMP_NTZ, the inverse of `epoch_seconds`."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def period_index(time_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor(epoch_seconds(time_col) / period_seconds)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncating each to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: str, end: str) -> Column:
    """Return `seconds_between` in minutes, so 09:00:00.9 to 09:01:00.1 is exactly one minute."""
    return seconds_between(start, end) / 60.0
