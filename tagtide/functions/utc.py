"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in strict `YYYY-MM-DDTHH:MM:SSZ` format, or return null if invalid."""
    return when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def shift(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def interval_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned `duration` interval that contains `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    interval_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def interval_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for an index from `interval_index`."""
    return timestamp_micros(index.cast("bigint") * to_micros(duration))


def truncate(timestamp: Column, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned `duration` interval."""
    return interval_start(interval_index(timestamp, duration), duration)


def to_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS UTC`, truncating fractional seconds."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    second_of_day = pmod(interval_index(timestamp, SECOND), lit(DAY // SECOND))
    return concat((midnight + second_of_day * lit(SECOND)).cast("string"), lit(" UTC"))
