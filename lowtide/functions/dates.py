"""Date and timestamp expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    trunc,
    unix_micros,
)

from lowtide.functions.columns import ColumnOrName

_DAY = timedelta(days=1)
_HOUR = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string into a date, returning null for invalid input."""
    return regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized bucket containing the timestamp, counted from the Unix epoch."""
    return _floor_to_bucket(unix_micros(timestamp), interval)


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, _HOUR) * _HOUR.seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(time_bucket(timestamp, _DAY).cast("int"))


def ceil_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the first UTC date that starts at or after the timestamp."""
    return date_from_unix_date(
        -_floor_to_bucket(-unix_micros(timestamp), _DAY).cast("int")
    )


def _floor_to_bucket(microseconds: Column, interval: timedelta) -> Column:
    bucket_micros = lit(interval // _MICROSECOND)
    return call_function(
        "div", microseconds - pmod(microseconds, bucket_micros), bucket_micros
    )
