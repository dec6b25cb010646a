"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`unix_timestamp`, `timestampdiff` and `date_trunc` use the session time zone and shift values
around DST transitions. Subtracting and adding intervals does not.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    hour,
    lit,
    pmod,
    to_date,
    unix_date,
    unix_micros,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a Spark timestamp.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _since_epoch(time: Column | str) -> Column:
    return (col(time) if isinstance(time, str) else time) - _epoch()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """Return a date literal. `lit` fails for years before 1000, which bad snapshot times can have."""
    return expr(f"DATE '{day.isoformat()}'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a whole-second timestamp, such as a snapshot time, to epoch seconds."""
    return _since_epoch(time).cast("bigint")


def epoch_millis(time: Column | str) -> Column:
    """Convert any timestamp to epoch milliseconds, rounding down."""
    return floor(_since_epoch(time).cast("decimal(19,6)") * 1000).cast("bigint")


def epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to hours since the epoch, rounding down."""
    return 24 * unix_date(to_date(time)) + hour(time)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return _epoch() + seconds.cast("bigint").cast("interval second")


def snapshot_time(millis: Column) -> Column:
    """Truncate epoch milliseconds toward zero to a whole-second timestamp; null outside years 1-9999."""
    seconds = (millis / 1000).cast("bigint")
    return when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        from_epoch_seconds(seconds),
    )


def floor_to_second(time: Column | str) -> Column:
    """Round a timestamp down to a whole second."""
    return from_epoch_seconds(floor(_since_epoch(time).cast("decimal(19,6)")))


def ceil_to_second(time: Column | str) -> Column:
    """Round a timestamp up to a whole second."""
    return from_epoch_seconds(ceil(_since_epoch(time).cast("decimal(19,6)")))


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Round a whole-second timestamp down to a multiple of `period_seconds` since the epoch."""
    seconds = epoch_seconds(time)
    return from_epoch_seconds(seconds - pmod(seconds, lit(period_seconds)))


def utc_time(instant: Column) -> Column:
    """Convert an instant (`timestamp`) to a UTC `timestamp_ntz`."""
    return _epoch() + unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
