"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return duration_to_micros(dt.replace(tzinfo=dt.tzinfo or timezone.utc) - EPOCH)


def from_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + value * MICROSECOND


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.expr(f"timestamp_micros({to_epoch_micros(dt)}L)")


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``offset``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_to_micros(offset))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to an epoch-aligned multiple of ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, duration_to_micros(interval)))


def ceil_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` up to an epoch-aligned multiple of ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, duration_to_micros(interval)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration_to_micros(duration)} microseconds"
