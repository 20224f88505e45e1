"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive ``dt`` as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - _EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned ``period``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(period))))


def ceil_time(timestamp: Column | str, period: timedelta) -> Column:
    """Return the first UTC-aligned ``period`` boundary at or after ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(to_micros(period))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


# Date and time with seconds, an optional fraction, and either Z or an offset.
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?[0-5]\d)?)\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 instant, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
