"""SQL expressions for TIMESTAMP_NTZ arithmetic.

``timestampdiff`` and ``date_trunc`` convert through the session time zone, so they are off by an
hour around daylight saving transitions. These helpers use plain subtraction, which is unaffected.
"""

from datetime import datetime

# Time units, in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def timestamp_literal(value: datetime | None) -> str:
    """Format a naive datetime as a TIMESTAMP_NTZ literal."""
    return (
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {_MICROSECOND_INTERVAL})"


def elapsed(start: str, end: str, unit: int) -> str:
    """Return the time from ``start`` to ``end`` in fractional units."""
    return f"({micros_between(start, end)} / {unit})"


def whole_elapsed(start: str, end: str, unit: int) -> str:
    """Return the whole units from ``start`` to ``end``, rounded toward negative infinity."""
    return f"floor({elapsed(start, end, unit)})"


def add_micros(timestamp: str, micros: str | int) -> str:
    """Add microseconds, given as an integer or a SQL expression, to a timestamp."""
    return f"({timestamp} + {_MICROSECOND_INTERVAL} * ({micros}))"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    timestamp = add_micros(EPOCH, f"bigint({millis}) * {MILLISECOND}")
    return f"IF({millis} BETWEEN 0 AND {_MAX_EPOCH_MILLIS}, {timestamp}, NULL)"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"date_sub(date({timestamp}), weekday(date({timestamp})))"


def is_weekend(timestamp: str) -> str:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return f"(weekday(date({timestamp})) >= 5)"
