"""SQL expression builders for ``TIMESTAMP_NTZ`` values.

Built-ins such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
results around DST transitions. These expressions use only interval arithmetic, which is exact in every time zone.
"""

from datetime import UTC, datetime, timedelta

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(moment: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {moment.isoformat()}")
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def interval(duration: timedelta) -> str:
    """Format a duration as an interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: str, end: str) -> str:
    """Return SQL for the whole microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND})"


def epoch_micros(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp_expr)


def from_epoch_micros(micros_expr: str) -> str:
    """Return SQL that converts microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + {micros_expr} * {_MICROSECOND})"


def time_bucket(timestamp_expr: str, width: timedelta) -> str:
    """Return SQL for a timestamp's fixed-width bucket index. Buckets that evenly divide a day align to midnight."""
    return f"(({timestamp_expr} - {_MIN_TIMESTAMP}) DIV {interval(width)})"


def time_bucket_start(timestamp_expr: str, width: timedelta) -> str:
    """Return SQL for the start of the bucket containing a timestamp."""
    return (
        f"({_MIN_TIMESTAMP} + {time_bucket(timestamp_expr, width)} * {interval(width)})"
    )
