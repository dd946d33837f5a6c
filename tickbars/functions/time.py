"""Event-time expressions.

Trade times are epoch milliseconds (``BIGINT``).  All conversions here use
integer arithmetic, so they are exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(millis: Column | str = "timestamp") -> Column:
    """The instant ``millis`` milliseconds after the epoch, exact to the millisecond."""
    return F.timestamp_millis(_col(millis))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, dropping (not rounding) microseconds."""
    return F.unix_millis(_col(ts))


def window_start_ms(millis: Column | str, width_ms: int) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` holding ``millis``.

    Rounds towards minus infinity, so negative times land in the window before
    the epoch.
    """
    m = _col(millis)
    return m - F.pmod(m, F.lit(width_ms))


def window_offset_ms(millis: Column | str, width_ms: int) -> Column:
    """Position of ``millis`` inside its window, in ``[0, width_ms)``."""
    return F.pmod(_col(millis), F.lit(width_ms))


def floor_div(millis: Column | str, divisor: int) -> Column:
    """Integer division rounding towards minus infinity, exact for any BIGINT."""
    m = _col(millis)
    return F.call_function("div", m - F.pmod(m, F.lit(divisor)), F.lit(divisor))


def utc_day(millis: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond time, whatever the session zone."""
    return F.date_from_unix_date(floor_div(_col(millis), DAY_MS).cast("int"))


def utc_day_of(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return utc_day(epoch_millis(ts))


def utc_hour_of_day(millis: Column | str) -> Column:
    """Hour of the UTC day (0 to 23) of an epoch-millisecond time."""
    return (F.pmod(_col(millis), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def interval_string(width_ms: int) -> str:
    """A duration literal Spark's ``window`` and ``withWatermark`` accept."""
    return f"{int(width_ms)} milliseconds"
