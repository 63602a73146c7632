"""Arithmetic on epoch milliseconds.

All functions are independent of the session time zone. Out-of-range timestamps return null instead
of raising an error, so one message from a faulty clock cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(ts_ms: ColumnOrName, step_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned, half-open interval of ``step_ms``."""
    if step_ms <= 0:
        raise ValueError(f"an interval must last at least 1 ms, not {step_ms}")
    return F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(step_ms)))


def shift_time(ts_ms: ColumnOrName, offset_ms: int) -> Column:
    """Add ``offset_ms``, which may be negative, to a timestamp."""
    return F.try_add(ts_ms, F.lit(offset_ms)) if offset_ms else as_column(ts_ms)


def elapsed(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from ``start_ms`` to ``end_ms``."""
    return F.try_subtract(end_ms, start_ms)


def intervals_around(
    ts_ms: ColumnOrName, step_ms: int, before_ms: int = 0, after_ms: int = 0
) -> Column:
    """Return the start times of all ``step_ms`` intervals that overlap ``[ts - before_ms, ts + after_ms]``."""
    first = floor_to(shift_time(ts_ms, -before_ms), step_ms)
    last = floor_to(shift_time(ts_ms, after_ms), step_ms)
    return F.sequence(first, last, F.lit(step_ms).cast("long"))


def utc_date(ts_ms: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    days = F.call_function("div", floor_to(ts_ms, DAY_MS), F.lit(DAY_MS))
    return F.date_from_unix_date(days.try_cast("int"))


def iso_utc(ts_ms: ColumnOrName) -> Column:
    """The time as text, like ``2031-01-02T03:04:05.006Z``."""
    units = (
        (DAY_MS, HOUR_MS),
        (HOUR_MS, MINUTE_MS),
        (MINUTE_MS, SECOND_MS),
        (SECOND_MS, 1),
    )
    parts = [
        F.floor(F.pmod(ts_ms, F.lit(period_ms)) / unit_ms)
        for period_ms, unit_ms in units
    ]
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ", utc_date(ts_ms).cast("string"), *parts
    )
