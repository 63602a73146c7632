"""Scan ranges that bound the rows a batch needs, for partition pruning and predicate pushdown."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTE_MS
from flightlens.functions.columns import ColumnOrName, as_column

MAX_SCAN_RANGES = 128
MAX_TIMESTAMP_MS = 2**63 - 1


class ScanRange(NamedTuple):
    """An inclusive range of timestamps and, optionally, drone IDs."""

    first_ms: int
    last_ms: int = MAX_TIMESTAMP_MS
    first_drone: str | None = None
    last_drone: str | None = None

    def periods(self, period_ms: int) -> range:
        """Return the start times of the epoch-aligned periods that overlap this range."""
        return range(
            self.first_ms - self.first_ms % period_ms, self.last_ms + 1, period_ms
        )


def compute_scan_ranges(
    df: DataFrame, first_ms: ColumnOrName, last_ms: ColumnOrName | None = None
) -> list[ScanRange]:
    """Return at most ``MAX_SCAN_RANGES`` ranges covering every row's time interval, which is open-ended by default.

    Rows are bucketed by start minute, giving one range per bucket, with drone bounds if ``df`` has ``drone_id``.
    If there are too many buckets, for example because of faulty clocks, the bucket size is increased.
    """
    end_ms = (
        F.lit(MAX_TIMESTAMP_MS)
        if last_ms is None
        else F.coalesce(last_ms, F.lit(MAX_TIMESTAMP_MS))
    )
    drone_bounds = (
        [F.min("drone_id"), F.max("drone_id")] if "drone_id" in df.columns else []
    )
    valid_df = df.where(as_column(first_ms).isNotNull())
    bucket_ms = MINUTE_MS
    while True:
        bucket = F.call_function("div", as_column(first_ms), F.lit(bucket_ms))
        rows = (
            valid_df.groupBy(bucket)
            .agg(F.min(first_ms), F.max(end_ms), *drone_bounds)
            .take(MAX_SCAN_RANGES + 1)
        )
        if len(rows) <= MAX_SCAN_RANGES:
            return [ScanRange(*bounds) for _, *bounds in rows]
        bucket_ms *= 64


def in_scan_ranges(time: ColumnOrName, scan_ranges: Sequence[ScanRange]) -> Column:
    """Build a predicate matching any of one or more scan ranges, as a balanced tree to limit expression depth."""
    if len(scan_ranges) > 1:
        return in_scan_ranges(time, scan_ranges[::2]) | in_scan_ranges(
            time, scan_ranges[1::2]
        )
    first_ms, last_ms, first_drone, last_drone = scan_ranges[0]
    in_time_range = as_column(time).between(first_ms, last_ms)
    return (
        in_time_range
        if first_drone is None
        else in_time_range & F.col("drone_id").between(first_drone, last_drone)
    )
