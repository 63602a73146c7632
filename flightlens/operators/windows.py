"""Event-time tumbling windows: epoch-aligned, half-open and independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_to
from flightlens.functions.columns import ColumnOrName
from flightlens.operators.slices import BY_DRONE
from flightlens.plans.joins import dealt_join
from flightlens.schemas import SAMPLE_ID

WINDOW = "window_start"
DRONE_WINDOW = ("drone_id", WINDOW)


def value_columns(series: DataFrame) -> list[str]:
    """Return the column names of a series, excluding the sample ID and window columns."""
    return [name for name in series.columns if name not in (*SAMPLE_ID, WINDOW)]


def tumble(
    series: DataFrame, window_ms: int, time_col: ColumnOrName = "ts_ms"
) -> DataFrame:
    """Assign each row to a tumbling window by adding ``window_start``, its inclusive start in milliseconds."""
    return series.withColumn(WINDOW, floor_to(time_col, window_ms))


def collect_histories(windowed: DataFrame) -> DataFrame:
    """Collect the samples of each drone and window into a ``history`` array sorted by ``ts_ms``, then ``seq``."""
    sample = F.struct("ts_ms", "seq", *value_columns(windowed))
    return windowed.groupBy(*DRONE_WINDOW).agg(
        F.sort_array(F.collect_list(sample)).alias("history")
    )


def attach_history(samples: DataFrame, other_series: DataFrame) -> DataFrame:
    """Join each sample to the other series' ``history`` for its drone and window, dropping unmatched samples.

    If only the nearest rows are needed, ``align.nearest_join`` is much cheaper.
    """
    return dealt_join(samples, collect_histories(other_series), DRONE_WINDOW).select(
        *samples.columns, "history"
    )


def compute_window_extents(windowed: DataFrame) -> DataFrame:
    """Compute the first timestamp, last timestamp and sample count per drone and window."""
    return windowed.groupBy(*DRONE_WINDOW).agg(
        F.min("ts_ms").alias("starts_at"),
        F.max("ts_ms").alias("ends_at"),
        F.count("*").alias("n_samples"),
    )


def sample_sd(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for a single value, and exactly 0 for several equal values.

    Merging partial aggregates can leave a floating-point error of about 1e-16 that would mask a stuck sensor.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def compute_window_stats(
    windowed: DataFrame, axes: Sequence[str], group_keys: Sequence[str] = BY_DRONE
) -> DataFrame:
    """Compute the count, mean and sample standard deviation, with one row per key, window and ``axis``."""
    axis_stats = (
        F.struct(
            F.lit(axis).alias("axis"),
            F.count(axis).alias("n_samples"),
            F.avg(axis).alias("mean"),
            sample_sd(axis).alias("sd"),
        )
        for axis in axes
    )
    return (
        windowed.groupBy(*group_keys, WINDOW)
        .agg(F.array(*axis_stats).alias("axes"))
        .select(*group_keys, WINDOW, F.inline("axes"))
    )
