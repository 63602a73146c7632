"""Transformations on a single time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.angles import command_to_degrees, degrees_to_command, in_range
from flightlens.functions.clock import elapsed, floor_to, intervals_around
from flightlens.functions.columns import ColumnOrName, all_of, is_finite
from flightlens.functions.geometry import Vector
from flightlens.operators.rejects import OnError, apply_error_policy
from flightlens.operators.slices import with_previous
from flightlens.operators.windows import value_columns
from flightlens.schemas import ANGLES, SAMPLE_ID


def drop_incomplete_samples(series: DataFrame) -> DataFrame:
    """Drop samples that contain a null, NaN or infinite value."""
    return series.where(all_of(is_finite(name) for name in value_columns(series)))


def deduplicate_samples(series: DataFrame) -> DataFrame:
    """Remove duplicates of redelivered samples. Partial aggregation deduplicates before the shuffle."""
    return series.distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Rows are reduced before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def axis_series(
    series: DataFrame, axis: str = "z", output_col: str = "value"
) -> DataFrame:
    """Select one axis from a vector series."""
    return series.select(*SAMPLE_ID, F.col(axis).alias(output_col))


def snap_to_grid(
    series: DataFrame, step_ms: int, output_col: str = "grid_ms"
) -> DataFrame:
    """Add a column with the sample's timestamp floored to a multiple of ``step_ms``."""
    return series.withColumn(output_col, floor_to("ts_ms", step_ms))


def rotate(
    vectors: DataFrame,
    roll: ColumnOrName,
    pitch: ColumnOrName,
    yaw: ColumnOrName,
    prefix: str = "",
) -> DataFrame:
    """Rotate the (``x``, ``y``, ``z``) vector about X, then Y, then Z, by angles in degrees."""
    return vectors.withColumns(Vector.of().rotated(roll, pitch, yaw).named(prefix))


def commands_to_degrees(commands: DataFrame) -> DataFrame:
    """Convert ``roll``, ``pitch`` and ``yaw`` from command units to degrees."""
    return commands.withColumns({angle: command_to_degrees(angle) for angle in ANGLES})


def degrees_to_commands(attitudes: DataFrame) -> DataFrame:
    """Convert ``roll``, ``pitch`` and ``yaw`` from degrees to command units."""
    return attitudes.withColumns({angle: degrees_to_command(angle) for angle in ANGLES})


def validate_attitudes(attitudes: DataFrame, on_error: OnError = "label") -> DataFrame:
    """Add ``is_valid`` and, for rejected rows, the first invalid axis (``bad_axis``) and the ``reject_reason``."""

    def get_reject_reason(angle: str) -> Column:
        return (
            F.when(F.col(angle).isNull(), "missing")
            .when(~is_finite(angle), "not_finite")
            .when(~in_range(angle), "out_of_range")
        )

    reason = F.coalesce(*map(get_reject_reason, ANGLES))
    bad_axis = F.coalesce(
        *(F.when(get_reject_reason(angle).isNotNull(), angle) for angle in ANGLES)
    )
    validation_cols = {
        "is_valid": reason.isNull(),
        "bad_axis": bad_axis,
        "reject_reason": reason,
    }
    return apply_error_policy(attitudes.withColumns(validation_cols), on_error)


def rate_of_change(series: DataFrame, value: str) -> DataFrame:
    """Compute the change per millisecond since the drone's previous sample, with unbounded lookback.

    Each drone's first sample is dropped, and ``rate`` is null where ``interval_ms`` is 0.
    """
    interval = elapsed("previous.ts_ms", "ts_ms")
    rate = F.try_divide(F.col(value) - F.col("previous")[value], interval)
    lagged_df = with_previous(series.select(*SAMPLE_ID, value), [value]).where(
        F.col("previous").isNotNull()
    )
    return lagged_df.select(
        *SAMPLE_ID, interval.alias("interval_ms"), rate.alias("rate")
    )


def resample(
    series: DataFrame, step_ms: int = 250, max_age_ms: int = 1000
) -> DataFrame:
    """Resample a series to a regular grid, forward-filling from the latest sample less than ``max_age_ms`` old."""
    candidates_df = series.withColumn(
        "grid_ms",
        F.explode(intervals_around("ts_ms", step_ms, after_ms=max_age_ms - 1)),
    )
    filled_df = latest_per_key(
        candidates_df.where(F.col("grid_ms") >= F.col("ts_ms")),
        ["drone_id", "grid_ms"],
        ["ts_ms", "seq"],
    )
    return filled_df.select(
        "drone_id",
        "grid_ms",
        *value_columns(series),
        elapsed("ts_ms", "grid_ms").alias("age_ms")
    )
