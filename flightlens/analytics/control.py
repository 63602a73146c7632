"""Measure how closely drones track their attitude commands. Commands here are in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.angles import angular_distance
from flightlens.functions.clock import utc_date
from flightlens.functions.columns import is_true
from flightlens.functions.totals import MergeableAggregate, row_count
from flightlens.operators.align import (
    PAIRING_WINDOW_MS,
    lagged_asof_join,
    pair_attitudes,
)
from flightlens.operators.slices import with_trailing_totals
from flightlens.schemas import ANGLES, SAMPLE_ID

COMMAND_LOOKBACK_MS = 1000
STEEP_TILT = 45.0

# Results within this tolerance are ties, so floating-point summation order cannot affect which is selected.
TIE_TOLERANCE = 1e-9


def tracking_error(
    commands: DataFrame, attitudes: DataFrame, window_ms: int = PAIRING_WINDOW_MS
) -> DataFrame:
    """Aggregate the angular error between each command and the nearest attitude per drone, UTC date and axis."""
    errors = pair_attitudes(commands, attitudes, window_ms).select(
        "drone_id",
        utc_date("ts_ms").alias("event_date"),
        *(
            angular_distance(f"d_{angle}", f"a_{angle}").alias(angle)
            for angle in ANGLES
        ),
    )
    error = F.col("error")
    return (
        errors.unpivot(["drone_id", "event_date"], list(ANGLES), "axis", "error")
        .groupBy("drone_id", "event_date", "axis")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
            F.max(error).alias("max_error"),
        )
    )


def control_lag(
    commands: DataFrame,
    attitudes: DataFrame,
    axis: str = "roll",
    lags_ms: Sequence[int] = range(0, 1001, 50),
    max_age_ms: int = 250,
    min_pairs: int = 10,
) -> DataFrame:
    """Find the lag that minimizes each drone's RMS tracking error, breaking ties by the shortest lag.

    For each lag, a command is compared with the last attitude at or before its timestamp plus the lag,
    provided that attitude is at most ``max_age_ms`` old.
    """
    error = angular_distance(axis, F.col("before")[axis])
    lag_errors = (
        lagged_asof_join(
            commands.select(*SAMPLE_ID, axis),
            attitudes.select(*SAMPLE_ID, axis),
            lags_ms,
            max_age_ms,
        )
        .groupBy("drone_id", "lag_ms")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
        .where(F.col("n_pairs") >= min_pairs)
    )
    return (
        lag_errors.withColumn(
            "least", F.min("rms_error").over(Window.partitionBy("drone_id"))
        )
        .where(F.col("rms_error") - F.col("least") <= TIE_TOLERANCE)
        .groupBy("drone_id")
        .agg(F.min(F.struct("lag_ms", "n_pairs", "rms_error")).alias("best"))
        .select("drone_id", "best.*")
    )


def commanded_tilts(
    alarms: DataFrame,
    tilts: DataFrame,
    lookback_ms: int = COMMAND_LOOKBACK_MS,
    tilt_threshold: float = STEEP_TILT,
) -> DataFrame:
    """Enrich each alarm with the commands in its lookback window, given as a series of ``tilt`` in degrees.

    ``n_commands`` is the command count, ``max_tilt`` is the largest commanded tilt, and ``commanded``
    is true if it reaches ``tilt_threshold`` and could therefore explain the alarm on its own.
    """
    aggregates = {
        "n_commands": row_count(),
        "max_tilt": MergeableAggregate(F.max, "tilt"),
    }
    return with_trailing_totals(alarms, tilts, aggregates, lookback_ms).withColumns(
        {
            "n_commands": F.coalesce("n_commands", F.lit(0)),
            "commanded": is_true(F.col("max_tilt") >= tilt_threshold),
        }
    )
