"""Sensor diagnostics: mounting correction, stuck readings, drift, vibration and load quantiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.control import TIE_TOLERANCE
from flightlens.functions.angles import wrap_angle
from flightlens.functions.clock import SECOND_MS, elapsed
from flightlens.functions.columns import all_of, is_finite
from flightlens.functions.geometry import Vector
from flightlens.functions.totals import row_count
from flightlens.operators.align import surrounding_join
from flightlens.operators.median import exact_median
from flightlens.operators.runs import aggregate_runs
from flightlens.operators.series import rotate, deduplicate_samples
from flightlens.operators.slices import BY_DRONE, has_skewed_slice
from flightlens.operators.windows import DRONE_WINDOW, WINDOW, tumble
from flightlens.plans.crowding import is_skewed
from flightlens.plans.joins import lookup_join
from flightlens.schemas import ANGLES, AXES, MOUNT_ANGLES, SAMPLE_ID

ROTOR_FREQUENCIES_HZ = tuple(half_hertz / 2 for half_hertz in range(2, 21))


def rotate_to_airframe(accelerations: DataFrame, drones: DataFrame) -> DataFrame:
    """Rotate accelerations from sensor axes to airframe axes. Null or non-finite mount angles default to 0."""
    joined = lookup_join(
        accelerations, drones.select("drone_id", *MOUNT_ANGLES), BY_DRONE, "left"
    )
    angles = (
        F.when(is_finite(angle), F.col(angle)).otherwise(0.0) for angle in MOUNT_ANGLES
    )
    return rotate(joined, *angles, prefix="frame_").select(
        *SAMPLE_ID, *(f"frame_{axis}" for axis in AXES)
    )


def stuck_runs(
    series: DataFrame,
    value_cols: Sequence[str] = AXES,
    max_gap_ms: int = 1000,
    min_duration_ms: int = 1000,
) -> DataFrame:
    """Find runs of identical readings that last at least ``min_duration_ms`` with no gap over ``max_gap_ms``."""

    def continues_run(previous: Column, current: Column) -> Column:
        is_unchanged = all_of(
            previous[col_name] == current[col_name] for col_name in value_cols
        )
        return is_unchanged & (
            elapsed(previous["ts_ms"], current["ts_ms"]) <= max_gap_ms
        )

    runs = aggregate_runs(
        deduplicate_samples(series.select(*SAMPLE_ID, *value_cols)),
        value_cols,
        continues_run,
        totals={"n_samples": row_count()},
        keep=elapsed("first.ts_ms", "last.ts_ms") >= min_duration_ms,
        crowded=has_skewed_slice(series),
    )
    return runs.select(
        "drone_id",
        F.col("first.ts_ms").alias("start_ms"),
        F.col("last.ts_ms").alias("end_ms"),
        "n_samples",
        *(f"first.{col_name}" for col_name in value_cols),
    )


def gyro_bias(
    gyroscope: DataFrame, attitudes: DataFrame, max_gap_ms: int = 500
) -> DataFrame:
    """Estimate bias per drone and axis as the median of the gyroscope rate minus the attitude-derived rate."""
    gap = elapsed("before.ts_ms", "after.ts_ms")

    def compute_residual(angle: str) -> Column:
        angle_delta = wrap_angle(F.col("after")[angle] - F.col("before")[angle])
        return (F.col(f"{angle}_rate") - angle_delta / (gap / SECOND_MS)).alias(angle)

    residuals = (
        surrounding_join(gyroscope, attitudes, max_gap_ms)
        .where(gap <= max_gap_ms)
        .select("drone_id", *map(compute_residual, ANGLES))
        .unpivot("drone_id", list(ANGLES), "axis", "residual")
    )
    return exact_median(residuals, ["drone_id", "axis"], "residual").withColumnRenamed(
        "median", "bias"
    )


def vibration_spectrum(
    accelerations: DataFrame,
    frequencies_hz: Sequence[float] = ROTOR_FREQUENCIES_HZ,
    window_ms: int = 2000,
    min_samples: int = 32,
) -> DataFrame:
    """Return the dominant vertical vibration frequency per window, breaking ties by lowest frequency.

    Samples are unevenly spaced, so the Fourier sums use their actual timestamps. The window mean is
    removed from the sums afterwards, so the whole transform needs only one aggregation.
    """
    z = F.col("z")
    seconds = (F.col("ts_ms") - F.col(WINDOW)) / SECOND_MS
    phase = 2 * math.pi * F.col("hz") * seconds

    def centred_sum(basis: Column) -> Column:
        return F.sum(z * basis) - F.avg(z) * F.sum(basis)

    amplitude = (
        2 * F.hypot(centred_sum(F.cos(phase)), centred_sum(F.sin(phase))) / F.count("*")
    )
    windowed = tumble(accelerations.select("drone_id", "ts_ms", "z"), window_ms)
    if not is_skewed(DRONE_WINDOW, windowed):
        # Without skew, a window's raw samples are smaller than its partial aggregates, so shuffle the samples.
        windowed = windowed.repartition(*DRONE_WINDOW)
    spectra = (
        windowed.withColumn(
            "hz", F.explode(F.array(*(F.lit(float(hz)) for hz in frequencies_hz)))
        )
        .groupBy(*DRONE_WINDOW, "hz")
        .agg(
            F.count("*").alias("n_samples"),
            (F.min(z) < F.max(z)).alias("varies"),
            amplitude.alias("amplitude"),
        )
        .where((F.col("n_samples") >= min_samples) & F.col("varies"))
        .groupBy(*DRONE_WINDOW, "n_samples")
        .agg(
            F.collect_list(F.struct("hz", "amplitude")).alias("lines"),
            F.max("amplitude").alias("largest"),
        )
    )
    peak = F.array_min(
        F.filter(
            "lines",
            lambda freq_bin: F.col("largest") - freq_bin["amplitude"] <= TIE_TOLERANCE,
        )
    )
    return spectra.select(
        *DRONE_WINDOW,
        "n_samples",
        peak["hz"].alias("peak_hz"),
        peak["amplitude"].alias("amplitude"),
    )


def load_quantiles(
    accelerations: DataFrame, drones: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate acceleration magnitude quantiles per drone model and fleet-wide, with rank error ``1 / accuracy``."""
    loads = accelerations.select("drone_id", Vector.of().length().alias("load"))
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx("load", list(probabilities.values()), accuracy)
    return (
        lookup_join(loads, drones.select("drone_id", "model"), BY_DRONE, "left")
        .rollup("model")
        .agg(
            F.when(F.grouping("model") == 1, "fleet").otherwise("model").alias("level"),
            F.count("*").alias("n_samples"),
            F.max("load").alias("max_load"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
        .select("level", "model", "n_samples", "max_load", *probabilities)
    )
