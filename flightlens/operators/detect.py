"""Bump detectors over one axis of a series."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_to
from flightlens.operators.align import Tail, to_earth_frame
from flightlens.operators.median import exact_median
from flightlens.operators.series import axis_series
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import DRONE_WINDOW, WINDOW, sample_sd, tumble
from flightlens.plans.crowding import apply_skew_aware_plan
from flightlens.plans.joins import dealt_join, lookup_join
from flightlens.plans.staging import materialize


@dataclass(frozen=True)
class OutlierRule:
    """Thresholds for flagging values far from the mean of a window with at least two samples.

    The distance must reach both ``ratio`` times the absolute mean and ``deviations`` sample standard
    deviations. The tested value is included in both statistics, so a window needs nine samples to
    flag an outlier at 2.5 deviations.
    """

    window_ms: int = 2000
    ratio: float = 0.0
    deviations: float = 1.8

    def flags(self, value: Column, mean: Column, sd: Column) -> Column:
        """Check whether the value is an outlier. Single-sample windows (null ``sd``) are never flagged."""
        threshold = F.greatest(self.ratio * F.abs(mean), self.deviations * sd)
        return sd.isNotNull() & (F.abs(value - mean) >= threshold)

    def fires(
        self, min_value: Column, max_value: Column, mean: Column, sd: Column
    ) -> Column:
        """Check whether a window contains an outlier, using only its aggregates."""
        return self.flags(min_value, mean, sd) | self.flags(max_value, mean, sd)


# Tuned settings. Vertical acceleration at rest is about -9.8 m/s^2, so values inside the band are bumps.
BAND = (-5.0, 5.0)
DEFAULT_RULE = OutlierRule()
RAW_ALERT_RULE = OutlierRule(window_ms=2000, ratio=5.0, deviations=1.0)
EARTH_FRAME_ALERT_RULE = OutlierRule(window_ms=5000, ratio=0.75, deviations=2.5)
BUMP_RULE = OutlierRule(window_ms=2000, ratio=0.75, deviations=2.5)
PEAK_BUCKET_MS = 2000

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
MAD_TO_SD = 1.4826


def band_bumps(
    series: DataFrame, value: str = "z", band: tuple[float, float] = BAND
) -> DataFrame:
    """Return samples whose value is within the band (inclusive). Supports batch and streaming input."""
    return series.where(F.col(value).between(*band))


def _outlier_window_stats(
    windows: GroupedData, value: str, rule: OutlierRule, *extra_aggs: Column
) -> DataFrame:
    """Return the ``mean`` and ``sd`` of windows that contain an outlier, using only a grouped aggregation."""
    mean, sd = F.avg(value), sample_sd(value)
    has_outlier = rule.fires(F.min(value), F.max(value), mean, sd)
    return (
        windows.agg(
            mean.alias("mean"), sd.alias("sd"), *extra_aggs, has_outlier.alias("_fires")
        )
        .where("_fires")
        .drop("_fires")
    )


def _windowed_outliers(
    windowed: DataFrame, value: str, rule: OutlierRule, crowded: bool
) -> DataFrame:
    if crowded:
        window_stats = _outlier_window_stats(
            windowed.groupBy(*DRONE_WINDOW), value, rule
        )
        with_stats = lookup_join(
            windowed, materialize(window_stats, "windows"), DRONE_WINDOW
        )
    else:
        window = Window.partitionBy(*DRONE_WINDOW)
        with_stats = windowed.withColumns(
            {"mean": F.avg(value).over(window), "sd": F.stddev_samp(value).over(window)}
        )
    return with_stats.where(rule.flags(F.col(value), F.col("mean"), F.col("sd")))


def detect_outliers(
    series: DataFrame, value: str = "z", rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Return the outliers per drone and window, with ``window_start``, ``mean`` and ``sd``."""
    build_plan = partial(_windowed_outliers, value=value, rule=rule)
    return apply_skew_aware_plan(
        build_plan, DRONE_WINDOW, tumble(series, rule.window_ms)
    )


def detect_pooled_outliers(
    windowed: DataFrame, value: str = "z", rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Return the outliers in a windowed series relative to fleet-wide statistics for each window.

    A window contains every active drone, so its statistics are aggregated and joined back across multiple tasks.
    """
    fleet_stats = _outlier_window_stats(
        windowed.groupBy(WINDOW),
        value,
        rule,
        F.count_distinct("drone_id").alias("n_drones"),
    )
    return dealt_join(windowed, fleet_stats, [WINDOW]).where(
        rule.flags(F.col(value), F.col("mean"), F.col("sd"))
    )


def detect_robust_outliers(
    series: DataFrame, value: str = "z", rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Detect outliers using each window's ``median`` and median absolute deviation (``mad``).

    Unlike the mean and standard deviation, these are robust to the spike itself, so the test works
    with as few as three samples and is not masked by a larger spike.
    """

    def with_median(
        df: DataFrame, input_col: str, output_col: str, crowded: bool
    ) -> DataFrame:
        if crowded:
            medians = exact_median(df, DRONE_WINDOW, input_col).withColumnRenamed(
                "median", output_col
            )
            return lookup_join(
                df.drop("n_samples"), materialize(medians, output_col), DRONE_WINDOW
            )
        window = Window.partitionBy(*DRONE_WINDOW)
        return df.withColumns(
            {
                output_col: F.median(input_col).over(window),
                "n_samples": F.count("*").over(window),
            }
        )

    def build_plan(windowed: DataFrame, crowded: bool) -> DataFrame:
        distance = F.abs(F.col(value) - F.col("median"))
        threshold = F.greatest(
            rule.ratio * F.abs("median"), rule.deviations * MAD_TO_SD * F.col("mad")
        )
        with_distance = with_median(windowed, value, "median", crowded).withColumn(
            "distance", distance
        )
        outliers = with_median(with_distance, "distance", "mad", crowded).where(
            (F.col("n_samples") >= 3) & (distance > threshold)
        )
        return outliers.select(*windowed.columns, "median", "mad")

    return apply_skew_aware_plan(
        build_plan, DRONE_WINDOW, tumble(series, rule.window_ms)
    )


def detect_earth_frame_peaks(
    accelerations: DataFrame,
    attitudes: DataFrame,
    rule: OutlierRule = EARTH_FRAME_ALERT_RULE,
    *,
    tail: Tail = "nearest",
) -> DataFrame:
    """Detect outliers in earth-frame vertical acceleration (``axis_accel``) to separate bumps from tilt.

    The attitude join and the outlier test use the same windows, so they share one shuffle and one sort.
    """

    def build_plan(*windowed: DataFrame, crowded: bool) -> DataFrame:
        earth_frame = to_earth_frame(*windowed, tail=tail, crowded=crowded)
        return axis_series(
            _windowed_outliers(earth_frame, "z", rule, crowded), "z", "axis_accel"
        )

    sensors = tumble(accelerations, rule.window_ms), tumble(attitudes, rule.window_ms)
    return apply_skew_aware_plan(build_plan, DRONE_WINDOW, *sensors)


def max_by_magnitude(value: str, *extra_cols: str) -> Column:
    """Aggregate to the sample with the largest absolute value, as a struct that keeps its sign.

    Ties are broken by earliest timestamp, then lowest ``seq``. Partial results can be merged with ``min``.
    """
    return F.min(magnitude_sort_key(value, *extra_cols))


def magnitude_sort_key(value: str, *extra_cols: str) -> Column:
    """Build a struct that sorts samples by descending absolute value."""
    return F.struct(
        (-F.abs(value)).alias("weakness"), "ts_ms", "seq", value, *extra_cols
    )


def strongest_peaks(
    peaks: DataFrame,
    value: str = "axis_accel",
    bucket_ms: int = PEAK_BUCKET_MS,
    by: Sequence[str] = BY_DRONE,
) -> DataFrame:
    """Return the largest-magnitude peak and the peak count (``n_peaks``) per key and time bucket.

    Add ``window_start`` to ``by`` to report a bucket once for each detection window that it spans.
    """
    buckets = peaks.groupBy(*by, floor_to("ts_ms", bucket_ms).alias("bucket_start"))
    bucket_peaks = buckets.agg(
        F.count("*").alias("n_peaks"), max_by_magnitude(value).alias("peak")
    )
    return bucket_peaks.select(
        *by, "bucket_start", "n_peaks", "peak.seq", "peak.ts_ms", f"peak.{value}"
    )
