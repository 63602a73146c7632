"""Reports on bumps detected in recorded acceleration data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.angles import tilt
from flightlens.functions.clock import HOUR_MS, elapsed, floor_to, utc_date
from flightlens.functions.totals import (
    MergeableAggregate,
    build_row_aggregates,
    row_count,
)
from flightlens.operators.align import range_join
from flightlens.operators.detect import (
    BUMP_RULE,
    PEAK_BUCKET_MS,
    RAW_ALERT_RULE,
    OutlierRule,
    band_bumps,
    magnitude_sort_key,
    detect_outliers,
    max_by_magnitude,
    detect_earth_frame_peaks,
)
from flightlens.operators.neighbours import find_cross_drone_neighbours
from flightlens.operators.runs import aggregate_runs
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import DRONE_WINDOW, WINDOW, sample_sd, tumble
from flightlens.plans.joins import lookup_join
from flightlens.plans.shaping import union_all
from flightlens.schemas import AXES, SAMPLE_ID


def window_profiles(
    accelerations: DataFrame, window_ms: int = BUMP_RULE.window_ms
) -> DataFrame:
    """Compute ``n_samples`` and each axis's ``min_``, ``max_``, ``mean_`` and ``sd_`` per drone and window.

    This is a plain aggregation, so only one partial row per window is shuffled, and Spark computes
    only the statistics that are used.
    """
    stat_funcs = {"min": F.min, "max": F.max, "mean": F.avg, "sd": sample_sd}
    stat_columns = (
        func(axis).alias(f"{name}_{axis}")
        for name, func in stat_funcs.items()
        for axis in AXES
    )
    return (
        tumble(accelerations, window_ms)
        .groupBy(*DRONE_WINDOW)
        .agg(F.count("*").alias("n_samples"), *stat_columns)
    )


def has_bump(rule: OutlierRule = BUMP_RULE) -> Column:
    """Return whether a window's profile indicates a z-axis outlier."""
    return rule.fires(F.col("min_z"), F.col("max_z"), F.col("mean_z"), F.col("sd_z"))


def window_labels(
    reviews: DataFrame, window_ms: int = BUMP_RULE.window_ms
) -> DataFrame:
    """Return the latest non-null ``is_bump`` value per drone and window as ``label``."""
    labelled_reviews = tumble(reviews.where(F.col("is_bump").isNotNull()), window_ms)
    return labelled_reviews.groupBy(*DRONE_WINDOW).agg(
        F.max_by("is_bump", "review_id").alias("label")
    )


def strongest_bumps(
    accelerations: DataFrame, rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Return the bump with the largest ``|z|`` per drone and window."""
    strongest = (
        detect_outliers(accelerations, "z", rule)
        .groupBy(*DRONE_WINDOW)
        .agg(max_by_magnitude("z").alias("bump"))
    )
    return strongest.select("bump.seq", "drone_id", "bump.ts_ms", "bump.z", WINDOW)


def detector_agreement(
    accelerations: DataFrame, attitudes: DataFrame, bucket_ms: int = PEAK_BUCKET_MS
) -> DataFrame:
    """Count the samples flagged by each of the three detectors, per drone and bucket with any detection."""
    detections = {
        "n_band": band_bumps(accelerations),
        "n_outlier": detect_outliers(accelerations, "z", RAW_ALERT_RULE),
        "n_normalized": detect_earth_frame_peaks(accelerations, attitudes),
    }
    flagged = union_all(
        df.select("drone_id", "ts_ms", F.lit(name).alias("by"))
        for name, df in detections.items()
    )
    buckets = flagged.groupBy(
        "drone_id", floor_to("ts_ms", bucket_ms).alias("bucket_start")
    )
    return buckets.agg(
        *(F.count_if(F.col("by") == name).alias(name) for name in detections)
    )


def detector_sweep(
    accelerations: DataFrame,
    reviews: DataFrame,
    ratios: Sequence[float] = (0.0, 0.75, 5.0),
    deviations: Sequence[float] = (1.0, 1.8, 2.5),
    window_ms: int = BUMP_RULE.window_ms,
) -> DataFrame:
    """Evaluate a grid of outlier parameters against the labelled windows in one pass."""

    def build_confusion_matrix(rule: OutlierRule) -> Column:
        predicted, actual = has_bump(rule), F.col("label")
        return F.struct(
            F.lit(float(rule.ratio)).alias("ratio"),
            F.lit(float(rule.deviations)).alias("deviations"),
            F.count_if(predicted & actual).alias("true_pos"),
            F.count_if(predicted & ~actual).alias("false_pos"),
            F.count_if(~predicted & actual).alias("false_neg"),
            F.count_if(~predicted & ~actual).alias("true_neg"),
        )

    profiles = window_profiles(accelerations, window_ms).where(F.col("n_samples") >= 2)
    labelled = profiles.join(window_labels(reviews, window_ms), list(DRONE_WINDOW))
    grid = F.array(
        *(
            build_confusion_matrix(OutlierRule(window_ms, *params))
            for params in product(ratios, deviations)
        )
    )
    true_pos = F.col("true_pos")
    return (
        labelled.agg(grid.alias("grid"))
        .select(F.inline("grid"))
        .withColumn(
            "hit_precision", F.try_divide(true_pos, true_pos + F.col("false_pos"))
        )
        .withColumn("hit_recall", F.try_divide(true_pos, true_pos + F.col("false_neg")))
    )


def bump_episodes(
    accelerations: DataFrame, gap_ms: int = 2000, rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Sessionize each drone's bumps at most ``gap_ms`` apart into episodes, reporting the peak of each."""
    aggregates = {
        "n_bumps": row_count(),
        "peak": MergeableAggregate(F.min, magnitude_sort_key("z")),
    }
    # Pre-aggregating to at most one row per millisecond rules out skewed slices.
    per_timestamp = (
        detect_outliers(accelerations, "z", rule)
        .groupBy(*DRONE_WINDOW, "ts_ms")
        .agg(*build_row_aggregates(aggregates))
    )
    episodes = aggregate_runs(
        per_timestamp.withColumn("seq", F.col("peak.seq")),
        [],
        lambda previous, current: elapsed(previous["ts_ms"], current["ts_ms"])
        <= gap_ms,
        totals={
            name: MergeableAggregate(aggregate.combine, name)
            for name, aggregate in aggregates.items()
        },
        crowded=False,
    )
    return episodes.select(
        "drone_id",
        F.col("first.ts_ms").alias("start_ms"),
        F.col("last.ts_ms").alias("end_ms"),
        "n_bumps",
        F.col("peak.ts_ms").alias("peak_ms"),
        F.col("peak.z").alias("peak_z"),
    )


def flight_conditions(
    attitudes: DataFrame, battery: DataFrame, barometer: DataFrame
) -> DataFrame:
    """Union ``tilt``, ``instant_voltage`` and ``altitude`` samples, dropping invalid zero voltages and altitudes."""
    return union_all(
        [
            attitudes.select(*SAMPLE_ID, tilt().alias("tilt")),
            battery.where(F.col("instant_voltage") != 0).select(
                *SAMPLE_ID, "instant_voltage"
            ),
            barometer.where(F.col("altitude") != 0).select(*SAMPLE_ID, "altitude"),
        ]
    )


def bump_context(
    accelerations: DataFrame, conditions: DataFrame, margin_ms: int = 1000
) -> DataFrame:
    """Summarize ``flight_conditions`` within ``margin_ms`` before and after each window's strongest bump."""
    bumps = strongest_bumps(accelerations).select(*SAMPLE_ID, "z")
    altitude_sample = F.when(
        F.col("other.altitude").isNotNull(),
        F.struct("other.ts_ms", "other.seq", "other.altitude"),
    )
    return (
        range_join(bumps, conditions, before_ms=margin_ms, after_ms=margin_ms)
        .groupBy("drone_id", "ts_ms", "z")
        .agg(
            F.max("other.tilt").alias("max_tilt"),
            F.min("other.instant_voltage").alias("min_voltage"),
            (
                F.max(altitude_sample)["altitude"] - F.min(altitude_sample)["altitude"]
            ).alias("altitude_change"),
        )
    )


def site_wide_bumps(
    accelerations: DataFrame, drones: DataFrame, rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Find windows where at least two, and at least half, of a site's active drones bump, likely due to wind."""
    active_windows = (
        tumble(accelerations, rule.window_ms).select(*DRONE_WINDOW).distinct()
    )
    windows = active_windows.join(
        strongest_bumps(accelerations, rule).select(*DRONE_WINDOW, "z"),
        list(DRONE_WINDOW),
        "left",
    )
    sites = drones.where(F.col("site").isNotNull()).select("drone_id", "site")
    bumped_drone_id = F.when(F.col("z").isNotNull(), F.col("drone_id"))
    return (
        lookup_join(windows, sites, BY_DRONE)
        .groupBy("site", WINDOW)
        .agg(
            F.count("*").alias("n_flying"),
            F.count("z").alias("n_bumped"),
            F.sort_array(F.collect_list(bumped_drone_id)).alias("drone_ids"),
            F.max(F.abs("z")).alias("max_abs_z"),
        )
        .where((F.col("n_bumped") >= 2) & (2 * F.col("n_bumped") >= F.col("n_flying")))
    )


def hardest_bumps(
    accelerations: DataFrame, drones: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` strongest bumps per site and UTC date. Each task shuffles only its local top rows."""
    site_bumps = lookup_join(
        strongest_bumps(accelerations),
        drones.select("drone_id", "site"),
        BY_DRONE,
        "left",
    )
    rank_window = Window.partitionBy("site", "event_date").orderBy(
        F.abs("z").desc(), "ts_ms", "seq"
    )
    return (
        site_bumps.withColumn("event_date", utc_date("ts_ms"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("site", "event_date", "place", "drone_id", "ts_ms", "z")
    )


def fleet_bump_rollup(
    accelerations: DataFrame, drones: DataFrame, rule: OutlierRule = BUMP_RULE
) -> DataFrame:
    """Compute bump windows per flight hour by site and model, with subtotals and a fleet total."""
    per_drone = (
        window_profiles(accelerations, rule.window_ms)
        .groupBy("drone_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(has_bump(rule)).alias("n_bump_windows"),
        )
    )
    levels = F.array(*map(F.lit, ("site_model", "site", "model", "fleet")))
    return (
        per_drone.join(drones.select("drone_id", "site", "model"), "drone_id", "left")
        .cube("site", "model")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.count("*").alias("n_drones"),
            F.sum("n_windows").alias("n_windows"),
            F.sum("n_bump_windows").alias("n_bump_windows"),
        )
        .select("level", "site", "model", "n_drones", "n_windows", "n_bump_windows")
        .withColumn(
            "bumps_per_hour",
            HOUR_MS / rule.window_ms * F.col("n_bump_windows") / F.col("n_windows"),
        )
    )


def similar_bumps(
    accelerations: DataFrame,
    k: int = 3,
    approx_factor: float = 1.1,
    rule: OutlierRule = BUMP_RULE,
) -> DataFrame:
    """Find each bump window's ``k`` approximate nearest neighbours among other drones' bump windows.

    The features are the min, max and mean of z and the standard deviations of x and y. Each distance
    is at most ``approx_factor`` times the distance an exact search would return at the same rank.
    """
    features = F.array("min_z", "max_z", "mean_z", "sd_x", "sd_y").alias("features")
    bump_windows = window_profiles(accelerations, rule.window_ms).where(has_bump(rule))
    matches = find_cross_drone_neighbours(
        bump_windows.select("drone_id", F.col(WINDOW).alias("point_id"), features),
        k,
        approx_factor,
    )
    return matches.withColumnsRenamed(
        {"point_id": WINDOW, "other_point_id": f"other_{WINDOW}"}
    )
