"""Iterative calibration of each drone's accelerometer.

Each iteration joins one small state row per drone to the cached samples and aggregates map-side. This
avoids data skew: a drone with a large share of the samples is still spread across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.geometry import GRAVITY, Vector
from flightlens.operators.windows import sample_sd
from flightlens.plans.iteration import passes_over
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import cached, truncate_lineage
from flightlens.schemas import AXES

CALM_LOAD_RANGE = (8.81, 10.81)


def sigma_clipped_baseline(
    series: DataFrame, value: str = "z", n_sigma: float = 2.5, max_iter: int = 10
) -> DataFrame:
    """Compute each drone's mean and standard deviation with iterative sigma clipping.

    Each iteration permanently drops values more than ``n_sigma`` standard deviations from the current mean.
    A drone is skipped once it has no outliers left; ``n_rounds`` counts the iterations that dropped values.
    """
    value_col = F.col(value)

    def is_outlier(candidate: Column) -> Column:
        return (F.col("least") < F.col("greatest")) & (
            F.abs(candidate - F.col("mean")) > n_sigma * F.col("sd")
        )

    # The inliers always form a contiguous range, so their min and max identify the whole set.
    inlier_stats = [
        F.count("*").alias("n_kept"),
        F.avg(value_col).alias("mean"),
        sample_sd(value_col).alias("sd"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    ]
    has_outliers = is_outlier(F.col("least")) | is_outlier(F.col("greatest"))
    is_inlier = value_col.between(F.col("least"), F.col("greatest")) & ~is_outlier(
        value_col
    )

    with cached(series.select("seq", "drone_id", value)) as samples:
        states = [truncate_lineage(samples.groupBy("drone_id").agg(*inlier_stats))]
        with passes_over(samples, states[0]) as join_state:
            while (
                len(states) <= max_iter
                and not (active := states[-1].where(has_outliers)).isEmpty()
            ):
                states.append(
                    truncate_lineage(
                        join_state(active)
                        .where(is_inlier)
                        .groupBy("drone_id")
                        .agg(*inlier_stats)
                    )
                )

    final_stats = F.min_by(F.struct("mean", "sd"), "n_kept")
    return (
        union_all(states)
        .groupBy("drone_id")
        .agg(
            F.max("n_kept").alias("n_samples"),
            F.min("n_kept").alias("n_kept"),
            (F.count("*") - 1).cast("int").alias("n_rounds"),
            final_stats["mean"].alias("mean"),
            final_stats["sd"].alias("sd"),
        )
    )


def accelerometer_offsets(
    accelerations: DataFrame, n_iter: int = 10, min_samples: int = 20
) -> DataFrame:
    """Estimate each drone's accelerometer bias so that quasi-static samples measure 1 g in any orientation.

    Fits the centre of a sphere of radius g by fixed-point iteration from zero. Each iteration shifts
    every sample by g towards the previous centre and takes their mean as the new centre.
    """
    bias_cols = [f"bias_{axis}" for axis in AXES]
    centred = Vector.of(
        *(F.col(axis) - F.col(bias) for axis, bias in zip(AXES, bias_cols, strict=True))
    )
    distance = centred.length()
    radius = F.col("radius")
    updated_biases = [
        F.avg(
            F.col(axis)
            - F.when(radius > 0, GRAVITY * (component / radius)).otherwise(0.0)
        ).alias(bias)
        for axis, component, bias in zip(AXES, centred, bias_cols, strict=True)
    ]
    n_samples = F.count("*").alias("n_samples")
    rms_error = F.sqrt(F.avg((radius - GRAVITY) * (radius - GRAVITY))).alias(
        "rms_error"
    )
    is_static = Vector.of().length().between(*CALM_LOAD_RANGE)

    with cached(
        accelerations.where(is_static).select("seq", "drone_id", *AXES)
    ) as static_samples:
        eligible = (
            static_samples.groupBy("drone_id")
            .agg(n_samples)
            .where(F.col("n_samples") >= min_samples)
        )
        offsets = truncate_lineage(
            eligible.select("drone_id", *(F.lit(0.0).alias(bias) for bias in bias_cols))
        )
        with passes_over(static_samples, offsets) as join_state:
            for _ in range(n_iter):
                with_radius = join_state(offsets).withColumn("radius", distance)
                offsets = truncate_lineage(
                    with_radius.groupBy("drone_id").agg(*updated_biases)
                )
            with_radius = join_state(offsets).withColumn("radius", distance)
            fitted = with_radius.groupBy("drone_id", *bias_cols).agg(
                n_samples, rms_error
            )
            return truncate_lineage(
                fitted.select("drone_id", "n_samples", *bias_cols, "rms_error")
            )
