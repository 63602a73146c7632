"""Cluster flight regimes, from hovering to aggressive, using k-means on per-window RMS tilt."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import sum_of
from flightlens.operators.windows import DRONE_WINDOW, tumble
from flightlens.plans.staging import cached, materialize

Centroid = tuple[float, float]
FEATURE_COLUMNS = ("rms_roll", "rms_pitch")


def compute_rms_tilt(
    attitudes: DataFrame, window_ms: int = 2000, min_samples: int = 5
) -> DataFrame:
    """Compute RMS roll and pitch for each drone and window with at least ``min_samples`` samples."""
    rms_columns = (
        F.sqrt(F.avg(F.col(angle) * F.col(angle))).alias(f"rms_{angle}")
        for angle in ("roll", "pitch")
    )
    windows = (
        tumble(attitudes, window_ms)
        .groupBy(*DRONE_WINDOW)
        .agg(F.count("*").alias("n_samples"), *rms_columns)
    )
    return windows.where(F.col("n_samples") >= min_samples).drop("n_samples")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a point's nearest centroid as a struct of ``distance``, index (``regime``) and coordinates."""
    candidates = (
        F.struct(
            F.hypot(F.col("rms_roll") - roll, F.col("rms_pitch") - pitch).alias(
                "distance"
            ),
            F.lit(regime).alias("regime"),
            F.lit(roll).alias("centre_roll"),
            F.lit(pitch).alias("centre_pitch"),
        )
        for regime, (roll, pitch) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _compute_centroids(points: DataFrame, group: Column, k: int) -> list[Centroid]:
    """Compute ``k`` cluster means, reseeding each empty cluster with the point farthest from any centroid."""
    cluster_means = (
        points.groupBy(group.alias("group")).agg(*map(F.avg, FEATURE_COLUMNS)).collect()
    )
    centroids = [(roll, pitch) for _, roll, pitch in sorted(cluster_means)]
    while len(centroids) < k:
        farthest = points.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], *FEATURE_COLUMNS))
        ).first()[0]
        centroids.append((farthest["rms_roll"], farthest["rms_pitch"]))
    return centroids


def fit_centroids(
    points: DataFrame, k: int = 3, tolerance: float = 0.1
) -> list[Centroid]:
    """Run Lloyd's algorithm until all centroids move less than ``tolerance``; return them by ascending tilt.

    Initialization uses ``k`` quantile buckets of total tilt, so the result is deterministic and never worse
    than that baseline. Every iteration that moves a centroid lowers the squared error, ensuring convergence.
    """
    total_tilt = F.col("rms_roll") + F.col("rms_pitch")
    quantiles = points.agg(
        F.percentile_approx(total_tilt, [i / k for i in range(1, k + 1)])
    ).first()[0]
    if quantiles is None:
        return [(0.0, 0.0)] * k
    centroids = _compute_centroids(
        points, sum_of((total_tilt > quantile).cast("int") for quantile in quantiles), k
    )
    while True:
        new_centroids = _compute_centroids(
            points, _nearest_centroid(centroids)["regime"], k
        )
        if max(map(math.dist, centroids, new_centroids)) < tolerance:
            return sorted(centroids, key=sum)
        centroids = new_centroids


def assign_flight_regimes(attitudes: DataFrame, k: int = 3) -> DataFrame:
    """Label each window with its ``regime`` (0 has the lowest tilt) and that regime's centroid."""
    points = materialize(compute_rms_tilt(attitudes), "leans")
    with cached(points.select(*FEATURE_COLUMNS)) as features:
        centroids = fit_centroids(features, k)
    assigned = points.withColumn("nearest", _nearest_centroid(centroids))
    return assigned.select(
        *points.columns, "nearest.regime", "nearest.centre_roll", "nearest.centre_pitch"
    )
