"""Score windows by how far their vibration deviates from the baseline for the drone's model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.bumps import window_profiles
from flightlens.functions.columns import sum_of
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import DRONE_WINDOW
from flightlens.plans.joins import lookup_join
from flightlens.plans.staging import materialize

FEATURES = ("sd_x", "sd_y", "sd_z", "mean_z")


def fit_gaussians(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], ridge: float
) -> DataFrame:
    """Fit a Gaussian per key, returning feature means ``mean_i`` and the covariance's Cholesky factor ``l_i_j``.

    ``ridge`` is added to each variance, which keeps the factor defined even for a single point.
    """
    lower_indices = [(i, j) for i in range(len(features)) for j in range(i + 1)]
    gaussians = points.groupBy(*keys).agg(
        *(F.avg(feature).alias(f"mean_{i}") for i, feature in enumerate(features)),
        *(
            F.covar_pop(features[i], features[j]).alias(f"l_{i}_{j}")
            for i, j in lower_indices
        ),
    )
    for i, j in lower_indices:
        residual = sum_of(
            [
                F.col(f"l_{i}_{j}"),
                *(-F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)),
            ]
        )
        entry = (
            F.sqrt(F.greatest(residual, F.lit(0.0)) + ridge)
            if i == j
            else residual / F.col(f"l_{j}_{j}")
        )
        gaussians = gaussians.withColumn(f"l_{i}_{j}", entry)
    return gaussians


def mahalanobis_scores(
    df: DataFrame, gaussians: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add ``score``, each row's squared Mahalanobis distance from its key's Gaussian (see ``fit_gaussians``)."""
    whitened = lookup_join(df, materialize(gaussians, "normals"), keys)
    for i, feature in enumerate(features):
        solved_terms = (-F.col(f"l_{i}_{k}") * F.col(f"white_{k}") for k in range(i))
        residual = sum_of([F.col(feature) - F.col(f"mean_{i}"), *solved_terms])
        whitened = whitened.withColumn(f"white_{i}", residual / F.col(f"l_{i}_{i}"))
    score = sum_of(
        F.col(f"white_{i}") * F.col(f"white_{i}") for i in range(len(features))
    )
    return whitened.select(*df.columns, score.alias("score"))


def window_anomaly_scores(
    accelerations: DataFrame,
    drones: DataFrame,
    min_samples: int = 9,
    ridge: float = 0.01,
) -> DataFrame:
    """Compute each window's ``score`` against all windows of the same drone model. Unknown models form one group."""
    profiles = (
        window_profiles(accelerations)
        .where(F.col("n_samples") >= min_samples)
        .select(*DRONE_WINDOW, *FEATURES)
    )
    windows = materialize(
        lookup_join(profiles, drones.select("drone_id", "model"), BY_DRONE, "left"),
        "windows",
    )
    gaussians = fit_gaussians(windows, ["model"], FEATURES, ridge)
    return mahalanobis_scores(windows, gaussians, ["model"], FEATURES).select(
        *DRONE_WINDOW, "model", "score"
    )
