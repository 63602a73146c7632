"""Train a classifier on labelled windows to distinguish real impacts from gusts and manoeuvres."""

import sys

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.bumps import window_labels, window_profiles
from flightlens.models.holdout import is_held_out
from flightlens.operators.windows import DRONE_WINDOW, WINDOW
from flightlens.plans.staging import materialize

N_FEATURES = 5


def _build_features() -> Column:
    """Build features from each window's extremes and spread, to separate short, sharp impacts from smooth gusts.

    Log scaling lets a linear model learn ratios between them. Values that overflow are capped at the largest double.
    """

    def axis_range(axis: str) -> Column:
        return F.col(f"max_{axis}") - F.col(f"min_{axis}")

    peak_z = F.greatest(
        F.col("max_z") - F.col("mean_z"), F.col("mean_z") - F.col("min_z")
    )
    features = [
        axis_range("z"),
        peak_z,
        F.col("sd_z"),
        F.hypot(axis_range("x"), axis_range("y")),
        F.hypot("sd_x", "sd_y"),
    ]
    return F.array(
        *(F.log1p(F.least(feature, F.lit(sys.float_info.max))) for feature in features)
    )


def labelled_windows(accelerations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return windows of at least two samples with their features (``shape``), nullable ``label`` and ``held_out``."""
    windows = window_profiles(accelerations).where(F.col("n_samples") >= 2)
    return windows.join(window_labels(reviews), list(DRONE_WINDOW), "left").select(
        *DRONE_WINDOW,
        "label",
        is_held_out(WINDOW).alias("held_out"),
        _build_features().alias("shape"),
    )


def train(windows: DataFrame, model_path: str, regularization: float = 0.01) -> None:
    """Fit a logistic regression to the labelled windows that are not held out, and save it to a new directory.

    Two low-weight examples with all-zero features, one per class, keep the model defined when there
    are no labels yet or only one class is present.
    """
    examples = windows.where(F.col("label").isNotNull() & ~F.col("held_out")).select(
        F.col("label").cast("double"), "shape", F.lit(1.0).alias("weight")
    )
    prior = windows.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.array_repeat(F.lit(0.0), N_FEATURES), F.lit(0.01)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, tol=1e-4, family="binomial"
    )
    estimator.fit(
        examples.union(prior).withColumn("features", array_to_vector("shape"))
    ).save(model_path)


def score(windows: DataFrame, model_path: str) -> DataFrame:
    """Score windows with a saved model, replacing ``shape`` with ``score``, the predicted impact probability."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(windows.withColumn("features", array_to_vector("shape")))
    return scored.select(
        *windows.drop("shape").columns, vector_to_array("probability")[1].alias("score")
    )


def train_and_score(
    accelerations: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then reload it and score every window."""
    windows = materialize(labelled_windows(accelerations, reviews), "windows")
    train(windows, model_path)
    return score(windows, model_path)
