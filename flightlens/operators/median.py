"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans.joins import lookup_join
from flightlens.plans.staging import materialize


def exact_median(
    df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute ``n_samples`` and the exact ``median`` per key, averaging the middle two values for even counts.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    function first bounds the median with a quantile sketch. Values outside the bounds are only counted,
    so only the distinct values within them, about ``4 / accuracy`` of the group, are sorted.
    """
    non_null_df = materialize(
        df.select(*by, value).where(F.col(value).isNotNull()), "values"
    )
    margin = 2 / accuracy
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = materialize(
        non_null_df.groupBy(*by).agg(bounds[0].alias("_low"), bounds[1].alias("_high")),
        "brackets",
    )
    clamped = F.least(F.greatest(value, "_low"), "_high").alias(value)
    counts_df = (
        lookup_join(non_null_df, bounds_df, by)
        .groupBy(*by, clamped)
        .agg(F.count("*").alias("_count"))
    )

    window = Window.partitionBy(*by).orderBy(value)
    cumulative_df = counts_df.withColumns(
        {
            "_upto": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_total"), F.col(value)))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_total"), F.col(value)))
    return cumulative_df.groupBy(*by).agg(
        F.sum("_count").alias("n_samples"), (lower / 2 + upper / 2).alias("median")
    )
