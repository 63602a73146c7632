"""Utilities for tuning a DataFrame's query plan and parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression exactly once per row.

    Predicate pushdown inlines a projected expression into downstream filters, which would parse a
    JSON line once per condition. A single-element ``explode`` prevents the inlining, while filters
    on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a file scan has fewer partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition round-robin into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an underpartitioned file scan before CPU-heavy work. Inputs with enough splits are not shuffled."""
    return repartition_to_cores(df) if is_underpartitioned(df) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure.

    The threads inherit the caller's job group, so stopping a streaming query cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
