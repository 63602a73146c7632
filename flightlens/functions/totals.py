"""Aggregates that support partial aggregation followed by a merge."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName


class MergeableAggregate(NamedTuple):
    """An aggregate whose function also merges partial results, such as ``sum``, ``min`` or ``max``."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return MergeableAggregate(F.sum, F.lit(1))


def build_row_aggregates(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build the expressions that aggregate raw input rows."""
    return [agg.combine(agg.value).alias(name) for name, agg in aggregates.items()]


def merge_partial_aggregates(
    aggregates: Mapping[str, MergeableAggregate],
) -> list[Column]:
    """Build the expressions that merge partial aggregates."""
    return [agg.combine(name).alias(name) for name, agg in aggregates.items()]
