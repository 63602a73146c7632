"""Sessionize each key's rows into runs of any length and aggregate each run.

Rows are first reduced to partial aggregates that each lie within one time slice. Only these partials,
a few per slice, are then sorted per key and merged, so raw rows are processed one slice at a time.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.clock import elapsed, floor_to
from flightlens.functions.columns import is_true
from flightlens.functions.totals import (
    MergeableAggregate,
    merge_partial_aggregates,
    build_row_aggregates,
)
from flightlens.operators.slices import (
    BY_DRONE,
    LONG_SLICE_MS,
    SLICE,
    has_skewed_slice,
    assign_ordered_slices,
)
from flightlens.schemas import FLIGHT_GAP_MS


def _assign_run_ids(
    df: DataFrame, continues_run: Column, window: WindowSpec, output_col: str
) -> DataFrame:
    """Number the runs in an ordered partition, starting a new run wherever ``continues_run`` is false or null."""
    flagged_df = df.withColumn("_starts", (~is_true(continues_run)).cast("int"))
    return flagged_df.withColumn(
        output_col,
        F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def aggregate_spans(
    df: DataFrame, totals: Mapping[str, MergeableAggregate], gap_ms: int = FLIGHT_GAP_MS
) -> DataFrame:
    """Aggregate each drone's rows per ``gap_ms`` slice, which is too short to contain a gap between flights."""
    grouped = df.groupBy("drone_id", floor_to("ts_ms", gap_ms).alias(SLICE))
    return grouped.agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        *build_row_aggregates(totals),
    ).drop(SLICE)


def merge_spans(
    spans: DataFrame,
    totals: Mapping[str, MergeableAggregate],
    gap_ms: int = FLIGHT_GAP_MS,
) -> DataFrame:
    """Merge each drone's spans that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy("drone_id").orderBy("start_ms", "end_ms")
    previous_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _assign_run_ids(
            spans, elapsed(previous_max_end, "start_ms") <= gap_ms, window, "_flight"
        )
        .groupBy("drone_id", "_flight")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *merge_partial_aggregates(totals),
        )
        .drop("_flight")
    )


def sessionize_flights(
    df: DataFrame, totals: Mapping[str, MergeableAggregate], gap_ms: int = FLIGHT_GAP_MS
) -> DataFrame:
    """Return ``start_ms``, ``end_ms`` and the aggregates for each flight. A gap over ``gap_ms`` ends a flight."""
    return merge_spans(aggregate_spans(df, totals, gap_ms), totals, gap_ms)


def aggregate_runs(
    df: DataFrame,
    value_cols: Sequence[str],
    continues_run: Callable[[Column, Column], Column],
    *,
    by: Sequence[str] = BY_DRONE,
    totals: Mapping[str, MergeableAggregate] | None = None,
    keep: Column | None = None,
    slice_ms: int = LONG_SLICE_MS,
    crowded: bool | None = None,
) -> DataFrame:
    """Return one row per maximal run in which ``continues_run(previous, current)`` holds for all adjacent rows.

    Rows are ordered by ``ts_ms``, then ``seq``, and represented as structs of those columns and ``value_cols``.
    Each run has its key, its ``first`` and ``last`` rows, the key's ``following`` row if any, and the
    aggregates in ``totals``. ``keep`` filters runs on their first row, last row and aggregates; runs that
    cannot extend into another slice are filtered before the second shuffle. Pass ``crowded`` to skip the
    ``has_skewed_slice`` check.
    """
    if crowded is None:
        crowded = has_skewed_slice(df, slice_ms, by)
    keep = F.lit(True) if keep is None else keep
    totals = {
        "first": MergeableAggregate(F.min, "_row"),
        "last": MergeableAggregate(F.max, "_row"),
        "_next": MergeableAggregate(F.max, "_next"),
        "_at_end": MergeableAggregate(F.max, F.col("_next").isNull()),
        **(totals or {}),
    }

    slice_window = Window.partitionBy(*by, SLICE).orderBy("ts_ms", "seq")
    sliced_df = assign_ordered_slices(df, slice_ms, crowded, by).withColumn(
        "_row", F.struct("ts_ms", "seq", *value_cols)
    )
    lag_lead_df = sliced_df.withColumns(
        {
            "_previous": F.lag("_row").over(slice_window),
            "_next": F.lead("_row").over(slice_window),
        }
    )
    numbered_df = _assign_run_ids(
        lag_lead_df,
        continues_run(F.col("_previous"), F.col("_row")),
        slice_window,
        "_piece",
    )
    partials_df = numbered_df.groupBy(*by, SLICE, "_piece").agg(
        *build_row_aggregates(totals)
    )

    # Only a slice's first and last partial runs can belong to a longer run, so they share one window
    # partition per key (null ``_lane``). Interior runs are complete and each get their own partition.
    is_first = F.col("_piece") == 1
    is_boundary = is_first | F.col("_at_end")
    merge_window = Window.partitionBy(*by, "_lane").orderBy(SLICE, "_piece")
    keyed_df = partials_df.where(is_boundary | keep).withColumn(
        "_lane", F.when(~is_boundary, F.struct(SLICE, "_piece"))
    )
    lag_lead_df = keyed_df.withColumns(
        {
            "_previous": F.lag("last").over(merge_window),
            "following": F.when(
                F.col("_at_end"), F.lead("first").over(merge_window)
            ).otherwise(F.col("_next")),
        }
    )
    return (
        _assign_run_ids(
            lag_lead_df,
            is_first & continues_run(F.col("_previous"), F.col("first")),
            merge_window,
            "_run",
        )
        .groupBy(*by, "_lane", "_run")
        .agg(
            *merge_partial_aggregates(totals),
            F.max_by("following", F.struct(SLICE, "_piece")).alias("following"),
        )
        .where(keep)
        .drop("_lane", "_run", "_next", "_at_end")
    )
