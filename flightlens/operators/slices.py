"""Order-dependent operations that avoid sending all of a drone's rows to one task.

Partitioning by drone alone would put the busiest drone's entire history in a single task, so these
operators partition by drone and *time slice*. Rows near a slice boundary are replicated into the
adjacent slice as *halo rows*, so that each row has the same neighbours as in a full sort.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTE_MS, elapsed, floor_to, intervals_around
from flightlens.functions.totals import MergeableAggregate, build_row_aggregates
from flightlens.plans.crowding import is_skewed, apply_skew_aware_plan
from flightlens.plans.joins import lookup_join
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import materialize

SLICE = "_slice"
IS_HALO = "_guest"
BY_DRONE = ("drone_id",)
LONG_SLICE_MS = 10 * MINUTE_MS


def slice_length(reach_ms: int) -> int:
    """Return a slice length for which halo rows from one side add at most 10% to the shuffle."""
    return max(MINUTE_MS, 10 * reach_ms)


def assign_slices(
    df: DataFrame, slice_ms: int, *, before_ms: int = 0, after_ms: int = 0
) -> DataFrame:
    """Assign each row to its slice and add halo copies to other slices within ``before_ms`` or ``after_ms`` of it."""
    primary_slice = floor_to("ts_ms", slice_ms)
    if not before_ms and not after_ms:
        return df.withColumns({SLICE: primary_slice, IS_HALO: F.lit(False)})
    exploded_df = df.withColumn(
        SLICE, F.explode(intervals_around("ts_ms", slice_ms, before_ms, after_ms))
    )
    return exploded_df.withColumn(IS_HALO, F.col(SLICE) != primary_slice)


def has_skewed_slice(
    df: DataFrame, slice_ms: int = LONG_SLICE_MS, by: Sequence[str] = BY_DRONE
) -> bool:
    """Return whether any key has a slice too large for one task. See ``plans.crowding``."""
    return is_skewed([*by, SLICE], assign_slices(df, slice_ms))


def assign_ordered_slices(
    df: DataFrame, slice_ms: int, crowded: bool, by: Sequence[str] = BY_DRONE
) -> DataFrame:
    """Assign each row to a slice so that, within a key, slice order follows ``ts_ms`` and ``seq``.

    If ``crowded``, skewed slices are split further by range partitioning their rows into equal-sized
    ranges. A materialized row ID breaks ties, so even duplicate rows are spread across partitions.
    """
    sliced_df = df.withColumn(SLICE, floor_to("ts_ms", slice_ms))
    if not crowded:
        return sliced_df

    def with_range_id(subset_df: DataFrame, range_id: Column) -> DataFrame:
        return subset_df.withColumn(
            SLICE, F.struct(F.col(SLICE).alias("start"), range_id.alias("range"))
        )

    def build_plan(subset_df: DataFrame, crowded: bool) -> DataFrame:
        if not crowded:
            return with_range_id(subset_df, F.lit(0))
        numbered_df = materialize(
            subset_df.withColumn("_number", F.monotonically_increasing_id()), "numbered"
        )
        spark = df.sparkSession
        n_ranges = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        repartitioned_df = numbered_df.repartitionByRange(
            n_ranges, *by, "ts_ms", "seq", "_number"
        ).drop("_number")
        return materialize(
            with_range_id(repartitioned_df, F.spark_partition_id()), "slices"
        )

    return apply_skew_aware_plan(build_plan, [*by, SLICE], sliced_df)


def _with_predecessor_halo(
    sliced_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add one halo row to each slice: the last row of the nearest earlier slice, regardless of the time gap."""
    last_rows_df = sliced_df.groupBy(*by, SLICE).agg(
        F.max(F.struct(*columns)).alias("last")
    )
    next_slice = F.lead(SLICE).over(Window.partitionBy(*by).orderBy(SLICE))
    halo_df = last_rows_df.select(
        *by, "last.*", next_slice.alias(SLICE), F.lit(True).alias(IS_HALO)
    )
    return union_all(
        [
            sliced_df.withColumn(IS_HALO, F.lit(False)),
            halo_df.where(F.col(SLICE).isNotNull()),
        ]
    )


def with_previous(
    df: DataFrame,
    value_cols: Sequence[str] = (),
    *,
    by: Sequence[str] = BY_DRONE,
    ties: Sequence[str] = ("seq",),
    reach_ms: int | None = None,
    crowded: bool | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the ``ts_ms``, ``ties`` and ``value_cols`` of the key's preceding row, or null.

    Rows are ordered by ``ts_ms``, with ``ties`` as tiebreakers. A preceding row more than ``reach_ms``
    earlier is ignored. Without ``reach_ms``, the lookback is unbounded at the cost of a second scan.
    Pass ``crowded`` to skip the ``has_skewed_slice`` check when its result is already known.
    """
    columns = ["ts_ms", *ties, *value_cols]
    slice_ms = LONG_SLICE_MS if reach_ms is None else slice_length(reach_ms)
    if crowded is None:
        crowded = has_skewed_slice(df, slice_ms, by)
    if reach_ms is None or crowded:
        sliced_df = _with_predecessor_halo(
            assign_ordered_slices(df, slice_ms, crowded, by), columns, by
        )
    else:
        sliced_df = assign_slices(df, slice_ms, after_ms=reach_ms)

    window = Window.partitionBy(*by, SLICE).orderBy("ts_ms", *ties, F.desc(IS_HALO))
    lagged_df = sliced_df.withColumn("previous", F.lag(F.struct(*columns)).over(window))
    if reach_ms is not None:
        within_lookback = elapsed("previous.ts_ms", "ts_ms") <= reach_ms
        lagged_df = lagged_df.withColumn(
            "previous", F.when(within_lookback, F.col("previous"))
        )
    return lagged_df.where(~F.col(IS_HALO)).drop(SLICE, IS_HALO)


def with_trailing_totals(
    probes: DataFrame,
    df: DataFrame,
    totals: Mapping[str, MergeableAggregate],
    window_ms: int,
) -> DataFrame:
    """Add rolling aggregates of the drone's rows over the ``window_ms`` up to each probe, or null if there are none.

    A sliding window frame would be recomputed for every row. With slices as long as the window, each
    probe's range is a suffix of one slice plus a prefix of the next, and both are running aggregates.
    """
    merge_fns = {
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
        F.min: F.least,
        F.max: F.greatest,
    }
    slice_window = Window.partitionBy("drone_id", SLICE)
    offset = F.pmod("ts_ms", F.lit(window_ms))

    def build_trailing_agg(name: str, agg_fn: Callable[[Column], Column]) -> Column:
        suffix_agg = agg_fn(F.when(F.col(IS_HALO), F.col(name))).over(
            slice_window.orderBy(offset.desc())
        )
        prefix_agg = agg_fn(F.when(~F.col(IS_HALO), F.col(name))).over(
            slice_window.orderBy(offset)
        )
        return merge_fns[agg_fn](suffix_agg, prefix_agg)

    def add_aggregates(probes_df: DataFrame, partials_df: DataFrame) -> DataFrame:
        timeline_df = union_all(
            [probes_df.withColumn("_probe", F.lit(True)), partials_df]
        )
        agg_cols = {
            name: build_trailing_agg(name, aggregate.combine)
            for name, aggregate in totals.items()
        }
        return (
            timeline_df.withColumns(agg_cols)
            .where("_probe")
            .select(*probes_df.columns, *totals)
        )

    def build_plan(
        probes_df: DataFrame, partials_df: DataFrame, crowded: bool
    ) -> DataFrame:
        if not crowded:
            return add_aggregates(probes_df, partials_df)
        join_keys = ["drone_id", SLICE, "ts_ms"]
        aggregates_df = materialize(
            add_aggregates(probes_df.select(join_keys).distinct(), partials_df),
            "totals",
        )
        return lookup_join(probes_df, aggregates_df, join_keys)

    per_timestamp_df = assign_slices(
        df.groupBy("drone_id", "ts_ms").agg(*build_row_aggregates(totals)),
        window_ms,
        after_ms=window_ms,
    )
    sliced_df = assign_slices(probes, window_ms).drop(IS_HALO)
    result_df = apply_skew_aware_plan(
        build_plan,
        ["drone_id", SLICE],
        sliced_df,
        per_timestamp_df,
        measured=[sliced_df],
    )
    return result_df.select(*probes.columns, *totals)
