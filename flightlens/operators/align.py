"""As-of joins that align two time series from the same drone.

Both sides are unioned into one timeline and sorted once, so a join costs one shuffle and time
linear in its input; each sample is compared with at most two neighbours. Timelines are partitioned
by drone and window (or time slice), which distributes even a single long flight across the cluster.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.angles import wrap_angle
from flightlens.functions.clock import elapsed, floor_to, intervals_around
from flightlens.functions.geometry import Vector
from flightlens.operators.series import latest_per_key
from flightlens.operators.slices import IS_HALO, SLICE, assign_slices, slice_length
from flightlens.operators.windows import WINDOW, tumble, value_columns
from flightlens.plans.crowding import is_skewed, apply_skew_aware_plan
from flightlens.plans.joins import lookup_join
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import materialize
from flightlens.schemas import ANGLES, SAMPLE_ID

Tail = Literal["nearest", "first"]

# Commanded and measured attitudes are paired inside windows of this length.
PAIRING_WINDOW_MS = 250


def _build_timeline(samples: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """Union two series that share the ``group`` column, packing ``right`` rows into the ``_other`` struct."""
    right_struct = F.struct(
        "ts_ms", "seq", *value_columns(right.drop(group, IS_HALO))
    ).alias("_other")
    return union_all([samples, right.select("drone_id", group, "ts_ms", right_struct)])


def _timeline_window(group: str) -> WindowSpec:
    """Return the timeline window spec. On timestamp ties, right-side rows sort first, by ascending ``seq``."""
    return Window.partitionBy("drone_id", group).orderBy(
        "ts_ms", F.col("_other").asc_nulls_last()
    )


def _last_other(group: str) -> Column:
    """Return the latest right-side row at or before the current timeline row's timestamp."""
    return F.last("_other", ignorenulls=True).over(
        _timeline_window(group).rowsBetween(Window.unboundedPreceding, 0)
    )


def _first_and_last_per_timestamp(right: DataFrame, group: str) -> DataFrame:
    """Keep the first and last row per timestamp, since only those can match in an as-of join."""
    row = F.struct("seq", *value_columns(right.drop(group, IS_HALO)))
    per_timestamp = right.groupBy("drone_id", group, "ts_ms").agg(
        F.array(F.min(row), F.max(row)).alias("_ends")
    )
    return per_timestamp.select(
        "drone_id", group, "ts_ms", F.inline(F.array_distinct("_ends"))
    )


def _with_neighbours(
    samples: DataFrame, right: DataFrame, group: str, crowded: bool | None = None
) -> DataFrame:
    """Add the ``before``, ``after`` and ``_first`` rows of ``right`` within each sample's group.

    For skewed groups, sort only the distinct timestamps and join the results back to the samples.
    """
    if crowded is None:
        return apply_skew_aware_plan(
            partial(_with_neighbours, group=group), ["drone_id", group], samples, right
        )
    if crowded:
        join_keys = ["drone_id", group, "ts_ms"]
        neighbours = _with_neighbours(
            samples.select(join_keys).distinct(),
            _first_and_last_per_timestamp(right, group),
            group,
            crowded=False,
        )
        return lookup_join(samples, materialize(neighbours, "neighbours"), join_keys)
    window = _timeline_window(group)
    neighbours = {
        "before": _last_other(group),
        "after": F.expr("lead(_other) IGNORE NULLS").over(window),
        "_first": F.first("_other", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return (
        _build_timeline(samples, right, group)
        .withColumns(neighbours)
        .where(F.col("_other").isNull())
        .drop("_other")
    )


def bracket_join(samples: DataFrame, right: DataFrame) -> DataFrame:
    """Add the last ``right`` row at or ``before`` each sample and the first one ``after`` it.

    Both inputs are windowed series (see ``windows.tumble``), and matches never cross window boundaries.
    Samples whose window has no ``right`` rows are dropped.
    """
    joined = _with_neighbours(samples, right, WINDOW).drop("_first")
    return joined.where(F.col("before").isNotNull() | F.col("after").isNotNull())


def nearest_join(
    samples: DataFrame,
    right: DataFrame,
    *,
    tail: Tail = "nearest",
    crowded: bool | None = None,
) -> DataFrame:
    """Add ``nearest``, the closer of the two ``bracket_join`` matches, preferring the earlier on ties.

    With ``tail="first"``, a sample with no later ``right`` row in its window matches the window's first
    row instead. This is only useful for comparing with results that were computed this way.
    Pass ``crowded`` to skip the skew check in ``plans.crowding`` when its result is already known.
    """
    if tail not in ("nearest", "first"):
        raise ValueError(f"tail must be 'nearest' or 'first', not {tail!r}")
    before, after = F.col("before"), F.col("after")
    nearest = (
        F.when(after.isNull(), before if tail == "nearest" else F.col("_first"))
        .when(
            elapsed(before["ts_ms"], "ts_ms") <= elapsed("ts_ms", after["ts_ms"]),
            before,
        )
        .otherwise(after)
    )
    joined = _with_neighbours(samples, right, WINDOW, crowded).select(
        *samples.columns, nearest.alias("nearest")
    )
    return joined.where(F.col("nearest").isNotNull())


def surrounding_join(
    samples: DataFrame, right: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Like ``bracket_join`` without windows: keep all samples and set matches beyond ``tolerance_ms`` to null."""
    slice_ms = slice_length(tolerance_ms)
    sliced_right = assign_slices(
        right, slice_ms, before_ms=tolerance_ms, after_ms=tolerance_ms
    )
    within_tolerance = {
        side: F.when(
            F.abs(elapsed(f"{side}.ts_ms", "ts_ms")) <= tolerance_ms, F.col(side)
        )
        for side in ("before", "after")
    }
    joined = _with_neighbours(assign_slices(samples, slice_ms), sliced_right, SLICE)
    return joined.withColumns(within_tolerance).drop("_first", SLICE, IS_HALO)


def lagged_asof_join(
    samples: DataFrame, right: DataFrame, lags_ms: Sequence[int], max_age_ms: int
) -> DataFrame:
    """Shift each sample forward by each ``lag_ms`` and add the last ``right`` row at or ``before`` that time.

    Pairs whose match is more than ``max_age_ms`` old are dropped. Unless the slices are skewed, the
    lags are exploded only after the shuffle.
    """

    def explode_lags(df: DataFrame, lags: Column) -> DataFrame:
        return df.withColumn("lag_ms", F.explode(lags)).withColumn(
            "ts_ms", F.try_add("ts_ms", "lag_ms")
        )

    all_lags = F.lit(list(lags_ms))
    max_lag_ms = max(lags_ms)
    slice_ms = slice_length(max_lag_ms + max_age_ms)
    sliced = assign_slices(samples, slice_ms), assign_slices(
        right, slice_ms, before_ms=max_lag_ms, after_ms=max_age_ms
    )
    if is_skewed(["drone_id", SLICE], *sliced):
        joined = surrounding_join(explode_lags(samples, all_lags), right, max_age_ms)
    else:
        is_sample = F.col("_other").isNull()
        shuffled = _build_timeline(*sliced, SLICE).repartition("drone_id", SLICE)
        timeline = explode_lags(
            shuffled, F.when(is_sample, all_lags).otherwise(F.lit([0]))
        )
        joined = timeline.withColumn("before", _last_other(SLICE)).where(is_sample)
    return joined.where(elapsed("before.ts_ms", "ts_ms") <= max_age_ms).select(
        *samples.columns, "lag_ms", "before"
    )


def range_join(
    samples: DataFrame, right: DataFrame, *, before_ms: int, after_ms: int
) -> DataFrame:
    """Join each sample to the same drone's ``right`` rows (as ``other``) within an inclusive time range.

    The result is meant to be aggregated: it may include rows with a null ``other``, so no sample is lost.
    The join key is the drone and a time bucket as long as the range, which suits sparse samples.
    """
    bucket_ms = max(1, before_ms + after_ms)
    join_keys = ["drone_id", "_bucket"]

    def build_plan(left_df: DataFrame, right_df: DataFrame, crowded: bool) -> DataFrame:
        if crowded:
            left_df = materialize(left_df, "ranges")
            return union_all([left_df, lookup_join(right_df, left_df, join_keys)])
        return left_df.join(right_df, join_keys, "left")

    bucketed_samples = samples.withColumn(
        "_bucket", F.explode(intervals_around("ts_ms", bucket_ms, before_ms, after_ms))
    )
    right_struct = F.struct("ts_ms", "seq", *value_columns(right)).alias("other")
    bucketed_right = right.select(
        "drone_id", floor_to("ts_ms", bucket_ms).alias("_bucket"), right_struct
    )
    in_range = elapsed("ts_ms", "other.ts_ms").between(-before_ms, after_ms)
    joined = apply_skew_aware_plan(
        build_plan,
        join_keys,
        bucketed_samples,
        bucketed_right,
        measured=[bucketed_right],
    )
    return joined.select(
        *samples.columns, F.when(in_range, F.col("other")).alias("other")
    )


def to_earth_frame(
    accelerations: DataFrame,
    attitudes: DataFrame,
    *,
    tail: Tail = "nearest",
    crowded: bool | None = None,
) -> DataFrame:
    """Rotate ``x``, ``y`` and ``z`` of a windowed series by the nearest attitude. Gravity is not removed."""
    rotated = Vector.of().rotated(*(F.col("nearest")[angle] for angle in ANGLES))
    joined = nearest_join(accelerations, attitudes, tail=tail, crowded=crowded)
    return joined.withColumns(rotated.named()).drop("nearest")


def pair_attitudes(
    desired: DataFrame, actual: DataFrame, window_ms: int = PAIRING_WINDOW_MS
) -> DataFrame:
    """Join each commanded attitude (``d_*``) to the nearest measured attitude (``a_*``) in its window."""
    return nearest_join(tumble(desired, window_ms), tumble(actual, window_ms)).select(
        *SAMPLE_ID,
        *(F.col(angle).alias(f"d_{angle}") for angle in ANGLES),
        *(F.col("nearest")[angle].alias(f"a_{angle}") for angle in ANGLES),
    )


def interpolate_attitude(
    samples: DataFrame, attitudes: DataFrame, max_gap_ms: int = 1000
) -> DataFrame:
    """Interpolate the attitude at each sample's timestamp, taking the shortest arc across the +/-180 wrap.

    The angles are null unless an attitude matches the timestamp exactly or two attitudes at most
    ``max_gap_ms`` apart bracket it.
    """
    offset_ms = elapsed("before.ts_ms", "ts_ms")
    gap_ms = elapsed("before.ts_ms", "after.ts_ms")

    def interpolate(angle: str) -> Column:
        start = F.col("before")[angle]
        end = F.col("after")[angle]
        return F.when(offset_ms == 0, start).when(
            gap_ms <= max_gap_ms, start + wrap_angle(end - start) * offset_ms / gap_ms
        )

    joined = surrounding_join(samples.select(*SAMPLE_ID), attitudes, max_gap_ms)
    interpolated = joined.select(
        *SAMPLE_ID, *(interpolate(angle).alias(angle) for angle in ANGLES)
    )
    return interpolated.withColumns(
        {angle: wrap_angle(F.col(angle)) for angle in ANGLES}
    )


def merge_states(series: Mapping[str, DataFrame], max_age_ms: int = 2000) -> DataFrame:
    """Merge the series into one row per drone and timestamp, forward-filling the values of each.

    The series must not share value columns. Values older than ``max_age_ms`` are null.
    """
    slice_ms = slice_length(max_age_ms)
    if is_skewed(
        ["drone_id", SLICE], *(assign_slices(df, slice_ms) for df in series.values())
    ):
        series = {
            name: latest_per_key(df, ["drone_id", "ts_ms"])
            for name, df in series.items()
        }
    columns_by_series = {name: value_columns(df) for name, df in series.items()}
    unioned = union_all(
        df.select(*SAMPLE_ID, F.struct("ts_ms", *columns_by_series[name]).alias(name))
        for name, df in series.items()
    )
    window = Window.partitionBy("drone_id", SLICE).orderBy("ts_ms", "seq")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    filled = assign_slices(unioned, slice_ms, after_ms=max_age_ms).select(
        "drone_id",
        "ts_ms",
        (
            F.col(IS_HALO) | F.lead("ts_ms").over(window).eqNullSafe(F.col("ts_ms"))
        ).alias("_surplus"),
        *(
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in series
        ),
    )
    fresh_values = (
        F.when(
            elapsed(F.col(name)["ts_ms"], "ts_ms") <= max_age_ms, F.col(name)[column]
        ).alias(column)
        for name, columns in columns_by_series.items()
        for column in columns
    )
    return filled.where(~F.col("_surplus")).select("drone_id", "ts_ms", *fresh_values)
