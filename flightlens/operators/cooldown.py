"""Rate-limit alerts with a per-drone cooldown period.

Each alert depends on the previous one, however long the burst. However, a time slice's alerts are determined
by which of its earliest detections raises one, so that is all ``carry`` has to resolve from slice to slice.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import elapsed, floor_to
from flightlens.functions.totals import (
    MergeableAggregate,
    merge_partial_aggregates,
    build_row_aggregates,
    row_count,
)
from flightlens.operators.carry import propagate_slice_state
from flightlens.operators.slices import SLICE, slice_length
from flightlens.operators.windows import value_columns


def _candidate_alert_chains(slice_ms: int, quiet_ms: int) -> Column:
    """For each candidate ``first`` alert in a slice, compute the timestamp of the resulting ``last`` alert."""
    steps = F.col("steps")

    def next_alert_index(index: Column, _: Column) -> Column:
        return F.when(
            steps[index]["next_due"] < F.size(steps), steps[index]["next_due"]
        ).otherwise(index)

    def resolve_chain(first: Column, index: Column) -> Column:
        last_index = F.aggregate(
            F.sequence(F.lit(0), F.lit(slice_ms // quiet_ms)), index, next_alert_index
        )
        return F.struct(
            first["ts_ms"].alias("first"), steps[last_index]["ts_ms"].alias("last")
        )

    n_early = F.size(
        F.filter(steps, lambda step: elapsed(SLICE, step["ts_ms"]) < quiet_ms)
    )
    return F.transform(F.slice(steps, 1, n_early + 1), resolve_chain)


def _enter_slice(
    last_alert: int | None, summary: dict, quiet_ms: int
) -> tuple[dict, int | None]:
    chain_ends = (
        o["last"]
        for o in summary["outcomes"]
        if last_alert is None or o["first"] - last_alert >= quiet_ms
    )
    return {"earlier_alert": last_alert}, next(chain_ends, last_alert)


def _alert_times(sliced: DataFrame, slice_ms: int, quiet_ms: int) -> DataFrame:
    """Compute each slice's ``alerts`` from distinct detection times, prepending the drone's previous alert time."""

    def append_if_due(alerts: Column, step: Column) -> Column:
        in_cooldown = elapsed(F.element_at(alerts, -1), step["ts_ms"]) < quiet_ms
        return F.when(in_cooldown, alerts).otherwise(
            F.array_append(alerts, step["ts_ms"])
        )

    # The running count through the end of a detection's cooldown is the index of the next eligible detection.
    by_time = Window.partitionBy("drone_id", SLICE).orderBy(
        F.col("ts_ms") - F.col(SLICE)
    )
    next_due = (
        F.count("*")
        .over(by_time.rangeBetween(Window.unboundedPreceding, quiet_ms - 1))
        .cast("int")
    )
    slices = (
        sliced.withColumn("next_due", next_due)
        .groupBy("drone_id", SLICE)
        .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "next_due"))).alias("steps"))
    )
    summaries = slices.select(
        "drone_id", SLICE, _candidate_alert_chains(slice_ms, quiet_ms).alias("outcomes")
    )
    initial_states = propagate_slice_state(
        summaries, partial(_enter_slice, quiet_ms=quiet_ms), "earlier_alert BIGINT"
    )
    return slices.join(initial_states, ["drone_id", SLICE]).select(
        "drone_id",
        SLICE,
        F.aggregate("steps", F.array("earlier_alert"), append_if_due).alias("alerts"),
    )


def apply_cooldown(detections: DataFrame, quiet_ms: int) -> DataFrame:
    """Return the detections that raise an alert, with the number suppressed by each (``n_suppressed``).

    A detection raises an alert if it is the drone's first or occurs at least ``quiet_ms`` after its last
    alert; suppressed detections do not extend the cooldown.
    """
    if quiet_ms <= 0:
        raise ValueError(f"the quiet time must last at least 1 ms, not {quiet_ms}")
    value_cols = value_columns(detections)
    slice_ms = slice_length(quiet_ms)
    aggregates = {
        "hit": MergeableAggregate(F.min, F.struct("ts_ms", "seq", *value_cols)),
        "n_hits": row_count(),
    }

    # Pre-aggregate by timestamp to bound each slice to one row per millisecond.
    per_timestamp = (
        detections.groupBy("drone_id", "ts_ms")
        .agg(*build_row_aggregates(aggregates))
        .withColumn(SLICE, floor_to("ts_ms", slice_ms))
    )
    latest_alert = F.array_max(
        F.filter("alerts", lambda alert: alert <= F.col("ts_ms"))
    )
    return (
        per_timestamp.join(
            _alert_times(per_timestamp, slice_ms, quiet_ms), ["drone_id", SLICE]
        )
        .groupBy("drone_id", latest_alert.alias("alert_ms"))
        .agg(*merge_partial_aggregates(aggregates))
        .withColumn("n_suppressed", F.col("n_hits") - 1)
        .select(
            "hit.seq",
            "drone_id",
            "hit.ts_ms",
            *(f"hit.{name}" for name in value_cols),
            "n_suppressed",
        )
    )
