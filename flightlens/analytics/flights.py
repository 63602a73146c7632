"""Per-flight reports. A flight is a session of a drone's samples with no gap longer than a minute."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.angles import FULL_TURN, MAX_ANGLE
from flightlens.functions.clock import HOUR_MS, elapsed
from flightlens.functions.columns import is_true
from flightlens.functions.geometry import Vector
from flightlens.functions.totals import MergeableAggregate, row_count
from flightlens.operators.runs import sessionize_flights
from flightlens.operators.series import deduplicate_samples
from flightlens.operators.slices import (
    SLICE,
    has_skewed_slice,
    assign_ordered_slices,
    with_previous,
)
from flightlens.plans.shaping import union_all
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID


def flight_summary(accelerations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Summarize each flight's peak acceleration and the extremes of ``bumps.flight_conditions``."""
    magnitudes = accelerations.select(*SAMPLE_ID, Vector.of().length().alias("load"))
    aggregates = {
        "n_samples": row_count(),
        "peak_accel": MergeableAggregate(F.max, "load"),
        "max_tilt": MergeableAggregate(F.max, "tilt"),
        "min_voltage": MergeableAggregate(F.min, "instant_voltage"),
        "highest": MergeableAggregate(F.max, "altitude"),
        "lowest": MergeableAggregate(F.min, "altitude"),
    }
    flights = sessionize_flights(
        deduplicate_samples(union_all([magnitudes, conditions])), aggregates
    )
    return flights.withColumn(
        "altitude_range", F.col("highest") - F.col("lowest")
    ).drop("highest", "lowest")


def flight_energy(battery: DataFrame) -> DataFrame:
    """Compute charge and energy per flight using the trapezoidal rule, alongside the battery-reported charge."""
    valid_samples = battery.where(
        (F.col("instant_voltage") != 0) & (F.col("consumed_energy") != 0)
    )
    watts = (F.col("instant_voltage") * F.col("instant_current")).alias("watts")
    samples = deduplicate_samples(
        valid_samples.select(*SAMPLE_ID, "instant_current", watts, "consumed_energy")
    )

    def integrate_over_hours(col_name: str) -> Column:
        area = (
            (F.col(col_name) + F.col("previous")[col_name])
            / 2
            * elapsed("previous.ts_ms", "ts_ms")
        )
        return F.coalesce(area / HOUR_MS, F.lit(0.0))

    charge_reading = F.struct("ts_ms", "seq", "consumed_energy")
    aggregates = {
        "n_samples": row_count(),
        "used_mah": MergeableAggregate(
            F.sum, 1000 * integrate_over_hours("instant_current")
        ),
        "used_wh": MergeableAggregate(F.sum, integrate_over_hours("watts")),
        "first": MergeableAggregate(F.min, charge_reading),
        "last": MergeableAggregate(F.max, charge_reading),
    }
    is_skewed = has_skewed_slice(battery)
    intervals = with_previous(
        samples, ["instant_current", "watts"], reach_ms=FLIGHT_GAP_MS, crowded=is_skewed
    )
    energy = sessionize_flights(intervals, aggregates)
    reported_mah = F.col("last.consumed_energy") - F.col("first.consumed_energy")
    return energy.withColumn("reported_mah", reported_mah).drop("first", "last")


def unwrap_heading(attitudes: DataFrame) -> DataFrame:
    """Unwrap yaw, which wraps at ±180, into a ``heading`` that is continuous within each flight.

    Wraps are counted within each minute, then offset by the cumulative count from the flight's earlier minutes.
    """

    def get_wrap_direction(previous: Column, current: Column) -> Column:
        return (
            F.when(current - previous < -MAX_ANGLE, 1)
            .when(current - previous > MAX_ANGLE, -1)
            .otherwise(0)
        )

    def make_cumulative(window_spec: WindowSpec) -> WindowSpec:
        return window_spec.rowsBetween(Window.unboundedPreceding, 0)

    slice_window = Window.partitionBy("drone_id", SLICE).orderBy("ts_ms", "seq")
    yaws = deduplicate_samples(attitudes.select(*SAMPLE_ID, "yaw"))
    samples = (
        assign_ordered_slices(
            yaws, FLIGHT_GAP_MS, has_skewed_slice(attitudes, FLIGHT_GAP_MS)
        )
        .where(F.col(SLICE).isNotNull())
        .withColumn(
            "wrap", get_wrap_direction(F.lag("yaw").over(slice_window), F.col("yaw"))
        )
        .withColumn("turns_inside", F.sum("wrap").over(make_cumulative(slice_window)))
    )

    yaw_sample = F.struct("ts_ms", "seq", "yaw")
    drone_window = Window.partitionBy("drone_id").orderBy(SLICE)
    flight_window = Window.partitionBy("drone_id", "flight_start").orderBy(SLICE)
    same_flight = is_true(elapsed("earlier.ts_ms", "first.ts_ms") <= FLIGHT_GAP_MS)
    boundary_wrap = F.when(
        same_flight, get_wrap_direction(F.col("earlier.yaw"), F.col("first.yaw"))
    ).otherwise(0)
    offsets = (
        samples.groupBy("drone_id", SLICE)
        .agg(
            F.min(yaw_sample).alias("first"),
            F.max(yaw_sample).alias("last"),
            F.sum("wrap").alias("inside"),
        )
        .withColumn("earlier", F.lag("last").over(drone_window))
        .withColumn(
            "flight_start",
            F.max(F.when(~same_flight, F.col("first.ts_ms"))).over(
                make_cumulative(drone_window)
            ),
        )
        .withColumn(
            "turns_before",
            F.sum(boundary_wrap + F.col("inside")).over(make_cumulative(flight_window))
            - F.col("inside"),
        )
        .select("drone_id", SLICE, "flight_start", "turns_before")
    )

    turns = F.col("turns_before") + F.col("turns_inside")
    return samples.join(offsets, ["drone_id", SLICE]).select(
        *SAMPLE_ID,
        "flight_start",
        turns.alias("turns"),
        (F.col("yaw") + FULL_TURN * turns).alias("heading")
    )
