"""Estimate the attitude at every acceleration sample, including during attitude sensor dropouts.

Integrating the gyroscope rates gives the rotation between any two timestamps, so an angle observation
can be propagated to the time of an acceleration sample. Three observations are used: the previous
attitude, the next attitude, and the gravity direction from nearby accelerations. They are combined by
inverse-variance weighting, where an attitude's variance grows with its propagation time. This is a
closed-form complementary filter, implemented with window sums instead of recursion.

Samples are averaged per millisecond and sorted within one-minute slices, which bounds task memory. Only
one summary row per slice is sorted per drone; these rows propagate attitudes across a whole flight.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.angles import wrap_angle
from flightlens.functions.clock import SECOND_MS, elapsed
from flightlens.functions.columns import is_true
from flightlens.functions.geometry import GRAVITY, Vector
from flightlens.operators.series import deduplicate_samples
from flightlens.operators.slices import IS_HALO, SLICE, assign_slices
from flightlens.plans.joins import dealt_join
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import materialize
from flightlens.schemas import ANGLES, AXES, FLIGHT_GAP_MS, RATES, SAMPLE_ID

# Drift rate of a propagated angle in degrees per second, with and without gyroscope samples.
GYRO_DRIFT = 2.0
NO_GYRO_DRIFT = 40.0
MAX_GYRO_GAP_MS = 1000
GYRO_RANGE = 4000.0

# Heading changes slowly enough to interpolate its rate over longer gaps. Rates above the maximum are glitches.
MAX_HEADING_GAP_MS = 5000
MAX_HEADING_RATE = 360.0

# Error of a gravity-derived angle in degrees, and the half-width of the window it is averaged over.
GRAVITY_ERROR = 2.0
GRAVITY_SPAN_MS = 400

# An estimate this close to an attitude sample counts as measured rather than fused.
MEASURED_WITHIN_MS = 150

# Time integrals: accumulated uncertainty (``doubt``) and rotation per angle. An *anchor* is an attitude minus
# the integrated rotation, so adding back the rotation at any timestamp propagates the attitude to that time.
INTEGRALS = ("doubt", *(f"turned_{angle}" for angle in ANGLES))


def _ordered_slice_window() -> WindowSpec:
    return Window.partitionBy("drone_id", SLICE).orderBy("at")


def _cumulative_window(end: int = 0) -> WindowSpec:
    return _ordered_slice_window().rowsBetween(Window.unboundedPreceding, end)


def _surrounding_values(name: str) -> Column:
    """Return a struct of the column's last non-null value at or ``before`` each row and the next one ``after`` it."""
    return F.struct(
        F.last(name, ignorenulls=True).over(_cumulative_window()).alias("before"),
        F.expr(f"lead({name}) IGNORE NULLS")
        .over(_ordered_slice_window())
        .alias("after"),
    )


def _with_valid_rates(timeline: DataFrame) -> DataFrame:
    """Add ``rates`` (all three angular rates) and ``heading_rate`` (yaw only), null where no valid value exists.

    A gyroscope sample identical to the previous one indicates a stuck sensor and is ignored. The heading
    rate can also be derived from two closely spaced attitude samples.
    """
    rates = F.when(F.col("roll_rate").isNotNull(), F.struct(*RATES))
    heading = F.when(F.col("yaw").isNotNull(), F.struct("at", "yaw"))
    to_lag = {"earlier_rates": rates, "earlier_heading": heading}
    lagged = timeline.withColumns(
        {
            name: F.last(col, True).over(_cumulative_window(-1))
            for name, col in to_lag.items()
        }
    )

    is_gyro_valid = rates.isNotNull() & ~rates.eqNullSafe(F.col("earlier_rates"))
    interval_ms = F.col("at") - F.col("earlier_heading.at")
    derived_rate = F.try_divide(
        wrap_angle(F.col("yaw") - F.col("earlier_heading.yaw")), interval_ms / SECOND_MS
    )
    plausible_rate = F.when(
        (interval_ms <= MAX_GYRO_GAP_MS) & (F.abs(derived_rate) <= MAX_HEADING_RATE),
        derived_rate,
    )
    heading_rate = (
        F.when(is_gyro_valid, F.col("yaw_rate"))
        .otherwise(plausible_rate)
        .alias("yaw_rate")
    )
    return lagged.withColumns(
        {
            "rates": F.when(is_gyro_valid, F.struct("at", *RATES)),
            "heading_rate": F.when(
                heading_rate.isNotNull(), F.struct("at", heading_rate)
            ),
        }
    )


def _integrate_rates(timeline: DataFrame) -> DataFrame:
    """Add the cumulative rotation (``turned_*``) and uncertainty (``doubt``) since the start of the slice."""

    def interpolate(source: str, name: str, max_gap_ms: int) -> Column:
        """Interpolate the rate midway to the next row, if the surrounding samples are at most ``max_gap_ms`` apart."""
        before = F.col(source)["before"]
        after = F.col(source)["after"]
        gap_ms = after["at"] - before["at"]
        fraction = F.try_divide(
            F.col("at") + F.col("step_ms") / 2 - before["at"], gap_ms
        )
        return F.when(
            gap_ms <= max_gap_ms, before[name] + (after[name] - before[name]) * fraction
        )

    def integrate(rate: Column) -> Column:
        return F.coalesce(
            F.sum(rate * F.col("step_ms") / SECOND_MS).over(_cumulative_window(-1)),
            F.lit(0.0),
        )

    rates = {name: interpolate("rates", name, MAX_GYRO_GAP_MS) for name in RATES}
    rates["yaw_rate"] = F.coalesce(
        rates["yaw_rate"], interpolate("heading_rate", "yaw_rate", MAX_HEADING_GAP_MS)
    )
    integrals = {
        f"turned_{angle}": integrate(F.col(name))
        for angle, name in zip(ANGLES, RATES, strict=True)
    }
    integrals["doubt"] = integrate(
        F.when(F.col("roll_rate").isNotNull(), GYRO_DRIFT).otherwise(NO_GYRO_DRIFT)
    )
    neighbours = {name: _surrounding_values(name) for name in ("rates", "heading_rate")}
    neighbours["step_ms"] = F.lead("at").over(_ordered_slice_window()) - F.col("at")
    return (
        _with_valid_rates(timeline)
        .withColumns(neighbours)
        .withColumns(rates)
        .withColumns(integrals)
    )


def _weighted_angle_vector(angle: Column, weight: Column) -> tuple[Column, Column]:
    """Convert an angle to a vector of length ``weight``. Summing these gives a circular mean, safe at wraparound."""
    return weight * F.cos(F.radians(angle)), weight * F.sin(F.radians(angle))


def _gravity_tilt_vectors() -> dict[str, tuple[Column, Column]]:
    """Return weighted roll and pitch vectors from nearby accelerations, minus the integrated rotation.

    Samples far from 1 g, such as bumps, get almost no weight.
    """
    x, y, z = acceleration = Vector.of()
    weight = 1e-4 + 1 / (1 + F.pow((acceleration.length() - GRAVITY) / 1.5, 4))
    tilt = {
        "roll": F.degrees(F.atan2(-y, -z)),
        "pitch": F.degrees(F.atan2(x, F.hypot(y, z))),
    }
    time_window = Window.partitionBy("drone_id", SLICE).orderBy("at")
    upper_window = time_window.rangeBetween(Window.unboundedPreceding, GRAVITY_SPAN_MS)
    lower_window = time_window.rangeBetween(Window.unboundedPreceding, -GRAVITY_SPAN_MS)

    def sliding_sum(value: Column) -> Column:
        """Subtract two running sums, so the cost per row does not grow with the sample rate."""
        return F.sum(value).over(upper_window) - F.coalesce(
            F.sum(value).over(lower_window), F.lit(0)
        )

    vectors = {
        angle: _weighted_angle_vector(
            value - F.col(f"turned_{angle}"), weight / GRAVITY_ERROR**2
        )
        for angle, value in tilt.items()
    }
    count = F.nullif(sliding_sum(z.isNotNull().cast("int")), F.lit(0))
    return {
        angle: (sliding_sum(cos) / count, sliding_sum(sin) / count)
        for angle, (cos, sin) in vectors.items()
    }


def _aggregate_by_timestamp(samples: DataFrame) -> DataFrame:
    """Average each sensor's samples per drone and millisecond, excluding out-of-range gyroscope rates."""

    def circular_mean(angle: str) -> Column:
        cos, sin = map(F.sum, _weighted_angle_vector(F.col(angle), F.lit(1)))
        return F.degrees(F.atan2(sin, cos)).alias(angle)

    is_in_range = F.greatest(*map(F.abs, RATES)) <= GYRO_RANGE
    mean_rates = (F.avg(F.when(is_in_range, F.col(rate))).alias(rate) for rate in RATES)
    mean_accelerations = (F.avg(axis).alias(axis) for axis in AXES)
    return samples.groupBy("drone_id", "ts_ms").agg(
        *mean_rates, *map(circular_mean, ANGLES), *mean_accelerations
    )


def _with_anchors(samples: DataFrame) -> DataFrame:
    """Return each timestamp with its slice-relative integrals, nearest anchors in the slice and gravity vectors."""
    overlap_ms = MAX_HEADING_GAP_MS + MAX_GYRO_GAP_MS
    sliced = assign_slices(
        samples, FLIGHT_GAP_MS, before_ms=overlap_ms, after_ms=overlap_ms
    )
    timeline = _integrate_rates(sliced.withColumn("at", F.col("ts_ms") - F.col(SLICE)))
    offsets = (
        (F.col(angle) - F.col(f"turned_{angle}")).alias(angle) for angle in ANGLES
    )
    anchored = timeline.withColumn(
        "anchor",
        F.when(F.col("roll").isNotNull(), F.struct("ts_ms", "doubt", *offsets)),
    )
    state = F.struct("ts_ms", *INTEGRALS)
    enriched = anchored.select(
        "drone_id",
        SLICE,
        IS_HALO,
        state.alias("state"),
        F.coalesce(F.lead(state).over(_ordered_slice_window()), state).alias(
            "next_state"
        ),
        _surrounding_values("anchor").alias("anchors"),
        F.col("z").isNotNull().alias("has_load"),
        *(
            F.array(*vector).alias(f"gravity_{angle}")
            for angle, vector in _gravity_tilt_vectors().items()
        ),
    )
    return enriched.where(~F.col(IS_HALO))


def _rebase_anchor(anchor: Column, sign: int) -> Column:
    """Convert an anchor from slice-relative to flight-relative integrals (``sign=1``), or back (``sign=-1``)."""
    angles = (
        (anchor[angle] - sign * F.col(f"head_start.turned_{angle}")).alias(angle)
        for angle in ANGLES
    )
    uncertainty = (anchor["doubt"] + sign * F.col("head_start.doubt")).alias("doubt")
    return F.when(
        anchor.isNotNull(),
        F.struct(anchor["ts_ms"].alias("ts_ms"), uncertainty, *angles),
    )


def _cross_slice_anchors(anchored: DataFrame) -> DataFrame:
    """Return each slice's nearest ``earlier`` and ``later`` anchors in the same flight, and its ``head_start``.

    ``head_start`` is the offset that converts slice-relative integrals to flight-relative ones.
    """
    slices = anchored.groupBy("drone_id", SLICE).agg(
        F.min("state").alias("entry"),
        F.max("next_state").alias("exit"),
        F.min(F.least("anchors.before", "anchors.after")).alias("first"),
        F.max("anchors.before").alias("last"),
    )
    drone_window = Window.partitionBy("drone_id").orderBy(SLICE)
    flight_window = Window.partitionBy("drone_id", "flight").orderBy(SLICE)
    gap_ms = elapsed("left.ts_ms", "entry.ts_ms")
    is_same_flight = is_true(gap_ms <= FLIGHT_GAP_MS)

    def compute_offset(name: str) -> Column:
        gap_drift = NO_GYRO_DRIFT * gap_ms / SECOND_MS if name == "doubt" else 0
        step = (
            F.when(is_same_flight, F.col("left")[name] + gap_drift).otherwise(0.0)
            - F.col("entry")[name]
        )
        return F.sum(step).over(flight_window).alias(name)

    earlier = F.last("last", ignorenulls=True).over(
        flight_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    later = F.expr("lead(`first`) IGNORE NULLS").over(flight_window)
    return (
        slices.withColumn("left", F.lag("exit").over(drone_window))
        .withColumn("flight", F.count_if(~is_same_flight).over(drone_window))
        .withColumn("head_start", F.struct(*map(compute_offset, INTEGRALS)))
        .withColumns({end: _rebase_anchor(F.col(end), 1) for end in ("first", "last")})
        .select(
            "drone_id",
            SLICE,
            "head_start",
            earlier.alias("earlier"),
            later.alias("later"),
        )
        .withColumns(
            {side: _rebase_anchor(F.col(side), -1) for side in ("earlier", "later")}
        )
    )


def _estimate_angles(anchored: DataFrame) -> DataFrame:
    """Return the estimated angles and their ``source`` at every timestamp with an acceleration sample."""
    anchors = {
        "before": F.coalesce("anchors.before", "earlier"),
        "after": F.coalesce("anchors.after", "later"),
    }
    samples = (
        anchored.where("has_load")
        .join(_cross_slice_anchors(anchored), ["drone_id", SLICE])
        .withColumns(anchors)
    )

    # Interpolate between two attitudes linearly in the uncertainty accumulated from each, so that a
    # constant gyroscope bias cancels out.
    weight_before, weight_after = (
        F.coalesce(
            1 / (F.abs(F.col(side)["doubt"] - F.col("state.doubt")) + 1e-6), F.lit(0.0)
        )
        for side in anchors
    )
    total_weight = weight_before + weight_after

    def estimate(angle: str) -> Column:
        before = F.col("before")[angle]
        after = F.col("after")[angle]
        interpolated = F.coalesce(
            before
            + wrap_angle(after - before) * F.try_divide(weight_after, total_weight),
            before,
            after,
        )
        if angle == "yaw":
            return F.coalesce(interpolated, "head_start.turned_yaw") + F.col(
                "state.turned_yaw"
            )
        components = enumerate(
            _weighted_angle_vector(interpolated, total_weight * total_weight)
        )
        cos, sin = (
            F.coalesce(value, F.lit(0.0)) + F.col(f"gravity_{angle}")[axis]
            for axis, value in components
        )
        return F.degrees(F.atan2(sin, cos)) + F.col(f"state.turned_{angle}")

    nearest_ms = F.least(
        *(F.abs(F.col(side)["ts_ms"] - F.col("state.ts_ms")) for side in anchors)
    )
    source = (
        F.when(nearest_ms.isNull(), "gravity")
        .when(nearest_ms > MEASURED_WITHIN_MS, "fused")
        .otherwise("measured")
    )
    fused = samples.select(
        "drone_id",
        "state.ts_ms",
        source.alias("source"),
        *(estimate(a).alias(a) for a in ANGLES),
    )
    return fused.withColumns({angle: wrap_angle(F.col(angle)) for angle in ANGLES})


def fuse_attitude(
    accelerations: DataFrame, gyroscope: DataFrame, attitudes: DataFrame
) -> DataFrame:
    """Return ``roll``, ``pitch``, ``yaw`` and the earth-frame acceleration for each distinct acceleration sample.

    ``source`` is ``measured`` near an attitude sample, ``fused`` anywhere else in a flight that has one,
    and ``gravity`` in a flight that has none. Heading is not observable from gravity, so in that case
    yaw starts from 0 at take-off; ``earth_z``, which the bump detectors use, does not depend on yaw.
    """
    samples = _aggregate_by_timestamp(
        deduplicate_samples(union_all([gyroscope, attitudes, accelerations]))
    )
    estimates = _estimate_angles(materialize(_with_anchors(samples), "anchored"))
    fused = dealt_join(
        deduplicate_samples(accelerations), estimates, ["drone_id", "ts_ms"]
    )
    earth_frame_cols = Vector.of().rotated(*ANGLES).named("earth_")
    return fused.withColumns(earth_frame_cols).select(
        *SAMPLE_ID, *ANGLES, "source", *earth_frame_cols
    )
