"""Regression models for battery health and motor current draw."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.battery import add_cell_voltage
from flightlens.functions.clock import SECOND_MS
from flightlens.functions.columns import is_finite
from flightlens.models.holdout import is_held_out
from flightlens.operators.align import surrounding_join
from flightlens.operators.series import deduplicate_samples
from flightlens.operators.slices import BY_DRONE
from flightlens.plans.joins import lookup_join
from flightlens.plans.staging import materialize
from flightlens.schemas import SAMPLE_ID

AIRFRAME_KEY = ("model", "capacity_mah")


def fit_planes(
    df: DataFrame,
    keys: Sequence[str],
    y: Column,
    u: Column,
    v: Column,
    min_samples: int = 10,
) -> DataFrame:
    """Fit the least-squares plane ``y = intercept + slope_u * u + slope_v * v`` per key, with its ``rms_error``.

    Uses a single aggregation of means and covariances. The coefficients and error are null with fewer than
    ``min_samples`` rows, if ``u`` or ``v`` is constant, or if their absolute correlation exceeds 0.99.
    """
    terms = {"y": y, "u": u, "v": v}
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n_samples"),
        ((F.min(u) < F.max(u)) & (F.min(v) < F.max(v))).alias("varies"),
        *(F.avg(term).alias(name) for name, term in terms.items()),
        *(
            F.covar_pop(terms[a], terms[b]).alias(a + b)
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        ),
    )
    uu, uv, vv, uy, vy, yy = map(F.col, ("uu", "uv", "vv", "uy", "vy", "yy"))
    is_solvable = (
        (F.col("n_samples") >= min_samples)
        & F.col("varies")
        & (F.abs(uv) <= 0.99 * F.sqrt(uu * vv))
    )
    determinant = F.when(is_solvable, uu * vv - uv * uv)
    slope_u = F.try_divide(uy * vv - vy * uv, determinant)
    slope_v = F.try_divide(vy * uu - uy * uv, determinant)
    return moments.select(
        *keys,
        "n_samples",
        (F.col("y") - slope_u * F.col("u") - slope_v * F.col("v")).alias("intercept"),
        slope_u.alias("slope_u"),
        slope_v.alias("slope_v"),
        F.sqrt(F.abs(yy - slope_u * uy - slope_v * vy)).alias("rms_error"),
    )


def fit_battery_health(battery: DataFrame) -> DataFrame:
    """Decompose each drone's cell voltage drop into sag under load (``resistance``) and discharge."""
    valid_samples = add_cell_voltage(battery).where(F.col("consumed_energy") > 0)
    consumed_ah = F.col("consumed_energy") / 1000
    planes = fit_planes(
        valid_samples,
        BY_DRONE,
        F.col("cell_voltage"),
        F.col("instant_current"),
        consumed_ah,
    )
    return planes.select(
        "drone_id",
        "n_samples",
        F.col("intercept").alias("rest_voltage"),
        (-F.col("slope_u")).alias("resistance"),
        (-F.col("slope_v")).alias("drop_per_ah"),
        "rms_error",
    )


def with_thrust_and_airframe(
    battery: DataFrame, commands: DataFrame, drones: DataFrame
) -> DataFrame:
    """Deduplicate battery samples and add the latest ``thrust`` from the preceding second and the drone's airframe."""
    joined = surrounding_join(
        deduplicate_samples(battery), commands.select(*SAMPLE_ID, "thrust"), SECOND_MS
    )
    samples = joined.select(*battery.columns, "before.thrust")
    return lookup_join(
        samples, drones.select("drone_id", *AIRFRAME_KEY), BY_DRONE, "left"
    )


def _rotor_power_factor() -> Column:
    """Return ``thrust ** 1.5``, which is proportional to rotor power. Negative thrust (motors off) counts as 0."""
    return F.pow(F.greatest("thrust", F.lit(0.0)), 1.5)


def _fit_curve(min_samples: int) -> Column:
    """Build an aggregate that regresses current on thrust and on the rotor power factor, keeping the better fit."""

    def fit_line(x: Column, uses_power_factor: bool) -> Column:
        slope = F.regr_slope("instant_current", x)
        fit = F.struct(
            (slope * F.covar_pop("instant_current", x)).alias("explained"),
            F.regr_intercept("instant_current", x).alias("intercept"),
            slope.alias("slope"),
            F.lit(uses_power_factor).alias("on_effort"),
        )
        return F.when(
            (F.count("*") >= min_samples)
            & (F.min(x) < F.max(x))
            & is_finite(fit["explained"]),
            fit,
        )

    return F.greatest(
        fit_line(F.col("thrust"), False), fit_line(_rotor_power_factor(), True)
    )


def predict_current_draw(
    battery: DataFrame, commands: DataFrame, drones: DataFrame
) -> DataFrame:
    """Predict each battery sample's current from its thrust, training on the samples that are not held out.

    Fits one curve per drone model and battery capacity. With insufficient data, falls back to the
    per-model curve, then the fleet-wide curve, then the fleet's mean current.
    """
    currents = with_thrust_and_airframe(
        battery.select(*SAMPLE_ID, "instant_current"), commands, drones
    )
    valid_samples = currents.where(F.col("thrust").isNotNull()).withColumn(
        "held_out", is_held_out("ts_ms")
    )
    samples = materialize(valid_samples, "currents")
    training = samples.where(~F.col("held_out"))

    per_airframe = materialize(
        training.groupBy(*AIRFRAME_KEY).agg(_fit_curve(min_samples=30).alias("own")),
        "curves",
    )
    per_model = materialize(
        training.groupBy("model").agg(_fit_curve(min_samples=2).alias("shared")),
        "curves",
    )
    fleet_curve, fleet_mean = training.agg(
        _fit_curve(min_samples=2), F.avg("instant_current")
    ).first()

    def predict(intercept: Column, slope: Column, uses_power_factor: Column) -> Column:
        return intercept + slope * F.when(
            uses_power_factor, _rotor_power_factor()
        ).otherwise(F.col("thrust"))

    fields = ("intercept", "slope", "on_effort")
    curve = F.coalesce("own", "shared")
    fallback = (
        predict(*(F.lit(fleet_curve[field]) for field in fields))
        if fleet_curve
        else F.lit(fleet_mean or 0.0)
    )
    predicted = F.coalesce(
        predict(*(curve[field] for field in fields)), fallback
    ).alias("predicted_current")
    with_curves = lookup_join(
        lookup_join(samples, per_airframe, AIRFRAME_KEY, "left"),
        per_model,
        ["model"],
        "left",
    )
    return with_curves.select(
        "seq", "drone_id", "thrust", "instant_current", "held_out", predicted
    )
