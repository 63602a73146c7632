"""Predict remaining safe flight time using only the telemetry a drone has reported so far.

Safe flight ends when the charge reaches its reserve or the cell voltage under load falls to the
low-battery warning threshold, whichever comes first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.battery import LOW_VOLTAGE_WARN_THRESHOLD
from flightlens.functions.clock import HOUR_MS, SECOND_MS
from flightlens.functions.totals import MergeableAggregate
from flightlens.models.power import with_thrust_and_airframe
from flightlens.operators.slices import with_trailing_totals
from flightlens.plans.staging import materialize
from flightlens.schemas import SAMPLE_ID

# Lithium-polymer cell model: full-charge voltage, voltage drop from full to empty, and sag per ampere.
FULL_VOLTS = 4.2
DISCHARGE_VOLTS = 0.87
SAG_OHMS = 0.008

# Defaults until telemetry is available: a small battery (mAh) and a 5C discharge rate.
SMALL_CAPACITY = 1500.0
TYPICAL_C_RATE = 5.0

# A cell voltage drop of this size is equally likely to be noise or discharge.
NOISE_VOLTS = 0.03


def _estimate_capacity(consumed: Column, rest_volts: Column) -> Column:
    """Return the registered capacity, or estimate it from the consumed charge and the voltage drop.

    The estimate shrinks towards ``SMALL_CAPACITY`` when the drop is small enough to be noise.
    """
    drop = F.greatest(FULL_VOLTS - rest_volts, F.lit(0.0))
    inferred = (
        consumed * DISCHARGE_VOLTS * drop + SMALL_CAPACITY * NOISE_VOLTS**2
    ) / (drop * drop + NOISE_VOLTS**2)
    return F.coalesce(
        F.when(F.col("capacity_mah") > 0, F.col("capacity_mah")),
        inferred,
        F.lit(SMALL_CAPACITY),
    )


def remaining_flight_time(
    battery: DataFrame,
    commands: DataFrame,
    drones: DataFrame,
    reserve: float = 0.2,
    min_cell_voltage: float = LOW_VOLTAGE_WARN_THRESHOLD,
    lookback_ms: int = 30_000,
) -> DataFrame:
    """Estimate ``remaining_seconds`` and the limiting factor (``limited_by``) for each distinct battery sample.

    Divides ``usable_mah`` by ``expected_current``, which is the mean in-flight current over the last
    ``lookback_ms``, or a typical value while on the ground. Samples below ``min_cell_voltage`` get zero time.
    Spurious zero readings are imputed from preceding ones; with no valid readings, the estimate is zero.
    Each row is independent of later samples and of other drones.
    """
    current = F.col("instant_current")
    has_voltage = (F.col("instant_voltage") > 0) & (F.col("n_cells") > 0)
    volts = F.when(has_voltage, F.col("instant_voltage") / F.col("n_cells"))
    # Without a thrust command, a current above 1 A indicates that the motors are running.
    in_flight = F.coalesce(F.col("thrust") > 0, F.lit(True)) & (current > 1)
    readings = {
        "consumed": F.when(F.col("consumed_energy") > 0, F.col("consumed_energy")),
        "rest_volts": volts + SAG_OHMS * current,
        "draw": F.when(in_flight, current),
    }
    enriched = with_thrust_and_airframe(battery, commands, drones).withColumns(readings)
    samples = materialize(
        enriched.select(*SAMPLE_ID, "capacity_mah", volts.alias("volts"), *readings),
        "battery",
    )

    totals = {f"sum_{name}": MergeableAggregate(F.sum, name) for name in readings}
    totals |= {
        f"n_{name}": MergeableAggregate(F.sum, F.col(name).isNotNull().cast("int"))
        for name in readings
    }
    trailing_mean = {
        name: F.try_divide(f"sum_{name}", f"n_{name}") for name in readings
    }
    capacity = _estimate_capacity(
        trailing_mean["consumed"], trailing_mean["rest_volts"]
    )
    with_totals = with_trailing_totals(
        samples, samples, totals, lookback_ms
    ).withColumn("capacity_mah", capacity)

    capacity = F.col("capacity_mah")
    consumed = F.coalesce("consumed", trailing_mean["consumed"])
    expected_current = F.coalesce(
        trailing_mean["draw"], TYPICAL_C_RATE * capacity / 1000
    )
    headroom = (
        trailing_mean["rest_volts"] - SAG_OHMS * expected_current - min_cell_voltage
    )
    consumed_above_mean = F.coalesce(consumed - trailing_mean["consumed"], F.lit(0.0))
    mah_by_voltage = capacity * headroom / DISCHARGE_VOLTS - consumed_above_mean
    mah_by_voltage = F.when(F.col("volts") < min_cell_voltage, 0.0).otherwise(
        mah_by_voltage
    )
    mah_by_charge = (1 - reserve) * capacity - consumed
    usable_mah = F.greatest(F.least(mah_by_charge, mah_by_voltage), F.lit(0.0))
    return with_totals.select(
        *SAMPLE_ID,
        "capacity_mah",
        usable_mah.alias("usable_mah"),
        F.when(mah_by_voltage == F.least(mah_by_charge, mah_by_voltage), "voltage")
        .otherwise("charge")
        .alias("limited_by"),
        expected_current.alias("expected_current"),
        (usable_mah / 1000 / expected_current * (HOUR_MS / SECOND_MS)).alias(
            "remaining_seconds"
        ),
    )
