"""Detect motor imbalance. A motor driven harder than the others suggests a damaged rotor or arm."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import utc_date
from flightlens.functions.columns import let, sum_of
from flightlens.functions.values import as_number
from flightlens.plans.shaping import with_column_evaluated_once

# Names, unit and neutral (motor stopped) pulse width, as the flight controller sends them.
MOTOR_MESSAGE = "ActuatorCommand"
PULSE_FIELD = "Channel"
PULSE_UNIT = "us"
NEUTRAL_PULSE = 1050


def motor_imbalance(messages: DataFrame, n_motors: int = 4) -> DataFrame:
    """Compute pulse statistics and ``mean_excess`` over the all-motor mean per drone, UTC date and ``motor``.

    Only messages with a numeric pulse above neutral for every motor are included. If a field or motor
    is duplicated, the last occurrence is used, even if it is not numeric.
    """

    def find_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.try_element_at(F.filter(items, predicate), F.lit(-1))

    def extract_pulses(field: Column) -> Column:
        def get_pulse(motor: int) -> Column:
            return as_number(
                find_last(field["values"], lambda item: item["name"] == str(motor))[
                    "value"
                ]
            )

        return F.array(*map(get_pulse, range(n_motors)))

    channel = find_last(
        F.col("fields"),
        lambda field: (field["name"] == PULSE_FIELD) & (field["unit"] == PULSE_UNIT),
    )
    commands = with_column_evaluated_once(
        messages.where(F.col("message") == MOTOR_MESSAGE),
        "pulses",
        let(channel, extract_pulses),
    )
    active_commands = commands.where(
        F.forall("pulses", lambda pulse: pulse > NEUTRAL_PULSE)
    )
    all_motor_mean = sum_of(
        F.col("pulses")[motor] / n_motors for motor in range(n_motors)
    )
    return (
        active_commands.select(
            "drone_id",
            "ts_ms",
            all_motor_mean.alias("level"),
            F.posexplode("pulses").alias("motor", "pulse"),
        )
        .groupBy("drone_id", utc_date("ts_ms").alias("event_date"), "motor")
        .agg(
            F.count("*").alias("n_messages"),
            F.avg("pulse").alias("mean_pulse"),
            F.max("pulse").alias("max_pulse"),
            F.avg(F.col("pulse") - F.col("level")).alias("mean_excess"),
        )
    )
