"""Extract typed series from decoded entries. Supports batch and streaming input and never shuffles.

A measure uses only the message name and each field's name, unit and first value. Declared types
are ignored because senders serialize whole-number floats without a fractional part.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.angles import command_to_degrees, in_range
from flightlens.functions.columns import all_of, built_once, let
from flightlens.functions.values import as_integer, as_number
from flightlens.operators import layout
from flightlens.plans.shaping import with_column_evaluated_once
from flightlens.schemas import ANGLES, AXES, SAMPLE_ID


def first_value(field: Column) -> Column:
    """Return a field's first value as a VARIANT, or null if it has no values."""
    return F.get(field["values"], 0)["value"]


def numeric_fields(
    fields: Column, units: Sequence[str], parse_value: Callable[[Column], Column]
) -> Column:
    """Return (name, position, unit, number) for each field in ``units`` whose first value can be parsed."""

    def to_struct(field: Column, position: Column) -> Column:
        return F.struct(
            field["name"].alias("name"),
            position.alias("position"),
            field["unit"].alias("unit"),
            parse_value(first_value(field)).alias("number"),
        )

    matching_fields = F.filter(fields, lambda field: field["unit"].isin(*units))
    return F.filter(
        F.transform(matching_fields, to_struct),
        lambda field: field["number"].isNotNull(),
    )


@dataclass(frozen=True)
class Field:
    """Mapping from a message field to one output column of a measure."""

    column: str
    name: str
    units: tuple[str, ...]
    integer: bool = False
    convert: Callable[[Column], Column] = lambda number: number

    def read(self, fields: Column, strict_types: bool) -> Column:
        """Return the converted value of the last numeric field with a matching name and unit."""

        def parse_number(field: Column) -> Column:
            value = first_value(field)
            return (
                as_integer(value)
                if self.integer
                else as_number(value, integers=not strict_types)
            )

        matches = F.filter(
            fields,
            lambda field: (field["name"] == self.name)
            & field["unit"].isin(*self.units),
        )
        return self.convert(
            F.try_element_at(
                F.array_compact(F.transform(matches, parse_number)), F.lit(-1)
            )
        )

    def pattern(self, strict_types: bool) -> str:
        """Build a regex that matches this field in the standard layout and captures its numeric value."""
        number_pattern = (
            layout.INTEGER
            if self.integer
            else layout.FLOAT_LITERAL if strict_types else layout.NUMBER
        )
        return layout.field(
            layout.one_of([self.name]), layout.one_of(self.units), number_pattern
        )

    def parse(self, text: Column) -> Column:
        """Cast and convert the text captured by ``pattern``."""
        return self.convert(text.try_cast("bigint" if self.integer else "double"))


@dataclass(frozen=True, kw_only=True)
class Measure:
    """Specification for extracting a reading from one message type.

    All ``fields`` are required. If ``exclusive``, no numeric field with another name may use their units.
    The columns in ``angles`` must be within [-180, 180].
    """

    message: str
    fields: tuple[Field, ...]
    exclusive: bool = False
    angles: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The output column names."""
        return tuple(field.column for field in self.fields)

    @property
    def units(self) -> list[str]:
        """The sorted, distinct units allowed across all fields."""
        return sorted({unit for field in self.fields for unit in field.units})

    @built_once
    def reading(self, *, strict_types: bool = False) -> Column:
        """Return an entry's reading without range checks, or null if it is incomplete or another message type.

        With ``strict_types``, integer literals are not accepted where a float is expected.
        """
        return F.when(
            F.col("message") == self.message,
            self._from_fields(F.col("fields"), strict_types),
        )

    @built_once
    def usual_reading(self, *, strict_types: bool = False) -> Column:
        """Parse ``ts_ms`` and a valid ``reading`` from a raw line with a regex, or return null.

        This fast path requires the standard layout: each field appears once, in order, and no other
        field uses their units. A single regex then validates the line and captures its values, which
        is three times as fast as decoding it.
        """

        def parse_groups(groups: Column) -> Column:
            values = F.struct(
                *(
                    field.parse(groups[i]).alias(field.column)
                    for i, field in enumerate(self.fields)
                )
            )
            return F.struct(
                groups[len(self.fields)].try_cast("bigint").alias("ts_ms"),
                values.alias("reading"),
            )

        fields_pattern = layout.fields_subsequence_pattern(
            [field.pattern(strict_types) for field in self.fields], self.units
        )
        pattern = layout.message(layout.one_of([self.message]), fields_pattern)
        parsed_sample = layout.map_capture_groups(
            pattern, len(self.fields) + 1, parse_groups
        )
        valid_sample = let(
            parsed_sample,
            lambda sample: F.when(self.accepts(sample["reading"]), sample),
        )
        return F.when(
            F.col("line").endswith(f'"{self.message}","setting":false}}'), valid_sample
        )

    def accepts(self, reading: Column) -> Column:
        """Check that the reading is not null and its angles are in range."""
        return all_of(
            [reading.isNotNull(), *(in_range(reading[angle]) for angle in self.angles)]
        )

    def _from_fields(self, fields: Column, strict_types: bool) -> Column:
        """Build the reading struct, or return null if a field is missing or ``exclusive`` is violated."""

        def is_unexpected_field(field: Column) -> Column:
            is_unknown = field["unit"].isin(self.units) & ~field["name"].isin(
                [spec.name for spec in self.fields]
            )
            return (
                is_unknown
                & as_number(first_value(field), integers=not strict_types).isNotNull()
            )

        parsed = F.struct(
            *(
                field.read(fields, strict_types).alias(field.column)
                for field in self.fields
            )
        )
        complete = let(
            parsed,
            lambda values: F.when(
                all_of(values[name].isNotNull() for name in self.columns), values
            ),
        )
        return (
            F.when(~F.exists(fields, is_unexpected_field), complete)
            if self.exclusive
            else complete
        )


class MeasureInNameOrder(Measure):
    """A measure that sorts message fields by name and maps them to columns by position.

    It requires exactly one numeric field in its units per column, under any name. The configured
    field names are only those of the standard layout, and must be listed in sorted order.
    """

    def _from_fields(self, fields: Column, strict_types: bool) -> Column:
        def build_reading(sorted_fields: Column) -> Column:
            values = (
                field.convert(sorted_fields[i]["number"]).alias(field.column)
                for i, field in enumerate(self.fields)
            )
            return F.when(F.size(sorted_fields) == len(self.fields), F.struct(*values))

        parsed_fields = numeric_fields(
            fields,
            self.units,
            lambda value: as_number(value, integers=not strict_types),
        )
        return let(F.sort_array(parsed_fields), build_reading)


# Message names, field names and units, as the flight controller sends them.
_ELECTRICAL = ("V", "A", "mAh")
ACCELERATION = MeasureInNameOrder(
    message="AccelSensor", fields=tuple(Field(axis, axis, ("m/s^2",)) for axis in AXES)
)
ATTITUDE = Measure(
    message="AttitudeState",
    fields=(
        Field("roll", "Roll", ("degrees",)),
        Field("pitch", "Pitch", ("degrees",)),
        Field("yaw", "Yaw", ("degrees",)),
    ),
    exclusive=True,
    angles=ANGLES,
)
COMMAND = Measure(
    message="ActuatorDesired",
    fields=(
        Field("roll", "Roll", ("%",), convert=command_to_degrees),
        Field("pitch", "Pitch", ("%",), convert=command_to_degrees),
        Field("yaw", "Yaw", ("%",), convert=command_to_degrees),
        Field("thrust", "Thrust", ("%",)),
    ),
    angles=ANGLES,
)
BATTERY = Measure(
    message="FlightBatteryState",
    fields=(
        Field("instant_voltage", "Voltage", _ELECTRICAL),
        Field("instant_current", "Current", _ELECTRICAL),
        Field("average_current", "AvgCurrent", _ELECTRICAL),
        Field("peak_current", "PeakCurrent", _ELECTRICAL),
        Field("consumed_energy", "ConsumedEnergy", _ELECTRICAL),
        Field("n_cells", "NbCells", ("",), integer=True),
    ),
)
BAROMETER = Measure(
    message="BaroSensor",
    fields=(
        Field("altitude", "Altitude", ("m",)),
        Field("temperature", "Temperature", ("C",)),
        Field("pressure", "Pressure", ("kPa",)),
    ),
)
GYROSCOPE = Measure(
    message="GyroState", fields=tuple(Field(axis, axis, ("deg/s",)) for axis in AXES)
)
FILTERED_ACCELERATION = Measure(
    message="AccelState", fields=tuple(Field(axis, axis, ("m/s^2",)) for axis in AXES)
)

CORE_MEASURES = (ACCELERATION, ATTITUDE, COMMAND, BATTERY)
EXTRA_MEASURES = (GYROSCOPE, FILTERED_ACCELERATION, BAROMETER)
KNOWN_MEASURES = (*CORE_MEASURES, *EXTRA_MEASURES)


def extract(
    entries: DataFrame, measure: Measure, *, strict_types: bool = False
) -> DataFrame:
    """Extract one measure's series, with a row for each entry that has a complete, in-range reading."""
    matching_df = entries.where(F.col("message") == measure.message)
    readings_df = with_column_evaluated_once(
        matching_df, "reading", measure.reading(strict_types=strict_types)
    )
    return readings_df.where(measure.accepts(F.col("reading"))).select(
        *SAMPLE_ID, "reading.*"
    )


def extract_many(entries: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Extract several measures in one pass, returning ``message`` and value columns ``v1``, ``v2``, etc."""
    max_columns = max(len(measure.columns) for measure in measures)

    def extract_values(measure: Measure) -> Column:
        def to_array(reading: Column) -> Column:
            return F.when(
                measure.accepts(reading),
                F.array(*(reading[c].cast("double") for c in measure.columns)),
            )

        return let(measure.reading(), to_array)

    exploded_df = entries.withColumn(
        "numbers", F.explode_outer(F.array(*map(extract_values, measures)))
    )
    values = (F.get("numbers", i).alias(f"v{i + 1}") for i in range(max_columns))
    return exploded_df.where(F.col("numbers").isNotNull()).select(
        *SAMPLE_ID, "message", *values
    )


def accelerations(
    entries: DataFrame,
    message: str = ACCELERATION.message,
    *,
    strict_types: bool = False,
) -> DataFrame:
    """Extract ``x``, ``y`` and ``z`` in m/s^2. Pass ``"AccelState"`` for the controller's filtered values."""
    return extract(
        entries, replace(ACCELERATION, message=message), strict_types=strict_types
    )


def attitudes(entries: DataFrame, *, strict_types: bool = False) -> DataFrame:
    """Extract the measured ``roll``, ``pitch`` and ``yaw`` in degrees."""
    return extract(entries, ATTITUDE, strict_types=strict_types)


def commands(entries: DataFrame, *, strict_types: bool = False) -> DataFrame:
    """Extract the commanded ``roll``, ``pitch`` and ``yaw`` in degrees, and the unscaled ``thrust``."""
    return extract(entries, COMMAND, strict_types=strict_types)


def desired_attitudes(entries: DataFrame, *, strict_types: bool = False) -> DataFrame:
    """Extract the angles from each complete command."""
    return commands(entries, strict_types=strict_types).drop("thrust")


def desired_thrusts(entries: DataFrame, *, strict_types: bool = False) -> DataFrame:
    """Extract the thrust from each complete command."""
    return commands(entries, strict_types=strict_types).drop(*ANGLES)


def battery_states(entries: DataFrame, *, strict_types: bool = False) -> DataFrame:
    """Extract the voltage, currents, consumed charge and cell count reported by the battery monitor."""
    return extract(entries, BATTERY, strict_types=strict_types)
