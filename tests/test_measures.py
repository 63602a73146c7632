"""Test typed series extraction from decoded entries. All lines, including the malformed ones, are synthetic."""

import pytest

from flightlens.operators import measures
from flightlens.operators.decode import messages
from flightlens.operators.measures import ATTITUDE, BAROMETER, COMMAND, Field, Measure
from flightlens.operators.readings import read_lines, read_series
from flightlens.sources.fleet import Fleet
from tests.builders import (
    acceleration,
    attitude,
    battery_message,
    command_message,
    feed,
    field,
    message,
)
from tests.compare import assert_rows_equal


def entries(spark, *lines):
    return messages(feed(spark, *lines))


def values(series):
    return series.drop("drone_id", "ts_ms")


def test_acceleration_takes_exactly_three_fields_in_name_order(spark):
    def make_accel_line(*axis_values):
        return message(
            "AccelSensor",
            1,
            field("temperature", "deg C", 20.5),
            *(field(n, "m/s^2", v) for n, v in axis_values),
        )

    entries_df = entries(
        spark,
        make_accel_line(("z", 3.0), ("x", 1.0), ("y", 2.0)),
        make_accel_line(("b", 9.0), ("b", 8.0), ("Z", 7.0)),
        make_accel_line(("w", "n/a"), ("x", 1), ("y", 2), ("z", 3)),
        make_accel_line(("w", 0.0), ("x", 1.0), ("y", 2.0), ("z", 3.0)),
        make_accel_line(("x", 1.0), ("y", 2.0), ("z", "3.0")),
    )
    assert_rows_equal(
        values(measures.accelerations(entries_df)),
        [(0, 1.0, 2.0, 3.0), (1, 7.0, 9.0, 8.0), (2, 1.0, 2.0, 3.0)],
    )


def test_filtered_acceleration_is_extracted_only_when_requested(spark):
    entries_df = entries(spark, acceleration(1, -9.5, name="AccelState"))
    assert measures.accelerations(entries_df).isEmpty()
    assert_rows_equal(
        values(measures.accelerations(entries_df, "AccelState")), [(0, 0.0, 0.0, -9.5)]
    )


def test_attitude_requires_exactly_roll_pitch_and_yaw_within_range(spark):
    duplicate_fields = (
        field("Roll", "degrees", 7.0),
        field("Roll", "degrees", None),
        field("Yaw", "degrees"),
    )
    entries_df = entries(
        spark,
        attitude(1, 180.0, -180, 3.0),
        attitude(1, 1.0, 2.0, 3.0, *duplicate_fields),
        attitude(1, 180.1),
        attitude(1, 1.0, 2.0, 3.0, field("Trim", "degrees", 0.5)),
        attitude(1, True),
    )
    assert_rows_equal(
        values(measures.attitudes(entries_df)),
        [(0, 180.0, -180.0, 3.0), (1, 7.0, 2.0, 3.0)],
    )


def test_commands_are_scaled_to_degrees_and_require_numeric_thrust(spark):
    entries_df = entries(
        spark,
        command_message(1, 0.5, -1, 2, 0.25),
        command_message(1, 2.1),
        command_message(1, thrust="off"),
    )
    assert_rows_equal(
        values(measures.desired_attitudes(entries_df)), [(0, -45.0, 90.0, -180.0)]
    )
    assert_rows_equal(values(measures.desired_thrusts(entries_df)), [(0, 0.25)])


def test_strict_types_reject_integer_literals(spark):
    entries_df = entries(
        spark,
        command_message(1, thrust=-1),
        command_message(1, thrust=-1.0),
        command_message(1).replace("0.5", "-1e0"),
    )
    assert_rows_equal(
        values(measures.desired_thrusts(entries_df)), [(0, -1.0), (1, -1.0), (2, -1.0)]
    )
    assert_rows_equal(
        values(measures.desired_thrusts(entries_df, strict_types=True)),
        [(1, -1.0), (2, -1.0)],
    )


def test_cell_count_must_be_an_integer_literal(spark):
    entries_df = entries(
        spark,
        battery_message(1, 12, 3),
        battery_message(1, 12.5, 4.0),
        battery_message(1, 12.5, 4, field("NbCells", "", 3.5)),
    )
    states = measures.battery_states(entries_df).select(
        "seq", "instant_voltage", "n_cells"
    )
    assert_rows_equal(states, [(0, 12.0, 3), (2, 12.5, 4)])
    assert_rows_equal(
        measures.battery_states(entries_df, strict_types=True).select("seq"), [(2,)]
    )


def test_extract_many_supports_custom_measures(spark):
    quality_measure = Measure(
        message="ReceiverStatus",
        fields=(Field("quality", "Quality", ("%",), integer=True),),
    )
    barometer_fields = (
        field("Pressure", "kPa", 94.7),
        field("Temperature", "C", 21),
        field("Altitude", "m", 566.5),
    )
    entries_df = entries(
        spark,
        message("ReceiverStatus", 1, field("Quality", "%", 88, 12)),
        message("BaroSensor", 1, *barometer_fields),
        message(
            "BaroSensor", 1, *barometer_fields[:2], field("Altitude", "ft", 1858.6)
        ),
    )
    assert_rows_equal(
        values(measures.extract_many(entries_df, [quality_measure, BAROMETER])),
        [(0, "ReceiverStatus", 88.0, None, None), (1, "BaroSensor", 566.5, 21.0, 94.7)],
    )


def test_only_malformed_lines_and_out_of_range_angles_are_rejected(spark):
    lines = [
        attitude(1),
        "cut off {",
        attitude(1, 200.0),
        command_message(1, -2.5),
        attitude(1, None),
        acceleration(1, 0.0),
    ]
    parsed_df = read_lines(feed(spark, *lines), [ATTITUDE, COMMAND])
    assert_rows_equal(
        parsed_df.select("seq", "reject_reason", "line"),
        [
            (0, None, None),
            (1, "not_object", lines[1]),
            (2, "out_of_range", lines[2]),
            (3, "out_of_range", lines[3]),
        ],
    )


@pytest.mark.parametrize("strict_types", [False, True])
@pytest.mark.parametrize(
    "measure", measures.CORE_MEASURES, ids=lambda measure: measure.message
)
def test_read_series_matches_full_decoding(spark, awkward_fleet, measure, strict_types):
    base_lines = [
        acceleration(1, 7.5),
        attitude(1, 7.5),
        command_message(1, thrust=7.5),
        battery_message(1, 7.5),
    ]
    literal_variants = [
        line.replace("7.5", n)
        for line in base_lines
        for n in ("7", "75E-1", "1e999", "07.5", "7.", '"7.5"')
    ]
    edge_cases = feed(
        spark,
        *literal_variants,
        attitude(1, 1.0, 2.0, 3.0, field("Roll", "degrees", 4.0)),
        attitude(1, 1.0, 2.0, 3.0, field("Trim", "degrees", 4.0)),
        attitude(
            1, 1.0, 2.0, 3.0, field("Trim", "degrees ", 4.0), field("Note", "", "fine")
        ),
        battery_message(
            1, 12.0, 3, field("Voltage", "mAh", 5.0), field("NbCells", "", 4)
        ),
    )
    lines = Fleet(spark, awkward_fleet).table("telemetry_lines").union(edge_cases)
    expected_df = measures.extract(messages(lines), measure, strict_types=strict_types)
    assert_rows_equal(
        read_series(lines, measure, strict_types=strict_types), expected_df, tolerance=0
    )


def test_fast_path_covers_nearly_all_readings_in_typical_feed(spark, sample_fleet):
    lines = Fleet(spark, sample_fleet).table("telemetry_lines")
    for measure in measures.CORE_MEASURES:
        assert (
            lines.where(measure.usual_reading().isNotNull()).count()
            > 0.95 * read_series(lines, measure).count()
        )
