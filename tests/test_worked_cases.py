"""Tests for report queries on small synthetic datasets against hand-calculated results."""

import datetime
import math

import pytest

from flightlens.cli import QUERIES
from flightlens.schemas import TABLE_SCHEMAS
from tests.builders import (
    EPOCH,
    acceleration,
    from_epoch_ms,
    attitude,
    append_table_file,
    make_feed_rows,
    field,
    message,
)
from tests.compare import assert_rows_equal
from tests.overlap import run_concurrently

EPOCH_DATE = datetime.date(1970, 1, 1)


def samples(*rows: tuple) -> list[tuple]:
    """Build sample rows for one drone from ``(ts_ms, *values)`` tuples, using the row index as ``seq``."""
    return [(seq, "a", *row) for seq, row in enumerate(rows)]


def make_vertical_samples(*rows: tuple) -> list[tuple]:
    return samples(*((ts_ms, 0, 0, z) for ts_ms, z in rows))


def lines(name: str, *rows: tuple, **envelope) -> dict:
    return {
        "telemetry_lines": make_feed_rows(
            message(name, ts_ms, *fields, **envelope) for ts_ms, *fields in rows
        )
    }


# Nine samples of -10 and one of -40: mean -13, standard deviation 9.49, so the last has an absolute z-score of 2.85.
BUMP_SAMPLES = [*((ts_ms, -10) for ts_ms in range(0, 900, 100)), (1500, -40)]

CASES = {
    # Roll lags the command by 200 ms with a 1-degree error. A 250 ms lag ties on error; the smaller lag is chosen.
    "control_lag": (
        {
            "command_samples": samples(
                *((100 * n, -n / 10, 0, 0, 0.5) for n in range(12))
            ),
            "attitude_samples": samples(
                *((100 * n + 200, 9 * n + 1, 0, 0) for n in range(12))
            ),
        },
        [("a", 200, 12, 1.0)],
    ),
    # Over 500 ms, roll increases by 5 degrees and yaw by 20 (wrapping at 180). The last gyro sample has no later attitude.
    "gyro_bias_check": (
        {
            "attitude_samples": samples((0, 0, 0, 170), (500, 5, 0, -170)),
            "gyro_samples": samples(
                (0, 11, 1, 40), (400, 14, -4, 43), (500, 99, 99, 99)
            ),
        },
        [("a", "roll", 2, 2.5), ("a", "pitch", 2, -1.5), ("a", "yaw", 2, 1.5)],
    ),
    "vibration_spectrum": (
        {
            "accel_samples": make_vertical_samples(
                *(
                    (t, 2 * math.sin(math.tau * 3 * t / 1000) - 9.8)
                    for t in range(0, 3000, 50)
                )
            )
        },
        [("a", 0, 40, 3.0, 2.0)],
    ),
    # After 500 ms the variance is 0.75, so the Kalman gain is 3/4. An invalid reading is skipped and a gap resets the filter.
    "altitude_filter": (
        {
            "baro_samples": samples(
                (0, 100, 9, 9), (200, 0, 9, 9), (500, 104, 9, 9), (60_501, 50, 9, 9)
            )
        },
        [
            (0, "a", 0, 100.0, 0.25),
            (2, "a", 500, 103.0, 0.1875),
            (3, "a", 60_501, 50.0, 0.25),
        ],
    ),
    "heading_unwrap": (
        {
            "attitude_samples": samples(
                (0, 0, 0, 170), (1, 0, 0, -170), (2, 0, 0, 10), (60_003, 0, 0, -175)
            )
        },
        [
            (0, "a", 0, 0, 0, 170.0),
            (1, "a", 1, 0, 1, 190.0),
            (2, "a", 2, 0, 1, 370.0),
            (3, "a", 60_003, 60_003, 0, -175.0),
        ],
    ),
    # An average of 15 A and 160 W over 0.01 hours.
    "flight_energy": (
        {
            "battery_samples": samples(
                (0, 12, 10, 1, 1, 100, 3),
                (9, 0, 5, 1, 1, 1, 3),
                (36_000, 10, 20, 1, 1, 240, 3),
            )
        },
        [("a", 0, 36_000, 2, 150.0, 1.6, 140.0)],
    ),
    "alarm_intervals": (
        lines(
            "SystemAlarms",
            *(
                (t, field("Alarm", "", Radio=state))
                for t, state in [(0, "Low"), (9, "OK"), (5, "Low"), (10, "Off")]
            ),
            (60_011, field("Alarm", "", Radio="OK")),
        ),
        [
            ("a", "Radio", 0, "Low", 0, 5, 2, "OK"),
            ("a", "Radio", 3, "Off", 10, 10, 1, None),
        ],
    ),
    "settings_history": (
        lines(
            "Tuning",
            *(
                (t, field("Gain", "", value))
                for t, value in enumerate([1, 1.0, None, "1"])
            ),
            setting=True,
        ),
        [
            ("a", "Tuning", 0, "Gain", "0", 0, 1.0, None, 0, 3),
            ("a", "Tuning", 0, "Gain", "0", 3, None, "1", 3, None),
        ],
    ),
    # The counter increases by 50, then resets to 20. The reading after the gap adds nothing to the total.
    "link_counter_totals": (
        lines(
            "FlightTelemetryStats",
            *(
                (t, field("Tx", "bytes", count))
                for t, count in [(0, 100), (1, 150), (2, 20), (3, 8.0), (60_003, 900)]
            ),
        ),
        [("a", "Tx", EPOCH_DATE, 4, 1, 70)],
    ),
    "late_line_audit": (
        {
            "telemetry_lines": make_feed_rows(map(attitude, [5000, 3000, 2999]))
            + make_feed_rows([attitude(1000)], 3, "b")
        },
        [("a", 3, 2, 1, 1, 2001), ("b", 1, 0, 0, 1, 4000)],
    ),
    # The bump deviates by 2.08x the mean, so only a ratio threshold of 5 misses it. A constant window triggers at ratio 0.
    "detector_sweep": (
        {
            "accel_samples": make_vertical_samples(
                *BUMP_SAMPLES, (2000, -10), (2100, -10)
            ),
            "bump_reviews": [
                (n, "a", t, n == 1, EPOCH, None) for n, t in enumerate([5, 7, 2001])
            ],
        },
        [
            (ratio, num_stddevs, *metrics)
            for ratio, *metrics in [
                (0.0, 1, 1, 0, 0, 0.5, 1.0),
                (0.75, 1, 0, 0, 1, 1.0, 1.0),
                (5.0, 0, 0, 1, 1, None, 0.0),
            ]
            for num_stddevs in (1.0, 1.8, 2.5)
        ],
    ),
    "bump_context": (
        {
            "accel_samples": make_vertical_samples(*BUMP_SAMPLES),
            "attitude_samples": samples((499, 80, 0, 0), (500, 3, -7, 90)),
            "battery_samples": samples(
                (1500, 0, 1, 1, 1, 1, 3),
                (2500, 11, 1, 1, 1, 1, 3),
                (2501, 9, 1, 1, 1, 1, 3),
            ),
            "baro_samples": samples(
                (2000, 98, 9, 9), (600, 100, 9, 9), (2400, 0, 9, 9)
            ),
        },
        [("a", 1500, -40.0, 7.0, 11.0, -2.0)],
    ),
    # Drone b's only valid reading is a fleet-wide outlier and is joined to the first attitude. The integer -90 is ignored.
    "arrival_time_bump_alerts": (
        {
            "telemetry_lines": [
                (seq, drone_id, from_epoch_ms(5000 + seq), line)
                for seq, (drone_id, line) in enumerate(
                    [
                        ("a", attitude(0)),
                        *(("a", acceleration(ts_ms, -10.0)) for ts_ms in range(9)),
                    ]
                    + [
                        ("b", line)
                        for line in (
                            attitude(1),
                            attitude(7, 60.0),
                            acceleration(8, -40.0),
                        )
                    ]
                    + [("b", acceleration(9, -90))]
                )
            ]
        },
        [("b", 8, 12, -40.0, 5000)],
    ),
    # Only the first two messages have all motors above neutral. Their means are 1500 and 1200.
    "motor_imbalance": (
        lines(
            "ActuatorCommand",
            (
                0,
                field("Channel", "us", 1, 1, 1, 1),
                field("Channel", "us", 1400, 1500, 1500, 1600, 9),
            ),
            (1, field("Channel", "us", 9, 1200, 1200, 1200.0, **{"0": 1200})),
            (2, field("Channel", "us", 1050, 1900, 1900, 1900)),
            (3, field("Channel", "us", 1900, 1900, 1900, 1900, **{"3": "1900"})),
            (4, field("Channel", "ms", 1900, 1900, 1900, 1900)),
        ),
        [
            ("a", EPOCH_DATE, 0, 2, 1300.0, 1400.0, -50.0),
            ("a", EPOCH_DATE, 1, 2, 1350.0, 1500.0, 0.0),
            ("a", EPOCH_DATE, 2, 2, 1350.0, 1500.0, 0.0),
            ("a", EPOCH_DATE, 3, 2, 1400.0, 1600.0, 50.0),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(request, spark, tmp_path, name):
    def check_query(name: str) -> None:
        tables, expected = CASES[name]
        for table in TABLE_SCHEMAS:
            append_table_file(tmp_path / name, table, tables.get(table, []))
        assert_rows_equal(QUERIES[name](spark, str(tmp_path / name)), expected)

    run_concurrently(request, check_query)
