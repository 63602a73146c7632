"""Synthetic drone data covering edge cases that are rare in the sample fleets.

Flights last half an hour, cross midnight and the Unix epoch, and have gaps exactly at each threshold
or one millisecond over. Samples include tied timestamps, duplicates, stuck readings and non-finite values;
lines are resent, reformatted and deliberately corrupted. Arrival order is independent of event time.
"""

import json
import math
import random
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import make_arrow_table, from_epoch_ms, field, message

MIDNIGHT_MS = 1_741_046_400_000
TAKEOFF_TIMES_MS = {
    "edge-1": MIDNIGHT_MS - 600_000,
    "édge 2+%": MIDNIGHT_MS - 600_000,
    "edge-3": -600_000,
}
BOUNDARY_GAPS_MS = (
    249,
    250,
    251,
    500,
    501,
    999,
    1000,
    1001,
    2000,
    2001,
    4999,
    5000,
    59_999,
    60_000,
    60_001,
)


def _generate_timestamps(
    rng: random.Random, takeoff_ms: int, dense_ms: int, sparse_ms: int
) -> Iterator[int]:
    """Yield timestamps that are dense around each ten-minute boundary and sparse in between."""
    ts_ms = takeoff_ms - 3000
    while ts_ms < takeoff_ms + 1_803_000:
        yield ts_ms
        offset_ms = (ts_ms + 3000) % 600_000
        if offset_ms < 6000:
            ts_ms += rng.choice((0, 1, dense_ms, dense_ms, dense_ms, 2 * dense_ms))
        else:
            gap_ms = (
                rng.choice(BOUNDARY_GAPS_MS)
                if rng.random() < 0.1
                else 50 * rng.randrange(sparse_ms // 50)
            )
            ts_ms += min(gap_ms, 600_000 - offset_ms)


def _make_repeating_sampler(
    rng: random.Random, sampler: Callable[[], tuple], repeat_prob: float
) -> Callable[[], tuple]:
    """Wrap a sampler so it occasionally repeats its last value for a while, simulating a stuck sensor."""
    last_value, is_stuck = sampler(), False

    def next_value() -> tuple:
        nonlocal last_value, is_stuck
        is_stuck = rng.random() < (repeat_prob if is_stuck else 0.05)
        last_value = last_value if is_stuck else sampler()
        return last_value

    return next_value


def _generate_samples(
    rng: random.Random, sampler: Callable[[], tuple], dense_ms: int
) -> list[tuple]:
    rows = [
        [drone, ts_ms, *sampler()]
        for drone, start in TAKEOFF_TIMES_MS.items()
        for ts_ms in _generate_timestamps(rng, start, dense_ms, 4500)
    ]
    for row in rng.sample(rows, len(rows) // 50):
        row[rng.randrange(2, 5)] = rng.choice((None, math.nan, math.inf, -math.inf))
    rng.shuffle(rows)
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows, -100)]
    return rng.sample(
        numbered_rows + rng.sample(numbered_rows, len(rows) // 20),
        len(rows) + len(rows) // 20,
    )


def _random_vertical_acceleration(rng: random.Random) -> float:
    spikes = (
        rng.uniform(-5, 5),
        rng.uniform(-5, 5),
        5.0,
        -5.0,
        -156.875,
        156.875,
        rng.uniform(-90, 60),
    )
    return rng.choice(spikes) if rng.random() < 0.2 else rng.gauss(-9.8, 0.3)


def _random_angle(rng: random.Random) -> float:
    return (
        rng.choice((180.0, -180.0, 180.5, 0.0))
        if rng.random() < 0.03
        else rng.gauss(0, 15)
    )


def _random_stick_input(rng: random.Random) -> float:
    return (
        rng.choice((2.0, -2.0, 2.01, 0.5, 0.0))
        if rng.random() < 0.1
        else rng.gauss(0, 0.3)
    )


def _random_line(rng: random.Random, ts_ms: int) -> str:
    def fuzz_type(value: float):
        return (
            rng.choice((round(value), str(value), None, True))
            if rng.random() < 0.02
            else value
        )

    def make_alarm() -> dict:
        return field(
            "Alarm",
            "",
            Radio=rng.choice(
                ("OK", "Warning", "Warning", "Warning", "Warning", "ok", 3)
            ),
        )

    def random_gain():
        return rng.choice((1, 1.0, 1, 1.0, 1.5, "1", None))

    def make_counter(name: str) -> dict:
        return field(
            name,
            rng.choice(("bytes", "count")),
            rng.choice((0, 7, 900, 2**32 - 1, 2**32, -1, 8.0)),
        )

    weighted_factories = (
        (
            8,
            lambda: builders.acceleration(
                ts_ms,
                fuzz_type(_random_vertical_acceleration(rng)),
                rng.gauss(0, 1),
                fuzz_type(rng.gauss(0, 1)),
            ),
        ),
        (
            5,
            lambda: builders.attitude(
                ts_ms,
                fuzz_type(_random_angle(rng)),
                _random_angle(rng),
                rng.uniform(-180, 180),
            ),
        ),
        (
            3,
            lambda: builders.command_message(
                ts_ms,
                _random_stick_input(rng),
                fuzz_type(_random_stick_input(rng)),
                _random_stick_input(rng),
                rng.choice((-1, 0.4)),
            ),
        ),
        (
            1,
            lambda: builders.battery_message(
                ts_ms, fuzz_type(rng.uniform(9, 13)), rng.choice((3, 3, 3, 4.0, "3"))
            ),
        ),
        (
            1,
            lambda: builders.acceleration(
                ts_ms,
                fuzz_type(-9.5),
                name=rng.choice(("AccelState", "accelsensor", "")),
            ),
        ),
        (2, lambda: message("SystemAlarms", ts_ms, make_alarm(), make_alarm())),
        (
            2,
            lambda: message(
                "FlightTelemetryStats",
                ts_ms,
                make_counter("TxBytes"),
                make_counter("RxBytes"),
                make_counter("TxBytes"),
            ),
        ),
        (
            1,
            lambda: message(
                "Tuning",
                ts_ms,
                field("Gain", "", random_gain(), Yaw=2),
                setting=True,
                instance=ts_ms % 2,
            ),
        ),
    )
    line = rng.choices(
        [factory for _, factory in weighted_factories],
        [weight for weight, _ in weighted_factories],
    )[0]()
    if rng.random() > 0.1:
        return line
    reformatted = json.dumps(json.loads(line), sort_keys=True)
    escaped = line.replace('"A', '"\\u0041')
    return rng.choice(
        (
            reformatted,
            escaped,
            f" {line} ",
            line[:-9],
            line + line,
            line.replace('"id"', '"Id"'),
            "",
            "17",
        )
    )


def _generate_feed_and_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    sent = [
        (drone, t, _random_line(rng, t))
        for drone, start in TAKEOFF_TIMES_MS.items()
        for t in _generate_timestamps(rng, start, 40, 4500)
    ]
    received = rng.sample(sent, len(sent) * 19 // 20) + rng.sample(
        sent, len(sent) // 20
    )
    rng.shuffle(received)
    feed = [
        (seq, drone, from_epoch_ms(t + rng.randrange(-200, 900)), line)
        for seq, (drone, t, line) in enumerate(received, -100)
    ]

    logs = [
        ("logs/drone=/none.jsons", sent[0][2]),
        ("logs/drone=edge-1/null.jsons", None),
    ]
    for drone in TAKEOFF_TIMES_MS:
        lines = [line for sender, _, line in sent if sender == drone]
        for chunk, separator in (
            (lines[:150], "\n"),
            (lines[100:400], "\r\n"),
            (lines[:150], "\n \t\n"),
        ):
            logs.append(
                (f"logs/drone={drone}/drone=other/flight.jsons", separator.join(chunk))
            )
    return [*feed, (-101, "edge-1", from_epoch_ms(0), None)], [
        (i, path, from_epoch_ms(0), text) for i, (path, text) in enumerate(logs)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def random_battery_reading() -> tuple:
        voltage = 4 * rng.choice(
            (0.0, 3.3, 3.45, 3.5, 3.55, 3.55, 3.55, 3.59, 3.6, rng.uniform(3.2, 3.7))
        )
        return (
            voltage,
            rng.uniform(0, 20),
            5.0,
            25.0,
            rng.choice((0.0, *[rng.uniform(1, 2000)] * 30)),
            4,
        )

    feed, logs = _generate_feed_and_logs(rng)
    accelerations = _generate_samples(
        rng,
        _make_repeating_sampler(
            rng,
            lambda: (
                rng.gauss(0, 1),
                rng.gauss(0, 1),
                _random_vertical_acceleration(rng),
            ),
            0.85,
        ),
        50,
    )
    reviewed_samples = enumerate(rng.sample(accelerations, 300))
    return {
        "telemetry_lines": feed,
        "flight_logs": logs,
        "accel_samples": accelerations,
        "attitude_samples": _generate_samples(
            rng,
            lambda: (
                _random_angle(rng),
                _random_angle(rng),
                float(rng.randrange(-180, 181, 45)),
            ),
            100,
        ),
        "command_samples": _generate_samples(
            rng,
            lambda: (
                _random_stick_input(rng),
                _random_stick_input(rng),
                _random_stick_input(rng),
                rng.random(),
            ),
            200,
        ),
        "gyro_samples": _generate_samples(
            rng, lambda: (rng.gauss(0, 9), rng.gauss(1, 9), 0.0), 200
        ),
        "battery_samples": _generate_samples(
            rng, _make_repeating_sampler(rng, random_battery_reading, 0.95), 400
        ),
        "baro_samples": _generate_samples(
            rng,
            lambda: (rng.choice((0.0, *[rng.gauss(100, 0.4)] * 30)), 20.0, 99.0),
            400,
        ),
        "bump_reviews": [
            (i, row[1], row[2], rng.choice((True, False, None)), from_epoch_ms(0), None)
            for i, row in reviewed_samples
        ],
        "drones": [
            ("edge-1", "Ñ", None, None, 90.0, math.nan, None),
            ("édge 2+%", "Ñ", "kite", 900, 1.0, -2.0, 180.0),
        ],
    }


def write_edge_case_fleet(sample_dir: Path, output_dir: Path, seed: int = 7) -> None:
    """Write a sample fleet's tables to ``output_dir`` with the edge-case rows added."""
    for name, rows in generate_edge_case_tables(seed).items():
        edge_case_table = make_arrow_table(name, rows)
        sample_table = pq.read_table(sample_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, sample_table]),
            output_dir / f"{name}.parquet",
        )
