"""Builders for small test inputs. All messages and samples are synthetic."""

import datetime
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flightlens.schemas import FEED_SCHEMA, TABLE_SCHEMAS

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def from_epoch_ms(ts_ms: int) -> datetime.datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return EPOCH + datetime.timedelta(milliseconds=ts_ms)


def field(name: str, unit: str, *values, **named_values) -> dict:
    """Build a message field; positional values are named by their index."""
    items = [
        *((str(i), value) for i, value in enumerate(values)),
        *named_values.items(),
    ]
    return {
        "name": name,
        "type": "float32",
        "unit": unit,
        "values": [{"name": n, "value": v} for n, v in items],
    }


def message(name: str, ts_ms: int, *fields: dict, **overrides) -> str:
    """Build a message line in the compact JSON format that ground stations write."""
    record = {
        "fields": fields,
        "gcs_timestamp_ms": ts_ms,
        "id": "0A",
        "instance": 0,
        "name": name,
        "setting": False,
    }
    return json.dumps(record | overrides, separators=(",", ":"), ensure_ascii=False)


def acceleration(ts_ms: int, z, x=0.0, y=0.0, name: str = "AccelSensor") -> str:
    """Build an acceleration message."""
    return message(
        name,
        ts_ms,
        field("x", "m/s^2", x),
        field("y", "m/s^2", y),
        field("z", "m/s^2", z),
    )


def attitude(ts_ms: int, roll=0.0, pitch=0.0, yaw=0.0, *extra_fields: dict) -> str:
    """Build an attitude message."""
    angles = (
        field("Roll", "degrees", roll),
        field("Pitch", "degrees", pitch),
        field("Yaw", "degrees", yaw),
    )
    return message("AttitudeState", ts_ms, field("q1", "", 1.0), *angles, *extra_fields)


def command_message(ts_ms: int, roll=0.0, pitch=0.0, yaw=0.0, thrust=0.5) -> str:
    """Build a command message."""
    values = {"Roll": roll, "Pitch": pitch, "Yaw": yaw, "Thrust": thrust}
    return message(
        "ActuatorDesired",
        ts_ms,
        *(field(name, "%", value) for name, value in values.items()),
    )


def battery_message(ts_ms: int, voltage=11.1, n_cells=3, *extra_fields: dict) -> str:
    """Build a battery message."""
    currents = (
        field(name, "A", 2.5) for name in ("Current", "AvgCurrent", "PeakCurrent")
    )
    fields = (
        field("Voltage", "V", voltage),
        *currents,
        field("ConsumedEnergy", "mAh", 80.0),
    )
    return message(
        "FlightBatteryState",
        ts_ms,
        *fields,
        field("NbCells", "", n_cells),
        *extra_fields,
    )


def make_bump_window_lines(start_ms: int, bump_offset_ms: int, z: float) -> list[str]:
    """Build lines for two seconds of level flight, with one bump inside that window as the last line."""
    timestamps = range(start_ms + 10, start_ms + 2000, 160)
    return [
        *map(attitude, timestamps),
        *(acceleration(t, -9.8) for t in timestamps),
        acceleration(start_ms + bump_offset_ms, z),
    ]


def make_feed_rows(
    lines: Iterable[str | None], first_seq: int = 0, drone_id: str = "a"
) -> list[tuple]:
    """Convert lines to feed rows with consecutive sequence numbers."""
    return [(seq, drone_id, EPOCH, line) for seq, line in enumerate(lines, first_seq)]


def feed(spark: SparkSession, *lines: str | None) -> DataFrame:
    """Build a feed DataFrame for one drone, using each line's index as ``seq``."""
    return spark.createDataFrame(
        make_arrow_table("telemetry_lines", make_feed_rows(lines)), FEED_SCHEMA
    )


def make_series_df(
    spark: SparkSession, columns: str, rows: Iterable[Sequence], drone_id: str = "a"
) -> DataFrame:
    """Build one drone's time series from ``(ts_ms, *values)`` rows, using each row's index as ``seq``."""
    value_cols = columns.split()
    schema = pa.schema(
        {"seq": "int64", "drone_id": "string", "ts_ms": "int64"}
        | dict.fromkeys(value_cols, "double")
    )
    records = [
        dict(zip(schema.names, (seq, drone_id, *row), strict=True))
        for seq, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of the named fleet table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_table_file(
    data_dir: Path, name: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Atomically add one Parquet file to a table directory, as a receiver would."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    staging_path = table_dir / "_arriving"
    pq.write_table(arrow_table, staging_path)
    staging_path.rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet'))):04}.parquet"
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete a job's latest checkpoint commit to simulate a crash just after the last batch's writes."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def read_sorted_lines(directory: Path, pattern: str = "*.txt") -> list[str]:
    """Return the sorted lines of all matching text files under a directory."""
    return sorted(
        line
        for path in directory.rglob(pattern)
        for line in path.read_text().splitlines()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
