"""Schemas of the input tables.

A *series* is a DataFrame with one row per sample: ``seq``, ``drone_id`` and ``ts_ms``, followed by its
value columns. ``ts_ms`` is in epoch milliseconds, and ``seq`` breaks ties between equal timestamps.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SAMPLE_ID = ("seq", "drone_id", "ts_ms")
AXES = ("x", "y", "z")
ANGLES = ("roll", "pitch", "yaw")
RATES = ("roll_rate", "pitch_rate", "yaw_rate")
POWER_COLUMNS = (
    "instant_voltage",
    "instant_current",
    "average_current",
    "peak_current",
    "consumed_energy",
)
MOUNT_ANGLES = ("mount_roll", "mount_pitch", "mount_yaw")

# A gap between samples longer than this ends a flight.
FLIGHT_GAP_MS = 60_000


def _table_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _double_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


def _series_schema(*doubles: str, **others: DataType) -> StructType:
    return _table_schema(
        seq=LongType(),
        drone_id=StringType(),
        ts_ms=LongType(),
        **_double_columns(*doubles),
        **others,
    )


FEED_SCHEMA = _table_schema(
    seq=LongType(),
    drone_id=StringType(),
    received_at=TimestampType(),
    line=StringType(),
)

TABLE_SCHEMAS = {
    "telemetry_lines": FEED_SCHEMA,
    "flight_logs": _table_schema(
        log_id=LongType(),
        file_path=StringType(),
        uploaded_at=TimestampType(),
        content=StringType(),
    ),
    "accel_samples": _series_schema(*AXES),
    "attitude_samples": _series_schema(*ANGLES),
    "command_samples": _series_schema(*ANGLES, "thrust"),
    "gyro_samples": _series_schema(*RATES),
    "battery_samples": _series_schema(*POWER_COLUMNS, n_cells=IntegerType()),
    "baro_samples": _series_schema("altitude", "temperature", "pressure"),
    "bump_reviews": _table_schema(
        review_id=LongType(),
        drone_id=StringType(),
        ts_ms=LongType(),
        is_bump=BooleanType(),
        reviewed_at=TimestampType(),
        note=StringType(),
    ),
    "drones": _table_schema(
        drone_id=StringType(),
        site=StringType(),
        model=StringType(),
        capacity_mah=IntegerType(),
        **_double_columns(*MOUNT_ANGLES),
    ),
}
