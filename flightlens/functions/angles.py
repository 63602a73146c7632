"""Helpers for angles in degrees: range checks, wraparound and conversion to and from controller commands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName, all_of, as_column

MAX_ANGLE = 180.0
FULL_TURN = 360.0

# The command value that represents +180 degrees. The sign is inverted: a command of 1 means -90 degrees.
COMMAND_AT_MAX_ANGLE = -2.0


def in_range(*angles: ColumnOrName) -> Column:
    """Check whether all angles are within [-180, 180]."""
    return all_of(as_column(angle).between(-MAX_ANGLE, MAX_ANGLE) for angle in angles)


def command_to_degrees(command: ColumnOrName) -> Column:
    """Convert a controller command value to degrees."""
    return as_column(command) * MAX_ANGLE / COMMAND_AT_MAX_ANGLE


def degrees_to_command(angle: ColumnOrName) -> Column:
    """Convert degrees to a controller command value."""
    return as_column(angle) * COMMAND_AT_MAX_ANGLE / MAX_ANGLE


def wrap_angle(angle: Column) -> Column:
    """Wrap an angle to [-180, 180), with no precision loss for angles already in range."""
    remainder = angle % FULL_TURN
    return (
        F.when(remainder >= MAX_ANGLE, remainder - FULL_TURN)
        .when(remainder < -MAX_ANGLE, remainder + FULL_TURN)
        .otherwise(remainder)
    )


def angular_distance(angle1: ColumnOrName, angle2: ColumnOrName) -> Column:
    """Return the shortest distance between two angles, from 0 to 180 degrees."""
    return F.abs(wrap_angle(as_column(angle1) - as_column(angle2)))


def tilt(roll: ColumnOrName = "roll", pitch: ColumnOrName = "pitch") -> Column:
    """Return the greater of absolute roll and absolute pitch."""
    return F.greatest(F.abs(roll), F.abs(pitch))
