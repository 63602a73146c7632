"""Tests for angle, vector and time column expressions."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from flightlens.functions.angles import (
    command_to_degrees,
    degrees_to_command,
    angular_distance,
    wrap_angle,
)
from flightlens.functions.clock import floor_to, intervals_around, iso_utc, utc_date
from flightlens.functions.geometry import Vector
from flightlens.operators.series import rotate
from tests.builders import make_series_df
from tests.compare import assert_rows_equal


def test_rotates_about_x_then_y_then_z(spark):
    cases = [
        ((90, 0, 0), (0, 1, 0), (0.0, 0.0, 1.0)),
        ((0, 90, 0), (1, 0, 0), (0.0, 0.0, -1.0)),
        ((0, 0, 90), (1, 0, 0), (0.0, 1.0, 0.0)),
        ((90, 90, 0), (0, 1, 0), (1.0, 0.0, 0.0)),
        ((30, 45, 60), (1, 2, 3), (1.424704, 2.931761, 1.837117)),
    ]
    vectors_df = make_series_df(
        spark,
        "roll pitch yaw x y z",
        [(0, *angles, *vector) for angles, vector, _ in cases],
    )
    rotated_df = rotate(vectors_df, "roll", "pitch", "yaw").select("seq", "x", "y", "z")
    assert_rows_equal(
        rotated_df, [(seq, *case[2]) for seq, case in enumerate(cases)], tolerance=1e-6
    )


def test_rotation_preserves_length_and_is_invertible(spark):
    rng = random.Random(1)
    rows = [(0, *(rng.uniform(-180, 180) for _ in range(6))) for _ in range(200)]
    rotated_df = rotate(
        make_series_df(spark, "roll pitch yaw x y z", rows), "roll", "pitch", "yaw"
    )
    restored_vector = (
        Vector.of()
        .about_z(-F.col("yaw"))
        .about_y(-F.col("pitch"))
        .about_x(-F.col("roll"))
    )
    expected = [(seq, math.hypot(*row[4:]), *row[4:]) for seq, row in enumerate(rows)]
    assert_rows_equal(
        rotated_df.select("seq", Vector.of().length(), *restored_vector), expected
    )


def test_command_scaling_flips_sign_and_is_invertible(spark):
    commands_df = make_series_df(spark, "stick", [(0, 0.5), (0, -1.0), (0, 2.0)])
    degrees = command_to_degrees("stick")
    assert_rows_equal(
        commands_df.select(degrees, degrees_to_command(degrees)),
        [(-45.0, 0.5), (90.0, -1.0), (-180.0, 2.0)],
    )


def test_angles_wrap_to_half_open_interval(spark):
    angles_df = make_series_df(
        spark, "angle", [(0, 180.0), (0, -180.0), (0, 725.0), (0, -181.0), (0, 1e-20)]
    )
    wrapped = (
        angles_df.orderBy("seq")
        .select(wrap_angle(F.col("angle")), angular_distance("angle", F.lit(-179.0)))
        .collect()
    )
    assert wrapped == [
        (-180.0, 1.0),
        (-180.0, 1.0),
        (5.0, 176.0),
        (179.0, 2.0),
        (1e-20, 179.0),
    ]


def test_timestamps_are_floored_and_formatted_in_utc_including_before_epoch(spark):
    timestamps_df = make_series_df(spark, "", [(-1,), (1_925_089_445_006,)])
    assert_rows_equal(
        timestamps_df.select(
            floor_to("ts_ms", 1500), utc_date("ts_ms"), iso_utc("ts_ms")
        ),
        [
            (-1500, datetime.date(1969, 12, 31), "1969-12-31T23:59:59.999Z"),
            (1_925_089_444_500, datetime.date(2031, 1, 2), "2031-01-02T03:04:05.006Z"),
        ],
    )


def test_intervals_around_includes_both_bounds(spark):
    intervals_df = make_series_df(spark, "", [(100,), (149,)]).select(
        "seq", intervals_around("ts_ms", 100, before_ms=1, after_ms=100)
    )
    assert_rows_equal(intervals_df, [(0, [0, 100, 200]), (1, [100, 200])])


def test_floor_to_rejects_zero_length_interval():
    with pytest.raises(ValueError, match="at least 1 ms"):
        floor_to("ts_ms", 0)
