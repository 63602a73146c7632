"""Tests for as-of joins."""

import pytest

from flightlens.operators import align
from flightlens.operators.windows import attach_history, tumble
from tests.builders import make_series_df
from tests.compare import assert_rows_equal


def make_timestamps_df(spark, *timestamps, drone_id="a"):
    return make_series_df(spark, "", [(ts,) for ts in timestamps], drone_id)


@pytest.mark.parametrize(
    ("tail", "expected"),
    [
        ("nearest", [100, 100, 200, 200, 300, 300]),
        ("first", [100, 100, 200, 200, 100, 100]),
    ],
)
def test_nearest_join_breaks_ties_by_earlier_timestamp(spark, tail, expected):
    left_df = make_timestamps_df(spark, 50, 150, 151, 200, 300, 350)
    right_df = make_timestamps_df(spark, 100, 200, 300)
    joined_df = align.nearest_join(
        tumble(left_df, 2000), tumble(right_df, 2000), tail=tail
    )
    assert_rows_equal(joined_df.select("seq", "nearest.ts_ms"), enumerate(expected))


def test_joins_do_not_match_across_windows_or_drones(spark):
    left_df = tumble(make_timestamps_df(spark, 2000), 2000)
    right_df = tumble(
        make_timestamps_df(spark, 1999, 4000).union(
            make_timestamps_df(spark, 2000, drone_id="b")
        ),
        2000,
    )
    for join in (align.nearest_join, align.bracket_join, attach_history):
        assert join(left_df, right_df).isEmpty()


def test_bracket_join_breaks_ties_by_highest_seq_before_and_lowest_seq_after(spark):
    joined_df = align.bracket_join(
        tumble(make_timestamps_df(spark, 5, 10, 20), 100),
        tumble(make_timestamps_df(spark, 10, 10, 20, 20), 100),
    )
    assert_rows_equal(
        joined_df.select("ts_ms", "before.seq", "after.seq"),
        [(5, None, 0), (10, 1, 2), (20, 3, None)],
    )


def test_surrounding_join_matches_across_time_buckets_within_tolerance(spark):
    joined_df = align.surrounding_join(
        make_timestamps_df(spark, 59_999, 60_000, 60_001),
        make_timestamps_df(spark, 59_000, 61_000),
        1000,
    )
    assert_rows_equal(
        joined_df.select("ts_ms", "before.ts_ms", "after.ts_ms"),
        [(59_999, 59_000, None), (60_000, 59_000, 61_000), (60_001, None, 61_000)],
    )


def test_attitude_interpolation_uses_shortest_arc(spark):
    attitudes_df = make_series_df(
        spark,
        "roll pitch yaw",
        [(0, 0, 180, 170), (1000, 10, 180, -170), (2001, 0, 0, 0)],
    )
    interpolated_df = align.interpolate_attitude(
        make_timestamps_df(spark, 0, 500, 750, 1500), attitudes_df
    ).drop("seq", "drone_id")
    assert_rows_equal(
        interpolated_df,
        [
            (0, 0.0, -180.0, 170.0),
            (500, 5.0, -180.0, -180.0),
            (750, 7.5, -180.0, -175.0),
            (1500, None, None, None),
        ],
    )


def test_to_earth_frame_compensates_for_steep_tilt(spark):
    body_accel_df = tumble(make_series_df(spark, "x y z", [(10, 9.81, 0, 0)]), 2000)
    nose_up_df = tumble(make_series_df(spark, "roll pitch yaw", [(0, 0, 90, 35)]), 2000)
    assert_rows_equal(
        align.to_earth_frame(body_accel_df, nose_up_df).select("x", "y", "z"),
        [(0.0, 0.0, -9.81)],
    )
