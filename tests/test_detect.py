"""Tests for the bump detectors."""

import pytest

from flightlens.operators import detect
from flightlens.operators.detect import BUMP_RULE, OutlierRule
from flightlens.operators.windows import DRONE_WINDOW, tumble
from tests.builders import make_series_df
from tests.compare import assert_rows_equal


def make_window_df(spark, values, drone_id="a"):
    return make_series_df(spark, "z", list(enumerate(values)), drone_id)


def collect_z_values(df):
    return sorted(row.z for row in df.collect())


def test_band_detector_flags_values_within_inclusive_bounds(spark):
    assert collect_z_values(
        detect.band_bumps(make_window_df(spark, [-9.8, -5.01, -5, 0, 5, 5.01]))
    ) == [-5, 0, 5]


@pytest.mark.parametrize(
    ("values", "rule", "expected"),
    [
        pytest.param([-10], OutlierRule(), [], id="a lone sample"),
        pytest.param([-10.1] * 3, OutlierRule(), [-10.1] * 3, id="a frozen sensor"),
        pytest.param([-10] * 9 + [-11], OutlierRule(), [-11], id="a small spike"),
        pytest.param([-10] * 9 + [-11], BUMP_RULE, [], id="a spike below the ratio"),
        pytest.param([-10] * 7 + [-30], BUMP_RULE, [], id="eight samples are too few"),
        pytest.param([-10] * 8 + [-30], BUMP_RULE, [-30], id="nine are enough"),
    ],
)
def test_outliers(spark, values, rule, expected):
    assert (
        collect_z_values(
            detect.detect_outliers(make_window_df(spark, values), "z", rule)
        )
        == expected
    )


def test_other_drones_affect_only_pooled_statistics(spark):
    single_drone_df = make_window_df(spark, [-10] * 9 + [-30])
    fleet_df = single_drone_df.union(make_window_df(spark, [-30] * 10, "b"))
    assert collect_z_values(detect.detect_outliers(fleet_df, "z", BUMP_RULE)) == [-30]
    assert collect_z_values(
        detect.detect_pooled_outliers(tumble(single_drone_df, 2000))
    ) == [-30]
    assert collect_z_values(detect.detect_pooled_outliers(tumble(fleet_df, 2000))) == []


def test_robust_detector_resists_masking_by_larger_outlier(spark):
    assert collect_z_values(
        detect.detect_robust_outliers(make_window_df(spark, [-10, -9, -10, -30, -150]))
    ) == [-150, -30]
    assert (
        collect_z_values(
            detect.detect_robust_outliers(make_window_df(spark, [0, 0, 0]))
        )
        == []
    )


def test_strongest_peaks_preserves_sign_and_breaks_ties_by_earliest_timestamp(spark):
    peaks_df = make_series_df(
        spark, "axis_accel", [(100, -4.8), (1500, 16.2), (900, -16.2), (2000, 3.0)]
    )
    strongest_df = detect.strongest_peaks(peaks_df).select(
        "ts_ms", "axis_accel", "n_peaks"
    )
    assert_rows_equal(strongest_df, [(900, -16.2, 3), (2000, 3.0, 1)])


def test_bucket_spanning_two_windows_is_reported_twice_only_when_grouped_by_window(
    spark,
):
    peaks_df = tumble(
        make_series_df(spark, "axis_accel", [(4900, -20), (5100, -30)]), 5000
    )
    assert_rows_equal(detect.strongest_peaks(peaks_df).select("ts_ms"), [(5100,)])
    assert_rows_equal(
        detect.strongest_peaks(peaks_df, by=DRONE_WINDOW).select("ts_ms"),
        [(4900,), (5100,)],
    )
