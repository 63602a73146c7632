"""Tests for order-dependent time series operators against sequential reference implementations."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flightlens.analytics.link import late_messages
from flightlens.functions.totals import row_count
from flightlens.operators.cooldown import apply_cooldown
from flightlens.operators.decode import DecodeLevel
from flightlens.operators.median import exact_median
from flightlens.operators.runs import sessionize_flights, aggregate_runs
from flightlens.operators.series import rate_of_change, validate_attitudes
from flightlens.queries.link import LATE_LINE_AUDIT_SQL
from flightlens.sources.fleet import Fleet
from tests.builders import configured, make_series_df
from tests.compare import assert_matches_sql, assert_rows_equal


def test_rate_of_change_is_per_millisecond_and_spans_any_gap(spark):
    samples_df = make_series_df(
        spark, "v", [(0, 1), (100, 3), (100, 5), (300, 4), (10**9 + 300, 5)]
    )
    rates_df = rate_of_change(samples_df, "v").select("seq", "rate")
    assert_rows_equal(
        rates_df, [(1, 0.02), (2, None), (3, -0.005), (4, 1e-9)], tolerance=1e-15
    )


def test_validate_attitudes_reports_first_invalid_axis_or_raises(spark):
    expected_by_angles = {
        (180, -180, 0): (True, None, None),
        (0, None, 200): (False, "pitch", "missing"),
        (math.nan, 0, 0): (False, "roll", "not_finite"),
        (0, 0, 180.1): (False, "yaw", "out_of_range"),
    }
    attitudes_df = make_series_df(
        spark, "roll pitch yaw", [(0, *angles) for angles in expected_by_angles]
    )
    assert_rows_equal(
        validate_attitudes(attitudes_df).select(
            "is_valid", "bad_axis", "reject_reason"
        ),
        expected_by_angles.values(),
    )
    assert (
        validate_attitudes(
            make_series_df(spark, "roll pitch yaw", [(0, 1, 2, 3)]), "fail"
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="rejected"):
        validate_attitudes(attitudes_df, "fail").count()


def test_sessionize_flights_splits_only_on_gaps_over_one_minute(spark):
    samples_df = make_series_df(spark, "", [(0,), (60_000,), (119_999,), (180_000,)])
    assert_rows_equal(
        sessionize_flights(samples_df, {"n": row_count()}),
        [("a", 0, 119_999, 3), ("a", 180_000, 180_000, 1)],
    )


@pytest.mark.parametrize("slice_ms", [1, 7, 40, 10_000])
def test_aggregate_runs_is_independent_of_slice_size(spark, slice_ms):
    rng = random.Random(slice_ms)
    states = [
        state
        for _ in range(80)
        for state in [float(rng.randrange(3))] * rng.choice((1, 1, 2, 30))
    ]
    groups = [
        list(group)
        for _, group in itertools.groupby(enumerate(states), key=lambda row: row[1])
    ]
    expected = [
        (group[0][0], len(group), group[-1][0] + 1 if group is not groups[-1] else None)
        for group in groups
        if group[0][1] != 0
    ]
    runs_df = aggregate_runs(
        make_series_df(
            spark, "state", [(i // 2, state) for i, state in enumerate(states)]
        ),
        ["state"],
        lambda previous, current: previous["state"] == current["state"],
        totals={"n": row_count()},
        keep=F.col("first.state") != 0,
        slice_ms=slice_ms,
    )
    assert_rows_equal(runs_df.select("first.seq", "n", "following.seq"), expected)


@pytest.mark.parametrize("quiet_ms", [700, 5000])
def test_cooldown_handles_burst_spanning_multiple_slices(spark, quiet_ms):
    rng = random.Random(3)
    timestamps = list(
        itertools.accumulate(
            rng.choice((0, 1, 333, 700, 2500, 4999)) for _ in range(1500)
        )
    )
    expected = []
    for seq, ts_ms in enumerate(timestamps):
        if expected and ts_ms - expected[-1][2] < quiet_ms:
            expected[-1][3] += 1
        else:
            expected.append([seq, "a", ts_ms, 0])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows_equal(
            apply_cooldown(
                make_series_df(spark, "", [(ts_ms,) for ts_ms in timestamps]), quiet_ms
            ),
            expected,
        )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        f"n{n}": [rng.gauss(0, 1) for _ in range(n)] for n in (1, 2, 3, 4, 101, 5000)
    }
    groups |= {
        "two values": [1.0] * 600 + [2.0] * 600,
        "mostly one": [0.0] * 999 + [5.0] * 400,
    }
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k STRING, v DOUBLE"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(df, ["k"], "v", accuracy), expected, tolerance=1e-15)


def test_late_messages_is_independent_of_block_size(spark, sample_fleet):
    audit_df = late_messages(
        Fleet(spark, sample_fleet).messages(detail=DecodeLevel.NONE), block_rows=40
    )
    assert_matches_sql(audit_df, LATE_LINE_AUDIT_SQL, sample_fleet)
