"""Test that built-in queries match their reference SQL, where defined, regardless of the physical plan."""

import sys
from functools import partial

import pytest

from flightlens.cli import QUERIES
from flightlens.plans.joins import GROUP_LIMIT_SETTING
from flightlens.queries import storage
from flightlens.schemas import TABLE_SCHEMAS
from tests.builders import configured, append_table_file
from tests.compare import assert_matches_sql
from tests.overlap import run_concurrently

QUERIES_WITH_SKEW_PLANS = [
    "aggregated_state",
    "alarm_intervals",
    "altitude_filter",
    "bracket_join",
    "bump_context",
    "control_lag",
    "flight_energy",
    "heading_unwrap",
    "interpolated_attitude",
    "outlier_bumps",
    "rate_of_change",
    "recorded_bump_history",
    "robust_outlier_bumps",
    "stream_commanded_tilts",
    "stuck_sensor_runs",
    "vibration_spectrum",
]


def get_reference_sql(name: str) -> str | None:
    if name == "full_flow":
        return storage.RESULT_TABLES_SQL
    return getattr(
        sys.modules[QUERIES[name].__module__],
        f"{name.removeprefix('stream_').upper()}_SQL",
        None,
    )


def compare_with_sql(spark, folder: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, folder), get_reference_sql(name), folder)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, spark, awkward_fleet, name):
    run_concurrently(request, partial(compare_with_sql, spark, awkward_fleet))


@pytest.mark.parametrize(
    "name", ["rotate_frame", "hardest_bumps", "pooled_outlier_bumps", "gyro_bias_check"]
)
def test_query_matches_reference_sql_without_broadcasts(
    request, spark, sample_fleet, without_broadcasts, name
):
    run_concurrently(request, partial(compare_with_sql, spark, sample_fleet))


@pytest.mark.parametrize("name", QUERIES_WITH_SKEW_PLANS)
def test_query_matches_reference_sql_with_skew_plan(
    request, spark, awkward_fleet, name
):
    with configured(spark, {GROUP_LIMIT_SETTING: "10"}):
        run_concurrently(request, partial(compare_with_sql, spark, awkward_fleet))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_estimators_and_models_handle_empty_tables(request, spark, tmp_path, name):
    def assert_empty_result(name: str) -> None:
        assert QUERIES[name](spark, str(tmp_path)).collect() == []

    for table in TABLE_SCHEMAS:
        append_table_file(tmp_path, table, [])
    run_concurrently(request, assert_empty_result)
