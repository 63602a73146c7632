"""Tests that approximate and non-unique results stay within their documented error bounds."""

import math
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightlens.analytics.thinning import compress_altitude
from flightlens.queries import flights, link, live, sensors
from flightlens.queries.common_sql import (
    ACCEL,
    BARO,
    MESSAGES,
    SAME_FLIGHT,
    floor_sql,
    deduplicate_timestamps_sql,
    runs_sql,
)
from flightlens.sources.fleet import Fleet
from flightlens.streaming.monitors import DelayQuantiles
from tests.builders import append_table_file, delete_last_commit, make_series_df
from tests.compare import connect


def assert_near_rank(estimate, sorted_values, quantile, rank_error):
    n = len(sorted_values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n + 1))
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_load_quantiles(spark, awkward_fleet):
    sql = f"""WITH {ACCEL}
    SELECT if(grouping(model), 'fleet', 'model'), model, list_sort(list(sqrt(x * x + y * y + z * z)))
    FROM accel LEFT JOIN drones USING (drone_id) GROUP BY ROLLUP (model)"""
    loads = {
        (level, model): values
        for level, model, values in connect(awkward_fleet).sql(sql).fetchall()
    }
    for row in sensors.approx_accel_quantiles(spark, awkward_fleet).collect():
        sorted_loads = loads.pop((row.level, row.model))
        assert (row.n_samples, row.max_load) == (len(sorted_loads), sorted_loads[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_rank(estimate, sorted_loads, quantile, 0.002)
    assert not loads


def delays_across_restarts(spark, data_dir, scratch):
    """Compute delay quantiles over three runs, each reading an interleaved third of the feed.

    Each run falls in its own state window (``job.shift``), and the second batch is retried.
    """
    lines = pq.read_table(f"{data_dir}/telemetry_lines.parquet")
    for batch_index in range(3):
        append_table_file(
            scratch,
            "telemetry_lines",
            lines.filter(np.arange(len(lines)) % 3 == batch_index),
        )
        job = DelayQuantiles(
            spark, str(scratch / "delays"), drones=Fleet(spark, data_dir).drones()
        )
        job.shift = "100 milliseconds"
        job.catch_up(Fleet(spark, str(scratch)).stream("telemetry_lines"))
        if batch_index == 1:
            delete_last_commit(scratch / "delays")
    state_df = spark.read.format("statestore").load(job.path("_checkpoint"))
    assert state_df.select("key.*").drop(*job.keys).distinct().count() == 1
    return job.result()


@pytest.mark.parametrize("restarts", [False, True])
def test_delay_quantiles(spark, awkward_fleet, tmp_path, restarts):
    sql = f"""WITH {MESSAGES}
    SELECT site, {floor_sql(3_600_000, "epoch_ms(received_at)")}, list_sort(list(epoch_ms(received_at) - ts_ms))
    FROM messages LEFT JOIN drones USING (drone_id) GROUP BY ALL"""
    delays = {
        (site, hour): values
        for site, hour, values in connect(awkward_fleet).sql(sql).fetchall()
    }
    query = (
        partial(delays_across_restarts, scratch=tmp_path)
        if restarts
        else live.approx_delay_quantiles
    )
    for row in query(spark, awkward_fleet).collect():
        sorted_delays = delays.pop((row.site, row.hour_start))
        assert (row.n_messages, row.max_delay_ms) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        assert_near_rank(row.p50_ms, sorted_delays, 0.5, 0.005)
        assert_near_rank(row.p99_ms, sorted_delays, 0.99, 0.005)
    assert not delays


def test_active_fleet(spark, awkward_fleet):
    sql = f"""
    SELECT grain, start, count(*), count(DISTINCT drone_id), count(DISTINCT (drone_id, {floor_sql(1000)})),
           count(DISTINCT (drone_id, line)) FILTER (line IS NOT NULL)
    FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                 unnest([{floor_sql(3_600_000)}, {floor_sql(86_400_000)}, NULL]) AS start
          FROM (SELECT *, epoch_ms(received_at) AS ts_ms FROM telemetry_lines))
    GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in connect(awkward_fleet).sql(sql).fetchall()
    }
    for row in link.approx_active_fleet(spark, awkward_fleet).collect():
        n_lines, *distinct_counts = exact_counts.pop(row[:2])
        assert row.n_lines == n_lines
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not exact_counts


def min_points_brute_force(timestamps, altitudes):
    """Return the minimum number of points needed to stay within 0.5 m, trying every pair as a segment."""

    def is_within_tolerance(start, end):
        interpolated = np.interp(
            timestamps[start:end], timestamps[[start, end]], altitudes[[start, end]]
        )
        return np.abs(interpolated - altitudes[start:end]).max() <= 0.5

    min_points = [1]
    for end in range(1, len(timestamps)):
        starts = sorted(range(end), key=min_points.__getitem__)
        min_points.append(
            next(
                min_points[start] + 1
                for start in starts
                if is_within_tolerance(start, end)
            )
        )
    return min_points[-1]


def test_compression_retains_minimum_points_within_tolerance(spark, awkward_fleet):
    sql = f"""WITH {BARO}, {runs_sql(deduplicate_timestamps_sql("baro"), SAME_FLIGHT)}
    SELECT drone_id, list(ts_ms ORDER BY ts_ms), list(altitude ORDER BY ts_ms) FROM numbered GROUP BY drone_id, run"""
    compressed = {
        row[:2]: row.altitude
        for row in flights.altitude_compression(spark, awkward_fleet).collect()
    }
    for drone_id, *series in connect(awkward_fleet).sql(sql).fetchall():
        timestamps, altitudes = map(np.array, series)
        is_retained = np.array([(drone_id, ts) in compressed for ts in timestamps])
        assert is_retained[0] and is_retained[-1]
        assert [
            compressed.pop((drone_id, ts)) for ts in timestamps[is_retained]
        ] == list(altitudes[is_retained])
        assert (
            np.abs(
                np.interp(timestamps, timestamps[is_retained], altitudes[is_retained])
                - altitudes
            ).max()
            <= 0.5
        )
        assert is_retained.sum() == min_points_brute_force(timestamps, altitudes)
    assert not compressed


@pytest.mark.parametrize("leg_points", [1, 1000, 250_000])
def test_long_level_flight_compresses_to_endpoints_and_spike(spark, leg_points):
    level_rows = [(ts, 50.0 + ts % 3 / 10) for ts in range(59_600, 7_260_001, 400)]
    compressed_level_df = compress_altitude(
        make_series_df(spark, "altitude", level_rows), leg_points=leg_points
    )
    assert sorted(row.ts_ms for row in compressed_level_df.collect()) == [
        59_600,
        7_260_000,
    ]
    compressed_spike_df = compress_altitude(
        make_series_df(spark, "altitude", [*level_rows, (3_610_000, 0.0)]),
        leg_points=leg_points,
    )
    assert sorted(row.ts_ms for row in compressed_spike_df.collect()) == [
        59_600,
        3_609_600,
        3_610_000,
        3_610_400,
        7_260_000,
    ]


def test_chunked_compression_stays_within_tolerance_and_twice_minimum_points(spark):
    timestamps = np.arange(0, 1_500_000, 5000)
    altitudes = 100 + np.random.default_rng(1).normal(0, 0.15, len(timestamps)).cumsum()
    altitude_df = make_series_df(
        spark, "altitude", zip(timestamps.tolist(), altitudes.tolist(), strict=True)
    )
    compressed = np.array(
        sorted(
            row[1:] for row in compress_altitude(altitude_df, leg_points=30).collect()
        )
    )
    assert np.abs(np.interp(timestamps, *compressed.T) - altitudes).max() <= 0.5
    assert (
        len(compressed)
        == len(set(compressed[:, 0]))
        <= 2 * min_points_brute_force(timestamps, altitudes)
    )
