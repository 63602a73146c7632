"""Tests that streaming jobs converge to the batch result regardless of input batching and arrival order.

Each table is split into three batches, either randomly (so most rows are late, by up to decades) or in
event-time order with a few late rows. The job is restarted for each batch, and the second batch is
deleted from the commit log to force a replay.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightlens.queries import alerts, live, storage
from flightlens.sinks.alerts import alert_line
from flightlens.sources.fleet import Fleet
from flightlens.streaming.alerts import (
    ArrivalTimeAlerts,
    BandAlerts,
    NormalizedAlerts,
    OutlierAlerts,
)
from flightlens.streaming.ingest import DocumentExport, Ingest, ResendFilter
from flightlens.streaming.job import StreamJob
from flightlens.streaming.monitors import (
    AttitudeOutages,
    FlightSessions,
    LatestState,
    MessageRates,
)
from flightlens.streaming.sensors import (
    AlertCooldown,
    CommandedTilts,
    LowBattery,
    SlidingVibration,
)
from flightlens.streaming.store import ResultStore
from tests.builders import append_table_file, delete_last_commit, read_sorted_lines
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.overlap import run_concurrently


class Case(NamedTuple):
    """A streaming job, its reference batch SQL, and its input tables."""

    job: Callable[..., StreamJob]
    sql: str
    tables: tuple[str, ...] = ("telemetry_lines",)


KEPT_LINES_SQL = f"SELECT k.*, line FROM ({live.DROP_RESENDS_SQL}) k JOIN telemetry_lines USING (seq)"

REVISING_CASES = [
    Case(ResultStore, storage.RESULT_TABLES_SQL),
    Case(NormalizedAlerts, alerts.NORMALIZED_BUMP_ALERTS_SQL),
    Case(LowBattery, live.LOW_BATTERY_SQL, ("battery_samples",)),
    Case(AlertCooldown, live.ALERT_COOLDOWN_SQL, ("accel_samples",)),
    Case(
        CommandedTilts, live.COMMANDED_TILTS_SQL, ("accel_samples", "command_samples")
    ),
    Case(FlightSessions, live.FLIGHT_SESSIONS_SQL),
    Case(AttitudeOutages, live.ATTITUDE_OUTAGES_SQL),
]
OTHER_CASES = [
    Case(ArrivalTimeAlerts, alerts.ARRIVAL_TIME_BUMP_ALERTS_SQL),
    Case(OutlierAlerts, alerts.OUTLIER_BUMP_ALERTS_SQL),
    Case(BandAlerts, alerts.BAND_BUMP_ALERTS_SQL),
    Case(SlidingVibration, live.SLIDING_VIBRATION_SQL, ("accel_samples",)),
    Case(Ingest, storage.INGEST_STREAM_SQL),
    Case(DocumentExport, storage.DOCUMENT_EXPORT_SQL),
    Case(ResendFilter, KEPT_LINES_SQL),
    Case(MessageRates, live.MESSAGE_RATES_SQL),
    Case(LatestState, live.LATEST_STATE_SQL),
]


def at_random(table: pa.Table) -> np.ndarray:
    """Return a random batch index (0-2) for each row."""
    return np.random.default_rng(0).integers(3, size=len(table))


def nearly_in_order(table: pa.Table) -> np.ndarray:
    """Return each row's batch index (0-2) in per-drone time order, delaying about 10% by up to two minutes."""
    pdf = table.to_pandas()
    rng = np.random.default_rng(0)
    sent_ms = (
        pdf["ts_ms"] if "ts_ms" in pdf else pdf["received_at"].astype("int64") // 1000
    )
    arrival_ms = sent_ms + rng.integers(120_000, size=len(pdf)) * (
        rng.random(len(pdf)) < 0.1
    )
    return (
        np.ceil(3 * arrival_ms.groupby(pdf["drone_id"]).rank(pct=True).to_numpy()) - 1
    )


def check_in_thirds(
    spark,
    source: str,
    scratch: Path,
    assign_batches: Callable[[pa.Table], np.ndarray],
    case: Case,
) -> None:
    """Run a job over three input batches, restarting it for each, and assert that it matches the reference SQL."""
    input_dir, output_dir = (
        scratch / case.job.__name__ / name for name in ("arriving", "output")
    )
    job_kwargs = (
        {"drones": Fleet(spark, source).drones()} if case.job is LowBattery else {}
    )
    for batch_index in range(3):
        for name in case.tables:
            table = pq.read_table(f"{source}/{name}.parquet")
            append_table_file(
                input_dir, name, table.filter(assign_batches(table) == batch_index)
            )
        job = case.job(spark, str(output_dir), **job_kwargs)
        job.catch_up(*map(Fleet(spark, str(input_dir)).stream, case.tables))
        if batch_index == 1:
            delete_last_commit(output_dir)
    assert_matches_sql(job.result(), case.sql, source)
    if hasattr(job, "feed"):
        assert_rows_equal(
            [(line,) for line in read_sorted_lines(output_dir / "alerts")],
            job.result().select(alert_line()),
        )


@pytest.mark.parametrize(
    "case", REVISING_CASES + OTHER_CASES, ids=lambda case: case.job.__name__
)
def test_stream_matches_batch_with_randomly_ordered_input(
    request, spark, awkward_fleet, tmp_path, case
):
    run_concurrently(
        request, partial(check_in_thirds, spark, awkward_fleet, tmp_path, at_random)
    )


@pytest.mark.parametrize("case", REVISING_CASES, ids=lambda case: case.job.__name__)
def test_stream_matches_batch_with_nearly_ordered_input(
    request, spark, awkward_fleet, tmp_path, case
):
    run_concurrently(
        request,
        partial(check_in_thirds, spark, awkward_fleet, tmp_path, nearly_in_order),
    )
