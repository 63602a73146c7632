"""Test job behavior during live streaming, failure recovery, late-arriving data and reruns.

All telemetry lines, including the malformed ones, are synthetic.
"""

import datetime
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightlens.jobs.backfill import merge_logs, with_outcomes
from flightlens.jobs.reprocess import LogReprocessor
from flightlens.operators import measures
from flightlens.sinks.external import ExternalStore
from flightlens.sinks.results import (
    ACTUAL_ATTITUDE,
    BATTERY_POWER,
    GROUPED_PEAKS,
    PEAKS,
)
from flightlens.sinks.tables import TimePartitionedTable
from flightlens.sources.fleet import Fleet
from flightlens.sources.logs import with_drone_id
from flightlens.sources.streams import StreamSource
from flightlens.streaming.alerts import BandAlerts, NormalizedAlerts, OutlierAlerts
from flightlens.streaming.ingest import Ingest, ResendFilter
from flightlens.streaming.monitors import LatestState, MessageRates
from flightlens.streaming.sensors import AlertCooldown, LowBattery
from flightlens.streaming.store import ResultStore
from tests.builders import (
    EPOCH,
    acceleration,
    make_arrow_table,
    from_epoch_ms,
    attitude,
    battery_message,
    make_bump_window_lines,
    configured,
    append_table_file,
    make_feed_rows,
    read_sorted_lines,
)
from tests.compare import assert_rows_equal

HOUR_MS = 3_600_000


class Receiver:
    """Simulate one drone's stream by writing one input file per call."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.fleet = Fleet(spark, str(folder))
        self.n_lines = 0

    def receive(self, *lines):
        append_table_file(
            self.folder, "telemetry_lines", make_feed_rows(lines, self.n_lines)
        )
        self.n_lines += len(lines)
        return self.fleet.stream("telemetry_lines")

    def record(self, table, *rows):
        append_table_file(self.folder, table, rows)
        return self.fleet.stream(table)


@pytest.fixture
def receiver(spark, tmp_path):
    return Receiver(spark, tmp_path / "arriving")


def test_running_job_processes_new_lines_and_quarantines_malformed_ones(
    spark, receiver
):
    job = BandAlerts(spark)
    query = job.start(receiver.receive(acceleration(1, 4.5), "link lost"))
    try:
        query.processAllAvailable()
        receiver.receive(acceleration(2, -9.8), acceleration(3, -5))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("ts_ms", "axis_accel"), [(1, 4.5), (3, -5.0)])
    assert job.feed.batches() == [0, 1]
    assert_rows_equal(
        job.quarantine.read().select("seq", "line", "reject_reason"),
        [(1, "link lost", "not_object")],
    )


def test_late_line_retracts_alert(spark, receiver):
    job = NormalizedAlerts(spark)
    job.catch_up(
        receiver.receive(
            *make_bump_window_lines(0, 900, -30.0),
            *make_bump_window_lines(HOUR_MS, 5, -31.0),
        )
    )
    job.catch_up(receiver.receive(attitude(900, 70.0)))
    assert_rows_equal(
        job.result().select("ts_ms", "axis_accel"), [(HOUR_MS + 5, -31.0)]
    )
    assert read_sorted_lines(Path(job.path("alerts"))) == [
        "a @ 1970-01-01T01:00:00.005Z:\tBUMP DETECTED:\t-31.0"
    ]
    assert read_sorted_lines(Path(job.path("alerts-changes"))) == [
        "a @ 1970-01-01T00:00:00.900Z:\tBUMP DETECTED:\t-30.0",
        "a @ 1970-01-01T00:00:00.900Z:\tBUMP WITHDRAWN:\t-30.0",
        "a @ 1970-01-01T01:00:00.005Z:\tBUMP DETECTED:\t-31.0",
    ]


def test_result_store_fails_on_write_error_and_resumes_partially_written_batch(
    spark, receiver, tmp_path
):
    def make_job():
        return ResultStore(
            spark, str(tmp_path / "store"), [PEAKS, ACTUAL_ATTITUDE, BATTERY_POWER]
        )

    feed = receiver.receive(
        *make_bump_window_lines(0, 900, -30.0), battery_message(7), attitude(8, 181.0)
    )
    blocking_file = tmp_path / "store" / "peaks"
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the table should be")
    with pytest.raises(StreamingQueryException):
        make_job().catch_up(feed)
    assert make_job().read(BATTERY_POWER).count() == 1

    blocking_file.unlink()
    resumed_job = make_job().catch_up(feed)
    assert_rows_equal(resumed_job.read(PEAKS), [("a", 900, -30.0)])
    assert_rows_equal(
        resumed_job.read(BATTERY_POWER), [("a", 7, 11.1, 2.5, 2.5, 2.5, 80.0)]
    )
    assert_rows_equal(
        resumed_job.quarantine.read().select("reject_reason"), [("out_of_range",)]
    )


def test_grouped_peaks_keep_latest_peak_per_grid_point_regardless_of_magnitude_or_arrival_order(
    spark, receiver
):
    job = ResultStore(spark, tables=[GROUPED_PEAKS]).catch_up(
        receiver.receive(*make_bump_window_lines(2000, 101, -30.0))
    )
    job.catch_up(receiver.receive(*make_bump_window_lines(0, 1900, -50.0)))
    assert_rows_equal(job.read(GROUPED_PEAKS), [("a", 1500, -30.0)])


def test_mirror_receives_new_and_retracted_peaks(spark, receiver, tmp_path):
    mirror = ExternalStore("orc", {"path": f"{tmp_path}/mirrored-{{table}}"})
    job = ResultStore(spark, tables=[PEAKS], mirror=mirror).catch_up(
        receiver.receive(*make_bump_window_lines(0, 900, -30.0))
    )
    job.catch_up(receiver.receive(attitude(900, 70.0)))
    assert job.read(PEAKS).isEmpty()
    assert_rows_equal(
        spark.read.orc(f"{tmp_path}/mirrored-peaks"),
        [("a", 900, -30.0), ("a", 900, None)],
    )


def test_extreme_timestamps_do_not_fail_job(spark, receiver):
    extreme_lines = [
        make_line(ts_ms, 1.0)
        for ts_ms in (-(2**63), 2**63 - 1, 2**62)
        for make_line in (acceleration, attitude)
    ]
    job = ResultStore(spark, tables=[PEAKS, ACTUAL_ATTITUDE]).catch_up(
        receiver.receive(*extreme_lines)
    )
    job.catch_up(
        receiver.receive(*extreme_lines, *make_bump_window_lines(0, 900, -30.0))
    )
    assert_rows_equal(job.read(PEAKS), [("a", 900, -30.0)])
    assert job.read(ACTUAL_ATTITUDE).where("roll = 1").count() == 3


def test_in_order_stream_matches_single_batch_output_without_retractions(
    spark, receiver
):
    # While the window is only half full, the second reading appears to be the bump.
    values = [-9.8, 12.0, -9.8, -9.8, 60.0, -9.8, -9.8, -9.8, -9.8]
    lines = [acceleration(250 * i, z) for i, z in enumerate(values)]
    live_job = OutlierAlerts(spark)
    query = live_job.start(feed := receiver.receive(lines[0]))
    try:
        for line in lines[1:]:
            receiver.receive(line)
            query.processAllAvailable()
    finally:
        query.stop()
    for job in (live_job, OutlierAlerts(spark).catch_up(feed)):
        outputs = [
            read_sorted_lines(Path(job.path(folder)))
            for folder in ("alerts", "alerts-changes")
        ]
        assert outputs == [["a @ 1970-01-01T00:00:01.000Z:\tBUMP DETECTED:\t60.0"]] * 2


def test_alert_retracted_before_window_closes_is_not_emitted(spark, receiver):
    receiver.receive(acceleration(0, -9.8), acceleration(1, 9.0), acceleration(2, 0.0))
    receiver.receive(*(acceleration(ts_ms, -9.8) for ts_ms in range(3, 9)))
    feed = StreamSource(
        receiver.fleet.path("telemetry_lines"), options={"maxFilesPerTrigger": "1"}
    ).feed(spark)
    job = OutlierAlerts(spark).catch_up(feed)
    assert job.table.read(before=[1]).count() == 1 and job.result().isEmpty()
    assert read_sorted_lines(Path(job.output)) == []


def test_pending_alert_waits_for_idle_timeout_regardless_of_other_drones_event_time(
    spark, receiver
):
    def process_other_drone_line(seq: int, arrival_ms: int) -> list[str]:
        append_table_file(
            receiver.folder,
            "telemetry_lines",
            [(seq, "b", from_epoch_ms(arrival_ms), attitude(10**15))],
        )
        query.processAllAvailable()
        return read_sorted_lines(Path(job.path("alerts")))

    job = NormalizedAlerts(spark, patience_ms=3000)
    query = job.start(receiver.receive())
    try:
        process_other_drone_line(-1, 0)
        receiver.receive(*make_bump_window_lines(0, 900, -30.0))
        assert process_other_drone_line(-2, 3000) == []
        assert process_other_drone_line(-3, 3001) == [
            "a @ 1970-01-01T00:00:00.900Z:\tBUMP DETECTED:\t-30.0"
        ]
    finally:
        query.stop()


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Record the total row count of the input files for each table scan."""
    original_scan = TimePartitionedTable.scan
    row_counts = []

    def counting_scan(table, *args):
        df = original_scan(table, *args)
        row_counts.append(
            sum(pq.read_metadata(path).num_rows for path in df.inputFiles())
        )
        return df

    monkeypatch.setattr(TimePartitionedTable, "scan", counting_scan)
    return row_counts


def test_late_sample_recomputes_only_affected_warning(spark, receiver, opened):
    def send_voltages(*samples):
        return receiver.record(
            "battery_samples",
            *((t, "a", t, v, 1.0, 1.0, 1.0, 1.0, 1) for t, v in samples),
        )

    drones = spark.createDataFrame([("a", "north")], ["drone_id", "site"])
    flight_samples = [
        (ts_ms, 3.55 if 300_000 <= ts_ms < 720_000 else 4.0)
        for ts_ms in range(0, 2 * HOUR_MS, 30_000)
    ]
    job = (
        LowBattery(spark, drones=drones)
        .catch_up(send_voltages(*flight_samples))
        .catch_up(send_voltages((310_000, 3.4)))
    )
    assert max(opened) < len(flight_samples) / 4
    assert_rows_equal(
        job.result().select("start_ms", "cleared_ms"), [(310_000, 720_000)]
    )


def test_batch_io_stays_constant_as_history_grows_despite_late_lines(
    spark, receiver, opened
):
    backlog = [
        line
        for minute in range(130)
        for line in make_bump_window_lines(60_000 * minute, 900, -30.0)
    ]
    job = ResultStore(spark, tables=[PEAKS, GROUPED_PEAKS]).catch_up(
        receiver.receive(*backlog)
    )
    for now_ms in range(130 * 60_000, 133 * 60_000, 60_000):
        job.catch_up(
            receiver.receive(
                *make_bump_window_lines(now_ms, 900, -30.0),
                attitude(now_ms - 2 * HOUR_MS),
            )
        )
    assert opened == [2 * len(backlog) // 130 + 1] * 3
    assert job.tables[PEAKS].versions.scan().count() == job.read(PEAKS).count() == 133


def test_arbitrary_message_names_and_dates_do_not_add_landing_partitions(
    spark, receiver
):
    unknown_messages = [
        attitude(day * 24 * HOUR_MS).replace("AttitudeState", f"Name{day}")
        for day in range(8, 40)
    ]
    job = Ingest(spark).catch_up(receiver.receive(*unknown_messages))
    assert len({path.parent for path in Path(job.path("landed")).rglob("part-*")}) == 1
    assert_rows_equal(
        job.entries("Name9", datetime.date(1970, 1, 10)).select("seq"), [(1,)]
    )


@pytest.mark.parametrize("n_lines", [4000, 16_000])
def test_ingest_rows_per_task_stay_bounded_as_input_file_grows(
    spark, receiver, n_lines
):
    job = Ingest(spark)
    job.settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    coalesce_by_size_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, coalesce_by_size_conf):
        job.catch_up(
            receiver.receive(
                *(attitude(ts_ms, ts_ms / 100) for ts_ms in range(n_lines))
            )
        )
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in Path(job.path("landed")).rglob("part-*")
    ]
    assert max(rows_per_task) < 3000
    assert_rows_equal(
        job.result().select("n_lines", "first_seq", "last_seq"),
        [(n_lines, 0, n_lines - 1)],
    )


def test_window_count_is_complete_after_state_expires(spark, receiver):
    job = MessageRates(spark)
    job.shift = "100 milliseconds"
    for ts_ms in (10, HOUR_MS, 20):
        job.catch_up(receiver.receive(attitude(ts_ms)))
        time.sleep(0.3)
    assert_rows_equal(
        job.result().select("window_start", "n_messages"), [(0, 2), (HOUR_MS, 1)]
    )
    assert spark.read.format("statestore").load(job.path("_checkpoint")).count() == 1


def test_latest_state_is_complete_without_reading_old_generations(spark, receiver):
    job = LatestState(spark)
    job.batches_per_generation = 1
    for lines in ([battery_message(1), attitude(5)], [attitude(9)], [attitude(7)]):
        job.catch_up(receiver.receive(*lines))
    latest_df = job.result().select("message", "ts_ms", "n_messages")
    assert_rows_equal(
        latest_df, [("FlightBatteryState", 1, 1), ("AttitudeState", 9, 3)]
    )
    assert not any("=0/" in path for path in latest_df.inputFiles())


def test_job_fails_to_start_when_tables_exist_without_checkpoint(
    spark, receiver, tmp_path
):
    feed = receiver.receive(acceleration(1, 0.0))
    BandAlerts(spark, str(tmp_path / "first")).catch_up(feed)
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="lost its _checkpoint"):
        BandAlerts(spark, str(tmp_path / "copy")).catch_up(feed)


def test_resent_message_is_deduplicated_after_restart(spark, receiver, tmp_path):
    line = attitude(5)
    output_path = str(tmp_path / "kept")
    ResendFilter(spark, output_path).catch_up(
        receiver.receive(line, line, attitude(90 * 24 * HOUR_MS))
    )
    job = ResendFilter(spark, output_path).catch_up(receiver.receive(line, f"{line} "))
    assert_rows_equal(job.table.versions.scan().select("seq"), [(0,), (2,), (4,)])


def test_alert_cooldown_persists_across_restart(spark, receiver):
    def send_bumps(*timestamps):
        return receiver.record(
            "accel_samples",
            *((ts_ms, "a", ts_ms, 0.0, 0.0, 0.0) for ts_ms in timestamps),
        )

    job = (
        AlertCooldown(spark)
        .catch_up(send_bumps(0, HOUR_MS - 1000))
        .catch_up(send_bumps(HOUR_MS + 3999, HOUR_MS + 4000))
    )
    assert_rows_equal(
        job.result().select("ts_ms", "n_suppressed"),
        [(0, 0), (HOUR_MS - 1000, 1), (HOUR_MS + 4000, 0)],
    )


def test_open_battery_warning_persists_across_restart(spark, receiver):
    def send_voltages(*samples):
        return receiver.record(
            "battery_samples",
            *((t, "a", t, v, 1.0, 1.0, 1.0, 1.0, 1) for t, v in samples),
        )

    drones = spark.createDataFrame([("a", "north")], ["drone_id", "site"])
    job = LowBattery(spark, drones=drones).catch_up(
        send_voltages((0, 3.4), (HOUR_MS - 70_000, 3.45), (HOUR_MS - 10_000, 3.55))
    )
    job.catch_up(send_voltages((HOUR_MS + 50_000, 3.3), (HOUR_MS + 51_000, 3.6)))
    expected = [
        ("a", 0, None, 3.4, "north"),
        ("a", HOUR_MS - 70_000, HOUR_MS + 51_000, 3.3, "north"),
    ]
    assert_rows_equal(job.result().drop("first_seq"), expected)


def test_landed_entries_are_read_by_message_and_date_without_decoding_again(
    spark, receiver
):
    lowercase_name_line = attitude(6).replace("AttitudeState", "attitudestate")
    lines = (
        attitude(5, 1.5),
        attitude(24 * HOUR_MS, 2),
        lowercase_name_line,
        battery_message(7),
        "",
    )
    job = Ingest(spark).catch_up(receiver.receive(*lines))
    assert_rows_equal(
        job.entries("AttitudeState", datetime.date(1970, 1, 1)).select("seq"), [(0,)]
    )
    assert_rows_equal(
        measures.attitudes(job.entries()).select("roll"), [(1.5,), (2.0,)]
    )
    assert_rows_equal(
        measures.attitudes(job.entries(), strict_types=True).select("roll"), [(1.5,)]
    )
    assert_rows_equal(
        job.quarantined().select("line", "reject_reason"), [("", "empty")]
    )


def make_uploads_df(spark, *files):
    rows = [
        (log_id, path, EPOCH, "\r\n".join(lines))
        for log_id, (path, lines) in enumerate(files)
    ]
    return with_drone_id(spark.createDataFrame(make_arrow_table("flight_logs", rows)))


def test_reprocessing_is_idempotent(spark, tmp_path):
    flight_lines = make_bump_window_lines(0, 900, -30.0)
    logs = make_uploads_df(
        spark,
        ("x/drone=a/1", flight_lines[:8]),
        ("x/drone=a/2", [*flight_lines, "cut {"]),
        ("x/drone=a/2", flight_lines[-1:] * 9),
        ("x/3", flight_lines),
    )

    def reprocess_and_read_files():
        bumps = LogReprocessor(spark, str(tmp_path)).run(logs)
        assert_rows_equal(bumps, [("a", 900, -30.0, 1)])
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    assert reprocess_and_read_files() == reprocess_and_read_files()
    job = LogReprocessor(spark, str(tmp_path))
    assert job.feed.lines().count() == 1
    assert_rows_equal(
        job.quarantine.read().select("line", "reject_reason"),
        [("cut {", "not_object"), ("x/3", "no_drone")],
    )


def test_backfill_upserts_logs_into_streaming_table_idempotently(spark, receiver):
    job = ResultStore(spark, tables=[ACTUAL_ATTITUDE]).catch_up(
        receiver.receive(attitude(1), attitude(2), attitude(3))
    )
    logs = make_uploads_df(
        spark,
        ("x/drone=a/1", [attitude(2), attitude(3, 5.0), attitude(3, 6.0), attitude(4)]),
    )
    table = job.tables[ACTUAL_ATTITUDE]
    for _ in range(2):
        merge_logs(table, logs)
        assert_rows_equal(
            with_outcomes(table).select("event_time", "roll", "outcome"),
            [
                (1, 0.0, "kept"),
                (2, 0.0, "kept"),
                (3, 6.0, "updated"),
                (4, 0.0, "inserted"),
            ],
        )
