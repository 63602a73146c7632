"""Tests that bare lines are counted individually and stay ordered across files, splits, batches and restarts."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from flightlens.plans.joins import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from flightlens.sinks.results import ACTUAL_ATTITUDE
from flightlens.sources.bare_lines import write_bare_files
from flightlens.sources.fleet import Fleet
from flightlens.sources.streams import StreamSource
from flightlens.streaming.alerts import BandAlerts
from flightlens.streaming.feed_monitor import FeedMonitor
from flightlens.streaming.store import ResultStore
from tests.builders import (
    acceleration,
    attitude,
    configured,
    append_table_file,
    make_feed_rows,
    delete_last_commit,
)
from tests.compare import assert_rows_equal


def add_newest_file(spark, feed_dir: Path, drone_id: str, *lines: str):
    """Add a file that has the latest modification time but sorts first by name, and return the feed."""
    file_count = len(list(feed_dir.rglob("*.jsons")))
    staging_path = feed_dir / f"drone={drone_id}" / "_arriving"
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    staging_path.write_text("".join(f"{line}\n" for line in lines))
    os.utime(staging_path, (1e9 + file_count, 1e9 + file_count))
    staging_path.rename(staging_path.with_name(f"{9 - file_count}.jsons"))
    return StreamSource(str(feed_dir), "text").feed(spark)


def test_each_duplicate_line_prints_a_console_alert_while_streaming(
    spark, tmp_path, capsys
):
    job = BandAlerts(spark, console=True)
    line = acceleration(6, 1.5)
    query = job.start(add_newest_file(spark, tmp_path, "a", line, line))
    try:
        query.processAllAvailable()
        add_newest_file(spark, tmp_path, "a", line)
        query.processAllAvailable()
        assert (
            capsys.readouterr().out
            == "a @ 1970-01-01T00:00:00.006Z:\tBUMP DETECTED:\t1.5\n" * 3
        )
    finally:
        query.stop()
    assert_rows_equal(job.result().select("seq"), [(1,), (2,), (3,)])


def test_upsert_keeps_latest_line_per_key_across_splits_files_and_restarts(
    spark, tmp_path
):
    def make_attitude_lines(roll: float, timestamps: range) -> list[str]:
        return [attitude(ts, roll) for ts in timestamps]

    def make_store():
        return ResultStore(spark, str(tmp_path / "store"), [ACTUAL_ATTITUDE])

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        add_newest_file(
            spark,
            tmp_path / "feed",
            "a",
            *make_attitude_lines(1.0, range(100)),
            *make_attitude_lines(2.0, range(100)),
        )
        make_store().catch_up(
            add_newest_file(
                spark, tmp_path / "feed", "a", *make_attitude_lines(3.0, range(50))
            )
        )
        job = make_store().catch_up(
            add_newest_file(
                spark, tmp_path / "feed", "a", *make_attitude_lines(4.0, range(20))
            )
        )
    assert_rows_equal(
        job.read(ACTUAL_ATTITUDE).groupBy("roll").count(),
        [(2.0, 50), (3.0, 30), (4.0, 20)],
    )


def test_batch_retries_are_idempotent_for_counts_and_line_numbers(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "monitor"
    bump_line = acceleration(6, 1.5)
    add_newest_file(spark, feed_dir, "b", bump_line)
    FeedMonitor(spark, str(output_dir)).catch_up(
        add_newest_file(spark, feed_dir, "a", bump_line, "", "made-up noise")
    )
    FeedMonitor(spark, str(output_dir)).catch_up(
        add_newest_file(spark, feed_dir, "a", bump_line, attitude(6))
    )
    for job_dir in (output_dir, output_dir / "numbered"):
        delete_last_commit(job_dir)
    job = FeedMonitor(spark, str(output_dir)).catch_up(
        add_newest_file(spark, feed_dir, "a", acceleration(6, -9.8))
    )
    assert_rows_equal(
        job.result(),
        [
            ("a", "AccelSensor", 6, 6, acceleration(6, -9.8), 3, 2),
            ("a", "AttitudeState", 6, 5, attitude(6), 1, 0),
            ("b", "AccelSensor", 6, 1, bump_line, 1, 1),
        ],
    )
    assert_rows_equal(
        job.quarantine.read().select("line_no", "reject_reason"),
        [(2, "empty"), (3, "not_object")],
    )
    assert job.feed.lines().count() == 3


def test_replay_compresses_stored_data_and_shuffles_each_batch_once(
    spark, tmp_path, monkeypatch, capsys
):
    job = FeedMonitor(spark, str(tmp_path / "replay" / "monitor"))
    original_save = DataFrameWriter.save

    def explain_and_save(writer, path=None, *args, **options):
        if path == job.path("messages"):
            writer._df.explain()
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    lines = [attitude(ts, ts / 100) for ts in range(5000)]
    feed_dir = str(tmp_path / "replay" / "feed")
    append_table_file(tmp_path, "telemetry_lines", make_feed_rows(lines))
    write_bare_files(Fleet(spark, str(tmp_path)).table("telemetry_lines"), feed_dir)
    job.catch_up(StreamSource(feed_dir, "text").feed(spark))
    assert_rows_equal(job.result().select("line_no", "line"), list(enumerate(lines, 1)))
    assert (
        sum(path.stat().st_size for path in (tmp_path / "replay").rglob("part-*"))
        < sum(map(len, lines)) / 4
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {spark.conf.get(key, None) for key in job.settings} == {None}


def test_write_bare_files_limits_lines_per_file_and_preserves_order(spark, tmp_path):
    lines = [attitude(ts) for ts in range(200)]
    append_table_file(tmp_path, "telemetry_lines", reversed(make_feed_rows(lines)))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_bare_files(
            Fleet(spark, str(tmp_path)).table("telemetry_lines"),
            str(tmp_path / "feed"),
            10,
        )
    paths = sorted(
        (tmp_path / "feed").rglob("part-*"), key=lambda path: path.stat().st_mtime_ns
    )
    lines_by_file = [
        gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths
    ]
    assert max(map(len, lines_by_file)) == 10
    assert [line for file_lines in lines_by_file for line in file_lines] == lines


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {GROUP_LIMIT_SETTING: "2"},
        {GROUP_LIMIT_SETTING: "2", BROADCAST_LIMIT_SETTING: "0"},
    ],
    ids=["small", "crowded", "crowded without broadcasts"],
)
def test_keeps_highest_line_number_regardless_of_batch_order_or_plan(
    spark, tmp_path, limits
):
    job = FeedMonitor(spark)
    bump_line = acceleration(6, 1.5)
    normal_line = acceleration(6, -9.8)
    batches = (
        make_feed_rows([*[bump_line] * 20, normal_line, attitude(6)], 100),
        make_feed_rows([bump_line] * 20),
        make_feed_rows([attitude(7)], 200),
    )
    with configured(spark, limits):
        for rows in batches:
            append_table_file(tmp_path, "telemetry_lines", rows)
            job.catch_up(Fleet(spark, str(tmp_path)).stream("telemetry_lines"))
        assert_rows_equal(
            job.result(),
            [
                ("a", "AccelSensor", 6, 120, normal_line, 41, 40),
                ("a", "AttitudeState", 6, 121, attitude(6), 1, 0),
                ("a", "AttitudeState", 7, 200, attitude(7), 1, 0),
            ],
        )
