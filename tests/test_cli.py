"""End-to-end tests for the CLI, from text files to results."""

import json

import pytest

from flightlens.cli import QUERIES, STREAM_JOBS, main
from flightlens.sources.streams import ORIGIN, StreamSource
from tests.builders import (
    acceleration,
    attitude,
    make_bump_window_lines,
    read_sorted_lines,
)
from tests.overlap import run_concurrently


@pytest.fixture
def flightlens(spark):
    """Return a function that runs a CLI command on the test SparkSession."""
    return lambda command: main(command.split(), spark)


def write_log(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def test_bare_lines_get_drone_id_from_path_or_cli_option(flightlens, tmp_path):
    write_log(
        tmp_path / "feed/drone=uav 7/am/1.jsons",
        acceleration(6, 1.5, name="AccelState"),
        acceleration(7, 1.5),
    )
    write_log(tmp_path / "feed/2.jsons", acceleration(8, -2, name="AccelState"))
    command = f"stream band-alerts --source {tmp_path}/feed --format text --output {tmp_path}/out --once"
    flightlens(
        f"{command} --drone-id spare --message AccelState --option maxFilesPerTrigger=1"
    )
    assert read_sorted_lines(tmp_path / "out/alerts") == [
        "spare @ 1970-01-01T00:00:00.008Z:\tBUMP DETECTED:\t-2.0",
        "uav 7 @ 1970-01-01T00:00:00.006Z:\tBUMP DETECTED:\t1.5",
    ]


def test_store_backfill_compact_and_export(flightlens, tmp_path):
    write_log(tmp_path / "feed/flight.jsons", attitude(1, 10.0))
    write_log(tmp_path / "logs/drone=a/flight.jsons", attitude(2, 20.0))
    source_args = f"--source {tmp_path}/feed/flight.jsons --format text --drone-id a"
    sink_args = f"--sink-format json --sink-option path={tmp_path}/mirrored"
    flightlens(
        f"stream store {source_args} --output {tmp_path}/out --tables actualattitude --once {sink_args}"
    )
    flightlens(f"backfill --logs {tmp_path}/logs --output {tmp_path}/out {sink_args}")
    flightlens(
        f"compact actualattitude --store {tmp_path}/out --to {tmp_path}/tidy/actualattitude"
    )
    flightlens(
        f"export actualattitude --store {tmp_path}/tidy --format json --to {tmp_path}/exported"
    )
    assert list(
        map(json.loads, read_sorted_lines(tmp_path / "exported", "*.json"))
    ) == [
        {"drone_id": "a", "event_time": 1, "pitch": 0.0, "roll": 10.0, "yaw": 0.0},
        {"drone_id": "a", "event_time": 2, "pitch": 0.0, "roll": 20.0, "yaw": 0.0},
    ]
    assert read_sorted_lines(tmp_path / "mirrored", "*.json") == read_sorted_lines(
        tmp_path / "exported", "*.json"
    )


def test_documents_job_supports_custom_sink_format(flightlens, spark, tmp_path):
    write_log(tmp_path / "feed/drone=a/flight.jsons", attitude(1))
    sink_args = f"--sink-format orc --sink-option path={tmp_path}/{{table}}"
    flightlens(
        f"stream documents --source {tmp_path}/feed --format text --output {tmp_path}/out --once {sink_args}"
    )
    assert spark.read.orc(f"{tmp_path}/documents").select(
        "drone_id", "line"
    ).collect() == [("a", attitude(1))]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_job_runs_from_the_command_line(
    flightlens, request, data_root, tmp_path, job
):
    def run_job(job: str) -> None:
        tables_dir = data_root / "sf0.001"
        source_args = " ".join(
            f"--source {tables_dir}/{table}.parquet"
            for table in STREAM_JOBS[job].sources
        )
        flightlens(
            f"stream {job} {source_args} --drones {tables_dir}/drones.parquet --output {tmp_path}/{job} --once"
        )
        assert any((tmp_path / job).rglob("part-*"))

    run_concurrently(request, run_job)


def test_reprocess_reads_log_directory(flightlens, tmp_path):
    for name in ("flight.jsons", "copy.jsons"):
        write_log(
            tmp_path / "logs/drone=a/1970-01-01" / name,
            *make_bump_window_lines(0, 900, -30.0),
        )
    flightlens(f"reprocess --logs {tmp_path}/logs --output {tmp_path}/out")
    assert read_sorted_lines(tmp_path / "out/alerts") == [
        "a @ 1970-01-01T00:00:00.900Z:\tBUMP DETECTED:\t-30.0"
    ]


def test_query_prints_or_saves_results(
    flightlens, spark, sample_fleet, tmp_path, capsys
):
    flightlens(f"query history_extent --tables {sample_fleet}")
    assert "n_attitudes" in capsys.readouterr().out
    flightlens(
        f"query history_extent --tables {sample_fleet} --output {tmp_path}/extents"
    )
    assert spark.read.parquet(str(tmp_path / "extents")).count() > 0


@pytest.mark.parametrize(
    ("command", "names"), [("stream", STREAM_JOBS), ("query", QUERIES)]
)
def test_help_lists_available_jobs_and_queries(command, names, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in names)


def test_error_message_lists_missing_inputs(flightlens, tmp_path):
    with pytest.raises(SystemExit, match="--drones"):
        flightlens(f"stream low-battery --source {tmp_path} --output {tmp_path}/out")
    with pytest.raises(SystemExit, match="accel_samples, command_samples"):
        flightlens(
            f"stream commanded-tilts --source {tmp_path} --output {tmp_path}/out"
        )


def test_socket_feed_is_streaming_with_bare_line_schema_before_connecting(spark):
    feed_df = StreamSource("ground-station.invalid:7891", "socket", drone_id="a").feed(
        spark
    )
    assert feed_df.isStreaming and feed_df.columns == [
        ORIGIN,
        "drone_id",
        "received_at",
        "line",
    ]
