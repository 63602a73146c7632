"""The command line: run a streaming job, process recorded logs, export a table or answer a query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightlens.jobs.backfill import merge_logs
from flightlens.jobs.reprocess import LogReprocessor
from flightlens.operators import measures
from flightlens.queries import (
    alerts,
    bumps,
    extraction,
    flights,
    link,
    live,
    logs,
    sensors,
    series,
    storage,
)
from flightlens.schemas import TABLE_SCHEMAS
from flightlens.session import build_session
from flightlens.sinks.external import ExternalStore
from flightlens.sinks.results import ACTUAL_ATTITUDE, RESULT_TABLES
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.logs import read_log_files, with_drone_id
from flightlens.sources.streams import UNKNOWN_DRONE, StreamSource
from flightlens.streaming.alerts import (
    ArrivalTimeAlerts,
    BandAlerts,
    NormalizedAlerts,
    OutlierAlerts,
)
from flightlens.streaming.feed_monitor import FeedMonitor
from flightlens.streaming.holding import HOLD_TIMEOUT_MS
from flightlens.streaming.ingest import (
    DocumentExport,
    Ingest,
    ResendFilter,
    SeriesExport,
)
from flightlens.streaming.job import DEFAULT_INTERVAL_MS, StreamJob
from flightlens.streaming.monitors import (
    AttitudeOutages,
    DelayQuantiles,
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

FEED_TABLE = "telemetry_lines"
LAYOUTS = {table.name: table for table in RESULT_TABLES}
MEASURES = {measure.message: measure for measure in measures.KNOWN_MEASURES}


class JobKind(NamedTuple):
    """A streaming job class, the CLI settings it accepts and the tables that define its source schemas."""

    job: type[StreamJob]
    settings: tuple[str, ...] = ()
    sources: tuple[str, ...] = (FEED_TABLE,)


WINDOWED_ALERT_SETTINGS = ("acceleration_message", "console", "patience_ms")
STREAM_JOBS = {
    "store": JobKind(ResultStore, ("tables", "mirror")),
    "ingest": JobKind(Ingest),
    "series": JobKind(SeriesExport, ("measure",)),
    "documents": JobKind(DocumentExport, ("index",)),
    "drop-resends": JobKind(ResendFilter),
    "band-alerts": JobKind(BandAlerts, ("acceleration_message", "console")),
    "outlier-alerts": JobKind(OutlierAlerts, WINDOWED_ALERT_SETTINGS),
    "normalized-alerts": JobKind(NormalizedAlerts, WINDOWED_ALERT_SETTINGS),
    "arrival-time-alerts": JobKind(ArrivalTimeAlerts, WINDOWED_ALERT_SETTINGS),
    "monitor": JobKind(FeedMonitor, ("acceleration_message",)),
    "message-rates": JobKind(MessageRates),
    "latest-state": JobKind(LatestState),
    "flight-sessions": JobKind(FlightSessions),
    "attitude-outages": JobKind(AttitudeOutages),
    "delay-quantiles": JobKind(DelayQuantiles, ("drones",)),
    "sliding-vibration": JobKind(SlidingVibration, sources=("accel_samples",)),
    "alert-cooldown": JobKind(AlertCooldown, sources=("accel_samples",)),
    "low-battery": JobKind(LowBattery, ("drones",), sources=("battery_samples",)),
    "commanded-tilts": JobKind(
        CommandedTilts, sources=("accel_samples", "command_samples")
    ),
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        alerts,
        bumps,
        extraction,
        flights,
        link,
        live,
        logs,
        sensors,
        series,
        storage,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _build_external_store(args: argparse.Namespace) -> ExternalStore | None:
    return args.sink_format and ExternalStore(args.sink_format, dict(args.sink_option))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kind = STREAM_JOBS[args.job]
    if len(args.source) != len(job_kind.sources):
        raise SystemExit(
            f"{args.job} needs one --source for each of: {', '.join(job_kind.sources)}"
        )
    if "drones" in job_kind.settings and not args.drones:
        raise SystemExit(f"{args.job} needs --drones")

    def read_stream(location: str, table: str) -> DataFrame:
        source = StreamSource(location, args.format, dict(args.option), args.drone_id)
        return (
            source.feed(spark)
            if table == FEED_TABLE
            else source.rows(spark, TABLE_SCHEMAS[table])
        )

    settings = {
        "mirror": _build_external_store(args),
        "index": _build_external_store(args),
        "tables": [LAYOUTS[name] for name in args.tables],
        "measure": MEASURES[args.message],
        "acceleration_message": args.message,
        "console": args.console,
        "patience_ms": args.patience_ms,
        "drones": args.drones
        and spark.read.schema(TABLE_SCHEMAS["drones"]).parquet(args.drones),
    }
    job = job_kind.job(
        spark, args.output, **{name: settings[name] for name in job_kind.settings}
    )
    streams = list(map(read_stream, args.source, job_kind.sources))
    if args.once:
        job.catch_up(*streams)
    else:
        job.start(*streams, interval_ms=args.interval_ms).awaitTermination()


def _read_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "text":
        return read_log_files(spark, args.logs)
    return with_drone_id(
        spark.read.schema(TABLE_SCHEMAS["flight_logs"]).load(args.logs, args.format)
    )


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    LogReprocessor(spark, args.output, acceleration_message=args.message).run(
        _read_logs(spark, args)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    mirror = (external_store := _build_external_store(args)) and partial(
        external_store.write, args.table
    )
    merge_logs(
        KeyedTable(spark, f"{args.output}/{args.table}", mirror=mirror),
        _read_logs(spark, args),
        LAYOUTS[args.table],
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    df = KeyedTable(spark, f"{args.store}/{args.table}").read()
    df.write.save(args.to, args.format, args.mode, **dict(args.option))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    KeyedTable(spark, f"{args.store}/{args.table}").compact_to(args.to)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _format_help_listing(entries: dict) -> str:
    return "\n".join(
        f"  {name:<26}{item.__doc__.splitlines()[0]}" for name, item in entries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    kv_kwargs = {
        "type": _option,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__)
    parser.add_argument(
        "--conf",
        **kv_kwargs,
        help="a Spark setting, which also overrides the library's defaults",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=formatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    message_kwargs = {"default": measures.ACCELERATION.message, "choices": MEASURES}

    jobs_help = _format_help_listing(
        {name: job_kind.job for name, job_kind in STREAM_JOBS.items()}
    )
    stream = add_command(
        "stream",
        _stream,
        "Run a streaming job; the same --output resumes it.",
        f"jobs:\n{jobs_help}",
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "--source",
        required=True,
        action="append",
        help="a file or folder, or host:port for a socket",
    )
    stream.add_argument(
        "--output", required=True, help="the folder for results and checkpoint"
    )
    stream.add_argument(
        "--interval-ms",
        type=int,
        default=DEFAULT_INTERVAL_MS,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--once", action="store_true", help="process what is there now, then stop"
    )
    stream.add_argument(
        "--format",
        default="parquet",
        help="parquet (default), orc, json, text or socket",
    )
    stream.add_argument("--option", **kv_kwargs, help="an option for Spark's reader")
    stream.add_argument(
        "--drone-id",
        default=UNKNOWN_DRONE,
        help="the sender of bare lines whose path names none",
    )
    stream.add_argument("--drones", help="the fleet register, as Parquet")
    stream.add_argument(
        "--tables",
        nargs="+",
        choices=LAYOUTS,
        default=list(LAYOUTS),
        help="what store keeps",
    )
    stream.add_argument(
        "--message",
        **message_kwargs,
        help="what series exports, or alert jobs read acceleration from",
    )
    stream.add_argument(
        "--console", action="store_true", help="have an alert job print its alerts too"
    )
    stream.add_argument(
        "--patience-ms",
        type=int,
        default=HOLD_TIMEOUT_MS,
        help="how long alerts wait for a silent drone",
    )

    reprocess = add_command("reprocess", _reprocess, "Find the bumps in recorded logs.")
    reprocess.add_argument(
        "--message", **message_kwargs, help="the message to read acceleration from"
    )
    backfill = add_command(
        "backfill",
        _backfill,
        "Merge recorded logs into a table that the store job keeps.",
    )
    backfill_tables = [name for name, layout in LAYOUTS.items() if not layout.span_ms]
    backfill.add_argument(
        "--table", choices=backfill_tables, default=ACTUAL_ATTITUDE.name
    )
    for log_parser in (reprocess, backfill):
        log_parser.add_argument(
            "--logs", required=True, help="a folder of log files, or a table of uploads"
        )
        log_parser.add_argument(
            "--format",
            default="text",
            help="text for files (default), or the table's format",
        )
        log_parser.add_argument(
            "--output", required=True, help="the job's output folder"
        )
    for sink_parser in (stream, backfill):
        sink_parser.add_argument(
            "--sink-format",
            help="a Spark connector that tables are mirrored to, or documents go to",
        )
        sink_parser.add_argument(
            "--sink-option",
            **kv_kwargs,
            help="an option for it; {table} stands for the table's name",
        )

    export = add_command(
        "export", _export, "Write a result table's current rows with any Spark writer."
    )
    compact = add_command(
        "compact",
        _compact,
        "Copy a result table without its superseded rows, in few files.",
    )
    for table_parser in (export, compact):
        table_parser.add_argument("table", choices=LAYOUTS)
        table_parser.add_argument(
            "--store", required=True, help="the store job's output folder"
        )
    compact.add_argument("--to", required=True, help="the folder for the copy")
    export.add_argument("--to", help="the path to write to, if the format needs one")
    export.add_argument("--format", default="parquet")
    export.add_argument(
        "--mode",
        choices=("error", "append"),
        default="error",
        help="keyed stores upsert on append",
    )
    export.add_argument("--option", **kv_kwargs, help="an option for Spark's writer")

    query = add_command(
        "query",
        _query,
        "Answer a ready-made query.",
        f"queries:\n{_format_help_listing(QUERIES)}",
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--tables", required=True, help="the folder of the fleet's tables"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(settings=dict(args.conf)), args)
