"""Queries that run a storage job over its full input and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.measures import COMMAND
from flightlens.operators.readings import accepted_readings, read_lines
from flightlens.plans.staging import cached, new_staging_path
from flightlens.queries.common_sql import (
    ACCEL,
    DATE,
    MESSAGES,
    READINGS,
    floor_sql,
    nearest_sql,
    deduplicate_timestamps_sql,
    max_by_magnitude_sql,
    earth_frame_peaks_sql,
)
from flightlens.schemas import AXES, SAMPLE_ID
from flightlens.sinks import results
from flightlens.sinks.results import KEY, ResultTable
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.fleet import Fleet
from flightlens.streaming.ingest import DocumentExport, Ingest, SeriesExport
from flightlens.streaming.store import ResultStore


def _stored(spark: SparkSession, folder: str, table: ResultTable) -> DataFrame:
    return (
        ResultStore(spark, tables=[table])
        .catch_up(Fleet(spark, folder).feed())
        .read(table)
    )


def store_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``peaks`` table: all outliers in earth-frame vertical acceleration."""
    return _stored(spark, folder, results.PEAKS)


_PEAKS = f"""(WITH {earth_frame_peaks_sql(2000)}
SELECT drone_id, ts_ms AS event_time, axis_accel FROM {deduplicate_timestamps_sql("peaks")})"""
STORE_PEAKS_SQL = f"WITH {READINGS} FROM {_PEAKS}"


def store_grouped_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``groupedpeaks`` table: the strongest peak per two-second bucket, stored on a 1500 ms grid."""
    return _stored(spark, folder, results.GROUPED_PEAKS)


_GROUPED_PEAKS = f"""(WITH {earth_frame_peaks_sql(2000)}
SELECT drone_id, {floor_sql(1500)} AS event_time, arg_max(axis_accel, ts_ms) AS axis_accel
FROM (FROM peaks {max_by_magnitude_sql()}) GROUP BY ALL)"""
STORE_GROUPED_PEAKS_SQL = f"WITH {READINGS} FROM {_GROUPED_PEAKS}"


def store_desired_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``desiredattitude`` table: commanded angles in degrees."""
    return _stored(spark, folder, results.DESIRED_ATTITUDE)


_DESIRED = f"(SELECT drone_id, ts_ms AS event_time, pitch, roll, yaw FROM {deduplicate_timestamps_sql('command')})"
STORE_DESIRED_ATTITUDE_SQL = f"WITH {READINGS} FROM {_DESIRED}"


def store_actual_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``actualattitude`` table: measured angles."""
    return _stored(spark, folder, results.ACTUAL_ATTITUDE)


_ACTUAL = f"(SELECT drone_id, ts_ms AS event_time, pitch, roll, yaw FROM {deduplicate_timestamps_sql('attitude')})"
STORE_ACTUAL_ATTITUDE_SQL = f"WITH {READINGS} FROM {_ACTUAL}"


def store_attitude_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``desiredactualattitude`` table: each commanded attitude joined to the nearest measured one."""
    return _stored(spark, folder, results.ATTITUDE_PAIRS)


_PAIRS = f"""(WITH {nearest_sql("command", 250)}
SELECT drone_id, ts_ms AS event_time, pitch AS d_pitch, roll AS d_roll, yaw AS d_yaw,
       a.pitch AS a_pitch, a.roll AS a_roll, a.yaw AS a_yaw
FROM {deduplicate_timestamps_sql("matched")})"""
STORE_ATTITUDE_PAIRS_SQL = f"WITH {READINGS} FROM {_PAIRS}"


def store_power(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``power`` table: battery readings."""
    return _stored(spark, folder, results.BATTERY_POWER)


_POWER = f"""(SELECT drone_id, ts_ms AS event_time, * EXCLUDE (seq, drone_id, ts_ms, n_cells)
FROM {deduplicate_timestamps_sql("battery")})"""
STORE_POWER_SQL = f"WITH {READINGS} FROM {_POWER}"


def full_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Build all six result tables in one streaming job with a single pass over the live feed."""
    return ResultStore(spark).catch_up(Fleet(spark, folder).feed()).result()


def result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six result tables from the stored feed in a single batch, without streaming."""
    store = ResultStore(spark)
    with cached(
        accepted_readings(read_lines(Fleet(spark, folder).lines(), store.measures))
    ) as readings:
        store.write_readings(readings, batch_id=0)
    return store.result()


RESULT_TABLES_SQL = f"""WITH {READINGS}
SELECT 'peaks' AS table_name, * FROM {_PEAKS} t(drone_id, event_time, v1)
UNION ALL BY NAME SELECT 'groupedpeaks' AS table_name, * FROM {_GROUPED_PEAKS} t(drone_id, event_time, v1)
UNION ALL BY NAME SELECT 'desiredattitude' AS table_name, * FROM {_DESIRED} t(drone_id, event_time, v1, v2, v3)
UNION ALL BY NAME SELECT 'actualattitude' AS table_name, * FROM {_ACTUAL} t(drone_id, event_time, v1, v2, v3)
UNION ALL BY NAME SELECT 'power' AS table_name, * FROM {_POWER} t(drone_id, event_time, v1, v2, v3, v4, v5)
UNION ALL BY NAME
SELECT 'desiredactualattitude' AS table_name, * FROM {_PAIRS} t(drone_id, event_time, v1, v2, v3, v4, v5, v6)"""


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed as decoded entries, quarantine rejected lines, and return the stored row counts."""
    return Ingest(spark).catch_up(Fleet(spark, folder).feed()).result()


INGEST_STREAM_SQL = f"""WITH {MESSAGES}
SELECT drone_id, message, {DATE} AS event_date, reject_reason,
       count(*) AS n_lines, min(seq) AS first_seq, max(seq) AS last_seq
FROM checked LEFT JOIN messages USING (seq, drone_id) GROUP BY ALL"""


def desired_thrust(spark: SparkSession, folder: str) -> DataFrame:
    """Export commanded thrust from the live feed as a separate series."""
    export = SeriesExport(spark, measure=COMMAND, columns=[*SAMPLE_ID, "thrust"])
    return export.catch_up(Fleet(spark, folder).feed()).result()


DESIRED_THRUST_SQL = f"WITH {READINGS} SELECT seq, drone_id, ts_ms, thrust FROM command"


def document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feed's lines as JSON documents and read them back."""
    return (
        DocumentExport(spark)
        .catch_up(Fleet(spark, folder).stream("telemetry_lines"))
        .result()
    )


DOCUMENT_EXPORT_SQL = (
    "SELECT seq, drone_id, line FROM telemetry_lines WHERE line IS NOT NULL"
)


def keyed_upsert(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Upsert all recorded accelerations, in several batches, into a table keyed by drone and event time."""
    table = KeyedTable(spark, new_staging_path(spark, "accelerations"))
    df = (
        Fleet(spark, folder)
        .accelerations()
        .withColumnRenamed("ts_ms", "event_time")
        .select(*KEY, "seq", *AXES)
    )
    for batch in df.randomSplit([1.0] * n_batches, seed=0):
        table.upsert(batch, version=["seq"])
    return table.read()


KEYED_UPSERT_SQL = f"""WITH {ACCEL}
SELECT drone_id, ts_ms AS event_time, seq, x, y, z FROM {deduplicate_timestamps_sql("accel")}"""
