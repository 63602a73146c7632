"""Queries that parse raw telemetry lines into decoded entries and typed time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import catalog
from flightlens.operators import measures
from flightlens.operators.decode import DecodeLevel, decode_lines, with_typed_values
from flightlens.operators.measures import EXTRA_MEASURES, Measure
from flightlens.operators.readings import read_series
from flightlens.operators.rejects import OnError
from flightlens.queries.common_sql import (
    FIELDS,
    MESSAGES,
    READINGS,
    last_number_sql,
    readings_sql,
)
from flightlens.sources.fleet import Fleet


def decode_entries(
    spark: SparkSession, folder: str, on_error: OnError = "label"
) -> DataFrame:
    """Decode each line into a typed, nested entry. By default, invalid lines are labelled with a reject reason."""
    entries = decode_lines(Fleet(spark, folder).lines(), on_error=on_error)
    return with_typed_values(entries).drop("received_at", "line")


DECODE_ENTRIES_SQL = f"""WITH {MESSAGES}
SELECT seq, c.drone_id, reject_reason, ts_ms, message_id, instance, message, setting,
       [{{'name': f.name, 'type': f.type, 'unit': f.unit,
          'values': [{{'name': v.name, 'number': v.number, 'text': v.text, 'flag': v.flag}} FOR v IN f.values]}}
        FOR f IN fields] AS fields
FROM checked c LEFT JOIN messages USING (seq)"""


def attitude_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract measured roll, pitch and yaw from the feed."""
    return read_series(Fleet(spark, folder).lines(), measures.ATTITUDE)


ATTITUDE_SERIES_SQL = f"WITH {READINGS} FROM attitude"


def acceleration_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract three-axis acceleration from the feed."""
    return read_series(Fleet(spark, folder).lines(), measures.ACCELERATION)


ACCELERATION_SERIES_SQL = f"WITH {READINGS} FROM accel"


def desired_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Extract commanded attitude (in degrees) and thrust from the feed."""
    return read_series(Fleet(spark, folder).lines(), measures.COMMAND)


DESIRED_COMMANDS_SQL = f"WITH {READINGS} FROM command"


def desired_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Extract roll, pitch and yaw, in degrees, from each complete command in the feed."""
    return desired_commands(spark, folder).drop("thrust")


DESIRED_ATTITUDE_SQL = f"WITH {READINGS} SELECT * EXCLUDE (thrust) FROM command"


def battery_state(spark: SparkSession, folder: str) -> DataFrame:
    """Extract battery voltage, currents, consumed charge and cell count from the feed."""
    return read_series(Fleet(spark, folder).lines(), measures.BATTERY)


BATTERY_STATE_SQL = f"WITH {READINGS} FROM battery"


def extract_measure(
    spark: SparkSession, folder: str, specifications: Sequence[Measure] = EXTRA_MEASURES
) -> DataFrame:
    """Extract the specified measures, defaulting to gyroscope, filtered acceleration and barometer."""
    entries = Fleet(spark, folder).messages(
        *(measure.message for measure in specifications), detail=DecodeLevel.VALUES
    )
    return measures.extract_many(entries, specifications)


EXTRACT_MEASURE_SQL = f"""WITH {MESSAGES}, {FIELDS},
found AS (
    SELECT seq, drone_id, ts_ms, message,
           {last_number_sql("x")} AS v1, {last_number_sql("y")} AS v2, {last_number_sql("z")} AS v3
    FROM numbers WHERE message = 'GyroState' AND unit = 'deg/s' OR message = 'AccelState' AND unit = 'm/s^2'
    GROUP BY ALL
    UNION ALL
    SELECT seq, drone_id, ts_ms, message, {last_number_sql("Altitude", "unit = 'm'")},
           {last_number_sql("Temperature", "unit = 'C'")}, {last_number_sql("Pressure", "unit = 'kPa'")}
    FROM numbers WHERE message = 'BaroSensor' GROUP BY ALL)
FROM found WHERE COLUMNS(*) IS NOT NULL"""


def extraction_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages per drone that yield a reading, both with and without accepting integer literals."""
    return catalog.extraction_yield(Fleet(spark, folder).lines())


EXTRACTION_YIELD_SQL = f"""WITH {READINGS}, {readings_sql("strict_", "whole IS NULL")},
lenient AS (SELECT seq FROM accel UNION SELECT seq FROM attitude
            UNION SELECT seq FROM command UNION SELECT seq FROM battery),
exacting AS (SELECT seq FROM strict_accel UNION SELECT seq FROM strict_attitude
             UNION SELECT seq FROM strict_command UNION SELECT seq FROM strict_battery),
beyond AS (SELECT seq FROM any_attitude UNION SELECT seq FROM any_command EXCEPT FROM lenient)
SELECT drone_id, message, count(*) AS n_messages, count(*) FILTER (seq IN (FROM lenient)) AS n_readings,
       count(*) FILTER (seq IN (FROM beyond)) AS n_out_of_range, count(*) FILTER (seq IN (FROM exacting)) AS n_strict
FROM messages WHERE message IN ('AccelSensor', 'AttitudeState', 'ActuatorDesired', 'FlightBatteryState')
GROUP BY drone_id, message"""


def message_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's dynamic schema, comparing each field's declared type with its observed value types."""
    return catalog.message_catalog(Fleet(spark, folder).messages())


MESSAGE_CATALOG_SQL = f"""WITH {MESSAGES}, {FIELDS}
SELECT message, field.name AS field_name, field.type AS declared_type, field.unit AS unit,
       count(*) AS n_fields, max(len(field.values))::INT AS max_values,
       sum(len([v FOR v IN field.values IF v.whole IS NOT NULL]))::BIGINT AS n_integer,
       sum(len([v FOR v IN field.values IF v.whole IS NULL AND v.number IS NOT NULL]))::BIGINT AS n_fraction,
       sum(len([v FOR v IN field.values IF v.text IS NOT NULL]))::BIGINT AS n_text,
       sum(len([v FOR v IN field.values IF v.text IS NULL AND v.number IS NULL]))::BIGINT AS n_other,
       count(DISTINCT drone_id) AS n_drones, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM message_fields GROUP BY 1, 2, 3, 4"""
