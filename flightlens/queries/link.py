"""Queries for radio link quality and flight controller status messages."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import housekeeping, link, motors
from flightlens.operators.decode import DecodeLevel, may_be_setting, messages
from flightlens.queries.common_sql import DATE, FIELDS, MESSAGES, SAME_FLIGHT, runs_sql
from flightlens.sources.fleet import Fleet


def sampling_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sampling intervals and dropout counts per drone and message type."""
    return link.sampling_cadence(Fleet(spark, folder).messages(detail=DecodeLevel.NONE))


SAMPLING_CADENCE_SQL = f"""WITH {MESSAGES},
gaps AS (
    SELECT drone_id, message, ts_ms - lag(ts_ms) OVER (PARTITION BY drone_id, message ORDER BY ts_ms) AS pause,
           CASE WHEN pause <= 60000 THEN pause END AS gap
    FROM (SELECT DISTINCT drone_id, message, ts_ms FROM messages))
SELECT drone_id, message, count(*) AS n_times, count(gap) AS n_gaps, median(gap) AS median_gap_ms,
       max(gap) AS max_gap_ms, count(*) FILTER (gap > 3 * usual) AS n_dropouts
FROM (SELECT *, median(gap) OVER (PARTITION BY drone_id, message) AS usual FROM gaps) GROUP BY ALL"""


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages a two-second watermark would drop, using both per-drone and fleet-wide event time."""
    return link.late_messages(Fleet(spark, folder).messages(detail=DecodeLevel.NONE))


LATE_LINE_AUDIT_SQL = f"""WITH {MESSAGES}
SELECT drone_id, count(*) AS n_messages, count(*) FILTER (own > 0) AS n_out_of_order,
       count(*) FILTER (own > 2000) AS n_late_own, count(*) FILTER (fleet > 2000) AS n_late_fleet,
       max(fleet) AS max_lateness_ms
FROM (SELECT drone_id, max(ts_ms) OVER (PARTITION BY drone_id ORDER BY seq) - ts_ms AS own,
             max(ts_ms) OVER (ORDER BY seq) - ts_ms AS fleet
      FROM messages)
GROUP BY ALL"""


def approx_active_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate counts of active drones, flight seconds and distinct lines per hour, per day and overall."""
    return link.active_fleet(Fleet(spark, folder).table("telemetry_lines"))


def alarm_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which a drone's subsystem reported a state other than OK."""
    return housekeeping.alarm_intervals(
        Fleet(spark, folder).messages(housekeeping.ALARM_MESSAGE)
    )


ALARM_INTERVALS_SQL = f"""WITH {MESSAGES}, {FIELDS},
reports AS (
    SELECT seq, drone_id, ts_ms, item.name AS subsystem, last(item.text ORDER BY field_no, item_no) AS state
    FROM message_values WHERE message = 'SystemAlarms' AND field.name = 'Alarm' AND item.text IS NOT NULL GROUP BY ALL),
{runs_sql("reports", f"state = lag(state) OVER w AND {SAME_FLIGHT}", "drone_id, subsystem")},
followed AS (
    SELECT *, CASE WHEN lead(ts_ms) OVER w - ts_ms <= 60000 THEN lead(state) OVER w END AS next_state
    FROM numbered WINDOW w AS (PARTITION BY drone_id, subsystem ORDER BY ts_ms, seq))
SELECT drone_id, subsystem, first(seq ORDER BY ts_ms, seq) AS first_seq, state, min(ts_ms) AS start_ms,
       max(ts_ms) AS end_ms, count(*) AS n_reports, last(next_state ORDER BY ts_ms, seq) AS next_state
FROM followed WHERE state <> 'OK' GROUP BY drone_id, subsystem, run, state"""


def link_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily radio traffic and failure totals per drone from cumulative counters, handling resets."""
    return housekeeping.link_counter_totals(
        Fleet(spark, folder).messages(housekeeping.COUNTER_MESSAGE)
    )


LINK_COUNTER_TOTALS_SQL = f"""WITH {MESSAGES}, {FIELDS},
readings AS (
    SELECT seq, drone_id, ts_ms, name AS counter, arg_max(whole, field_no) AS reading FROM numbers
    WHERE message = 'FlightTelemetryStats' AND unit IN ('bytes', 'count') AND whole BETWEEN 0 AND 4294967295
    GROUP BY ALL),
steps AS (
    SELECT *, CASE WHEN {SAME_FLIGHT} THEN reading - lag(reading) OVER w ELSE 0 END AS rise
    FROM readings WINDOW w AS (PARTITION BY drone_id, counter ORDER BY ts_ms, seq))
SELECT drone_id, counter, {DATE} AS event_date, count(*) AS n_readings, count(*) FILTER (rise < 0) AS n_resets,
       sum(CASE WHEN rise < 0 THEN reading ELSE rise END)::BIGINT AS increase
FROM steps GROUP BY ALL"""


def settings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each drone's settings, for looking up those in effect during a flight."""
    return housekeeping.settings_history(
        messages(Fleet(spark, folder).lines().where(may_be_setting()))
    )


SETTINGS_HISTORY_SQL = f"""WITH {MESSAGES}, {FIELDS},
reports AS (
    SELECT drone_id, message, instance, field.name AS field_name, item.name AS element, seq,
           item.number AS number_value, item.text AS text_value, ts_ms AS valid_from
    FROM message_values WHERE setting AND (item.number IS NOT NULL OR item.text IS NOT NULL)
    QUALIFY 1 = row_number() OVER (PARTITION BY seq, field.name, item.name ORDER BY field_no DESC, item_no DESC)),
changes AS (
    FROM reports WINDOW w AS (PARTITION BY drone_id, message, instance, field_name, element ORDER BY valid_from, seq)
    QUALIFY number_value IS DISTINCT FROM lag(number_value) OVER w
         OR text_value IS DISTINCT FROM lag(text_value) OVER w)
SELECT *, lead(valid_from) OVER (PARTITION BY drone_id, message, instance, field_name, element
                                 ORDER BY valid_from, seq) AS valid_to
FROM changes"""


def motor_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each motor's daily average pulse width deviation from the mean of the drone's four motors."""
    return motors.motor_imbalance(Fleet(spark, folder).messages(motors.MOTOR_MESSAGE))


MOTOR_IMBALANCE_SQL = f"""WITH {MESSAGES},
commands AS (
    SELECT drone_id, ts_ms, [f FOR f IN fields IF f.name = 'Channel' AND f.unit = 'us'][-1].values AS items,
           [[v.number FOR v IN items IF v.name = motor][-1] FOR motor IN ['0', '1', '2', '3']] AS pulses
    FROM messages WHERE message = 'ActuatorCommand')
SELECT drone_id, {DATE} AS event_date, motor, count(*) AS n_messages, avg(pulse) AS mean_pulse,
       max(pulse) AS max_pulse, avg(pulse - list_avg(pulses)) AS mean_excess
FROM (SELECT *, unnest([0, 1, 2, 3]) AS motor, unnest(pulses) AS pulse
      FROM commands WHERE len([p FOR p IN pulses IF p > 1050]) = 4)
GROUP BY ALL"""
