"""Streaming queries that run each live monitor over all available input."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.queries.common_sql import (
    ACCEL,
    BATTERY,
    COMMAND,
    DRONE_TIME_WINDOW,
    MESSAGES,
    SAME_FLIGHT,
    floor_sql,
    runs_sql,
)
from flightlens.sources.fleet import Fleet
from flightlens.streaming.ingest import ResendFilter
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


def stream_message_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute message and byte rates per drone and message type over tumbling windows."""
    return MessageRates(spark).catch_up(Fleet(spark, folder).feed()).result()


MESSAGE_RATES_SQL = f"""WITH {MESSAGES}
SELECT drone_id, message, {floor_sql(5000)} AS window_start, count(*) AS n_messages,
       sum(strlen(line))::BIGINT AS n_bytes
FROM messages GROUP BY ALL"""


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed by dropping messages retransmitted over the radio link."""
    return (
        ResendFilter(spark).catch_up(Fleet(spark, folder).feed()).result().drop("line")
    )


DROP_RESENDS_SQL = f"""WITH {MESSAGES}
SELECT min(seq) AS seq, drone_id, ts_ms, message FROM messages GROUP BY drone_id, line, ts_ms, message"""


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest message per drone, message type and instance."""
    return LatestState(spark).catch_up(Fleet(spark, folder).feed()).result()


LATEST_STATE_SQL = f"""WITH {MESSAGES}
SELECT drone_id, message, instance, ts_ms, seq, line, count(*) OVER sender AS n_messages
FROM messages WINDOW sender AS (PARTITION BY drone_id, message, instance)
QUALIFY 1 = row_number() OVER (sender ORDER BY ts_ms DESC, seq DESC)"""


def stream_flight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the feed into flights using a one-minute inactivity gap."""
    return FlightSessions(spark).catch_up(Fleet(spark, folder).feed()).result()


FLIGHT_SESSIONS_SQL = f"""WITH {MESSAGES},
{runs_sql("(SELECT seq, drone_id, ts_ms, message FROM messages)", SAME_FLIGHT)}
SELECT drone_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_messages,
       count(*) FILTER (message = 'AccelSensor') AS n_accel
FROM numbered GROUP BY drone_id, run"""


def stream_attitude_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect in-flight gaps in each drone's attitude messages and count the acceleration messages in each gap."""
    return AttitudeOutages(spark).catch_up(Fleet(spark, folder).feed()).result()


ATTITUDE_OUTAGES_SQL = f"""WITH {MESSAGES},
silences AS (
    SELECT drone_id, ts_ms AS last_seen_ms, lead(ts_ms) OVER (PARTITION BY drone_id ORDER BY ts_ms) AS resumed_ms
    FROM (SELECT DISTINCT drone_id, ts_ms FROM messages WHERE message = 'AttitudeState')
    QUALIFY resumed_ms - last_seen_ms BETWEEN 1001 AND 60000)
SELECT s.*, count(m.ts_ms) AS n_accel
FROM silences s LEFT JOIN (SELECT drone_id, ts_ms FROM messages WHERE message = 'AccelSensor') m
  ON m.drone_id = s.drone_id AND m.ts_ms > last_seen_ms AND m.ts_ms < resumed_ms
GROUP BY ALL"""


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate delivery delay quantiles per site and hour, for tuning watermark delays."""
    fleet = Fleet(spark, folder)
    return DelayQuantiles(spark, drones=fleet.drones()).catch_up(fleet.feed()).result()


def stream_sliding_vibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drone's vibration level over five-second windows that slide every second."""
    return (
        SlidingVibration(spark)
        .catch_up(Fleet(spark, folder).stream("accel_samples"))
        .result()
    )


SLIDING_VIBRATION_SQL = f"""WITH {ACCEL}
SELECT drone_id, window_start, count(*) AS n_samples, sqrt(avg(excess * excess)) AS rms_excess,
       max(abs(excess)) AS max_excess
FROM (SELECT drone_id, {floor_sql(1000)} - unnest(range(0, 5000, 1000)) AS window_start,
             sqrt(x * x + y * y + z * z) - 9.81 AS excess
      FROM accel)
GROUP BY ALL"""


def stream_alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Emit acceleration band alerts with a five-second cooldown per drone."""
    return (
        AlertCooldown(spark)
        .catch_up(Fleet(spark, folder).stream("accel_samples"))
        .result()
    )


ALERT_COOLDOWN_SQL = f"""WITH RECURSIVE {ACCEL},
hits AS MATERIALIZED (SELECT DISTINCT seq, drone_id, ts_ms, z FROM accel WHERE z BETWEEN -5 AND 5),
raised(drone_id, alert_ms) AS (
    SELECT drone_id, min(ts_ms) FROM hits GROUP BY drone_id
    UNION ALL
    SELECT drone_id, min(ts_ms) FROM raised JOIN hits USING (drone_id) WHERE ts_ms >= alert_ms + 5000 GROUP BY drone_id)
SELECT first(seq ORDER BY ts_ms, seq) AS seq, drone_id, alert_ms AS ts_ms, first(z ORDER BY ts_ms, seq) AS z,
       count(*) - 1 AS n_suppressed
FROM raised JOIN hits USING (drone_id) WHERE hits.ts_ms - alert_ms BETWEEN 0 AND 4999 GROUP BY drone_id, alert_ms"""


def stream_low_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Emit low-battery warnings tagged with the drone's site, using hysteresis to prevent flapping."""
    fleet = Fleet(spark, folder)
    return (
        LowBattery(spark, drones=fleet.drones())
        .catch_up(fleet.stream("battery_samples"))
        .result()
    )


LOW_BATTERY_SQL = f"""WITH {BATTERY},
cells AS (
    SELECT DISTINCT seq, drone_id, ts_ms, instant_voltage / n_cells AS volts
    FROM battery WHERE instant_voltage > 0 AND n_cells > 0),
{runs_sql("cells", SAME_FLIGHT)},
states AS (
    SELECT *, coalesce(last_value(CASE WHEN volts < 3.5 THEN true WHEN volts >= 3.6 THEN false END IGNORE NULLS) OVER (
        PARTITION BY drone_id, run ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
        AS was_open
    FROM numbered),
warned AS (
    SELECT *, count(*) FILTER (NOT was_open) OVER {DRONE_TIME_WINDOW} AS warning FROM states WHERE was_open OR volts < 3.5)
SELECT drone_id, first(seq ORDER BY ts_ms, seq) AS first_seq, min(ts_ms) AS start_ms,
       max(ts_ms) FILTER (volts >= 3.6) AS cleared_ms, min(volts) AS min_cell_voltage, site
FROM warned LEFT JOIN drones USING (drone_id) GROUP BY drone_id, warning, site"""


def stream_commanded_tilts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each band alert followed a steep commanded tilt, using the acceleration and command streams."""
    fleet = Fleet(spark, folder)
    return (
        CommandedTilts(spark)
        .catch_up(fleet.stream("accel_samples"), fleet.stream("command_samples"))
        .result()
    )


COMMANDED_TILTS_SQL = f"""WITH {ACCEL}, {COMMAND}
SELECT h.*, count(c.seq) AS n_commands, max(greatest(abs(roll), abs(pitch))) AS max_tilt,
       coalesce(max_tilt >= 45, false) AS commanded
FROM (SELECT DISTINCT seq, drone_id, ts_ms, z FROM accel WHERE z BETWEEN -5 AND 5) h
LEFT JOIN (SELECT DISTINCT * FROM command) c ON c.drone_id = h.drone_id AND c.ts_ms BETWEEN h.ts_ms - 1000 AND h.ts_ms
GROUP BY 1, 2, 3, 4"""
