"""Queries for per-flight metrics and command tracking performance."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import altitude, control, flights, thinning
from flightlens.analytics.bumps import flight_conditions
from flightlens.queries.common_sql import (
    ACCEL,
    ATTITUDE,
    BARO,
    BATTERY,
    COMMAND,
    CONDITIONS,
    DATE,
    DRONE_TIME_WINDOW,
    SAME_FLIGHT,
    nearest_sql,
    deduplicate_timestamps_sql,
    runs_sql,
    wrap_sql,
)
from flightlens.sources.fleet import Fleet


def flight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each flight's peak acceleration, maximum tilt, minimum voltage and altitude range."""
    fleet = Fleet(spark, folder)
    conditions = flight_conditions(
        fleet.attitudes(),
        fleet.samples("battery_samples"),
        fleet.samples("baro_samples"),
    )
    return flights.flight_summary(fleet.accelerations(), conditions)


FLIGHT_SUMMARY_SQL = f"""WITH {ACCEL}, {ATTITUDE}, {BATTERY}, {BARO}, {CONDITIONS},
samples AS (FROM conditions UNION BY NAME SELECT seq, drone_id, ts_ms, sqrt(x * x + y * y + z * z) AS size FROM accel),
{runs_sql("samples", SAME_FLIGHT)}
SELECT drone_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_samples, max(size) AS peak_accel,
       max(tilt) AS max_tilt, min(instant_voltage) AS min_voltage, max(altitude) - min(altitude) AS altitude_range
FROM numbered GROUP BY drone_id, run"""


def flight_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate current and power over each flight, and include the battery's reported charge consumption."""
    return flights.flight_energy(Fleet(spark, folder).samples("battery_samples"))


FLIGHT_ENERGY_SQL = f"""WITH {BATTERY},
samples AS (
    SELECT DISTINCT *, instant_voltage * instant_current AS watts
    FROM battery WHERE instant_voltage <> 0 AND consumed_energy <> 0),
{runs_sql("samples", SAME_FLIGHT)},
steps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER w AS ms, (instant_current + lag(instant_current) OVER w) / 2 AS mean_current,
           (watts + lag(watts) OVER w) / 2 AS mean_watts
    FROM numbered WINDOW w AS (PARTITION BY drone_id, run ORDER BY ts_ms, seq))
SELECT drone_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_samples,
       coalesce(sum(mean_current * ms), 0) / 3600 AS used_mah, coalesce(sum(mean_watts * ms), 0) / 3600000 AS used_wh,
       last(consumed_energy ORDER BY ts_ms, seq) - first(consumed_energy ORDER BY ts_ms, seq) AS reported_mah
FROM steps GROUP BY drone_id, run"""


def heading_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Unwrap yaw at +/-180 degrees into a continuous heading for each flight."""
    return flights.unwrap_heading(Fleet(spark, folder).attitudes())


HEADING_UNWRAP_SQL = f"""WITH {ATTITUDE}, {runs_sql("(SELECT DISTINCT * FROM attitude)", SAME_FLIGHT)}
SELECT seq, drone_id, ts_ms, min(ts_ms) OVER w AS flight_start,
       (sum(CASE WHEN starts = 1 THEN 0 WHEN jump < -180 THEN 1 WHEN jump > 180 THEN -1 ELSE 0 END) OVER w)::BIGINT
           AS turns,
       yaw + 360 * turns AS heading
FROM (SELECT *, yaw - lag(yaw) OVER {DRONE_TIME_WINDOW} AS jump FROM numbered)
WINDOW w AS (PARTITION BY drone_id, run ORDER BY ts_ms, seq)"""


def altitude_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each flight's barometric altitude with a Kalman filter that accounts for irregular sampling."""
    return altitude.filter_altitude(Fleet(spark, folder).samples("baro_samples"))


ALTITUDE_FILTER_SQL = f"""WITH RECURSIVE {BARO},
samples AS MATERIALIZED (
    SELECT *, lag(seq) OVER {DRONE_TIME_WINDOW} AS previous_seq, (ts_ms - lag(ts_ms) OVER {DRONE_TIME_WINDOW}) / 1000 AS pause
    FROM (SELECT DISTINCT * FROM baro WHERE altitude <> 0)),
filtered(seq, drone_id, ts_ms, estimate, variance) AS (
    SELECT seq, drone_id, ts_ms, altitude, 0.25::DOUBLE FROM samples WHERE pause IS NULL OR pause > 60
    UNION ALL
    SELECT s.seq, s.drone_id, s.ts_ms,
           estimate + (variance + pause) / (variance + pause + 0.25) * (altitude - estimate),
           (1 - (variance + pause) / (variance + pause + 0.25)) * (variance + pause)
    FROM filtered f JOIN samples s ON s.previous_seq = f.seq AND pause <= 60)
FROM filtered"""


def altitude_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample altitude series for plotting and storage, with at most 0.5 m of error at any sample."""
    return thinning.compress_altitude(Fleet(spark, folder).samples("baro_samples"))


def tracking_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error between commanded and measured attitude per drone, day and axis."""
    fleet = Fleet(spark, folder)
    return control.tracking_error(fleet.commands(), fleet.attitudes())


TRACKING_ERROR_SQL = f"""WITH {COMMAND}, {ATTITUDE}, {nearest_sql("command", 250)},
differences AS (
    SELECT drone_id, {DATE} AS event_date, unnest(['roll', 'pitch', 'yaw']) AS axis,
           unnest([roll - a.roll, pitch - a.pitch, yaw - a.yaw]) AS difference
    FROM matched)
SELECT drone_id, event_date, axis, count(*) AS n_pairs,
       avg(e) AS mean_error, sqrt(avg(e * e)) AS rms_error, max(e) AS max_error
FROM (SELECT *, abs({wrap_sql("difference")}) AS e FROM differences) GROUP BY ALL"""


def control_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each drone's lag between commanded and measured roll."""
    fleet = Fleet(spark, folder)
    return control.control_lag(fleet.commands(), fleet.attitudes())


CONTROL_LAG_SQL = f"""WITH {COMMAND}, {ATTITUDE},
fits AS (
    SELECT c.drone_id, lag_ms::INT AS lag_ms, count(*) AS n_pairs,
           sqrt(avg(pow({wrap_sql("c.roll - a.roll")}, 2))) AS rms_error
    FROM (SELECT *, unnest(range(0, 1001, 50)) AS lag_ms FROM command) c
    ASOF JOIN {deduplicate_timestamps_sql("attitude")} a ON c.drone_id = a.drone_id AND c.ts_ms + lag_ms >= a.ts_ms
    WHERE c.ts_ms + lag_ms - a.ts_ms <= 250 GROUP BY ALL HAVING n_pairs >= 10)
FROM (FROM fits QUALIFY rms_error - min(rms_error) OVER (PARTITION BY drone_id) <= 1e-9)
QUALIFY lag_ms = min(lag_ms) OVER (PARTITION BY drone_id)"""
