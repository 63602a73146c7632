"""Queries for sensor diagnostics and models trained on sensor samples."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import sensors
from flightlens.models import (
    anomaly,
    calibration,
    classifier,
    endurance,
    fusion,
    power,
    regimes,
)
from flightlens.plans.staging import new_staging_path
from flightlens.queries.common_sql import (
    ACCEL,
    ATTITUDE,
    GYRO,
    WINDOWED,
    deduplicate_timestamps_sql,
    rotation_sql,
    runs_sql,
    wrap_sql,
)
from flightlens.sources.fleet import Fleet


def rotate_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Rotate acceleration samples from each sensor's mounting frame to the airframe's axes."""
    fleet = Fleet(spark, folder)
    return sensors.rotate_to_airframe(fleet.accelerations(), fleet.drones())


_FRAME_X, _FRAME_Y, _FRAME_Z = rotation_sql(
    *(
        f"CASE WHEN isfinite(mount_{angle}) THEN mount_{angle} ELSE 0 END"
        for angle in ("roll", "pitch", "yaw")
    )
)
ROTATE_FRAME_SQL = f"""WITH {ACCEL}
SELECT seq, drone_id, ts_ms, {_FRAME_X} AS frame_x, {_FRAME_Y} AS frame_y, {_FRAME_Z} AS frame_z
FROM accel LEFT JOIN drones USING (drone_id)"""


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals where an accelerometer was stuck at a constant value, which can mislead the detectors."""
    return sensors.stuck_runs(Fleet(spark, folder).accelerations())


STUCK_SENSOR_RUNS_SQL = f"""WITH {ACCEL},
{runs_sql("(SELECT DISTINCT * FROM accel)", "[x, y, z] = lag([x, y, z]) OVER w AND ts_ms - lag(ts_ms) OVER w <= 1000")}
SELECT drone_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_samples,
       min(x) AS x, min(y) AS y, min(z) AS z
FROM numbered GROUP BY drone_id, run HAVING end_ms - start_ms >= 1000"""


def gyro_bias_check(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each gyroscope's bias relative to the rate of change of measured attitude."""
    fleet = Fleet(spark, folder)
    return sensors.gyro_bias(fleet.samples("gyro_samples"), fleet.attitudes())


GYRO_BIAS_CHECK_SQL = f"""WITH {GYRO}, {ATTITUDE},
turns AS (
    SELECT g.drone_id, a1.ts_ms - a0.ts_ms AS ms, unnest(['roll', 'pitch', 'yaw']) AS axis,
           unnest([roll_rate, pitch_rate, yaw_rate]) AS rate,
           unnest([a1.roll - a0.roll, a1.pitch - a0.pitch, a1.yaw - a0.yaw]) AS turn
    FROM gyro g
    ASOF JOIN {deduplicate_timestamps_sql("attitude")} a0 ON g.drone_id = a0.drone_id AND g.ts_ms >= a0.ts_ms
    ASOF JOIN {deduplicate_timestamps_sql("attitude", "ASC")} a1 ON g.drone_id = a1.drone_id AND g.ts_ms < a1.ts_ms)
SELECT drone_id, axis, count(*) AS n_samples, median(rate - {wrap_sql("turn")} / (ms / 1000)) AS bias
FROM turns WHERE ms <= 500 GROUP BY ALL"""


def vibration_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Find each window's dominant vibration frequency, to distinguish rotor wear from isolated bumps."""
    return sensors.vibration_spectrum(Fleet(spark, folder).accelerations())


VIBRATION_SPECTRUM_SQL = f"""WITH {WINDOWED},
centred AS (
    SELECT drone_id, window_start, z - avg(z) OVER w AS d, 2 * pi() * (ts_ms - window_start) / 1000 AS angle
    FROM windowed WINDOW w AS (PARTITION BY drone_id, window_start)
    QUALIFY count(*) OVER w >= 32 AND min(z) OVER w < max(z) OVER w),
spectra AS (
    SELECT drone_id, window_start, count(*) AS n_samples, hz AS peak_hz,
           2 * sqrt(pow(sum(d * cos(hz * angle)), 2) + pow(sum(d * sin(hz * angle)), 2)) / count(*) AS amplitude
    FROM (SELECT *, unnest(range(2, 21)) / 2 AS hz FROM centred) GROUP BY drone_id, window_start, hz)
FROM (FROM spectra QUALIFY max(amplitude) OVER (PARTITION BY drone_id, window_start) - amplitude <= 1e-9)
QUALIFY peak_hz = min(peak_hz) OVER (PARTITION BY drone_id, window_start)"""


def approx_accel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate acceleration quantiles per drone model and fleet-wide, for tuning thresholds."""
    fleet = Fleet(spark, folder)
    return sensors.load_quantiles(fleet.accelerations(), fleet.drones())


def sigma_clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drone's vertical acceleration baseline, removing outliers by iterative sigma clipping."""
    return calibration.sigma_clipped_baseline(Fleet(spark, folder).accelerations())


def accel_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each accelerometer's offset so that steady-state samples measure 1 g in any orientation."""
    return calibration.accelerometer_offsets(Fleet(spark, folder).accelerations())


def attitude_fusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return an attitude for each acceleration sample, fusing gyroscope and gravity data where none was measured."""
    fleet = Fleet(spark, folder)
    return fusion.fuse_attitude(
        fleet.accelerations(), fleet.samples("gyro_samples"), fleet.attitudes()
    )


def bump_classifier(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on review labels to separate impacts from gusts and manoeuvres, then score each window."""
    fleet = Fleet(spark, folder)
    path = model_path or new_staging_path(spark, "bump-model")
    return classifier.train_and_score(
        fleet.accelerations(), fleet.table("bump_reviews"), path
    )


def flight_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each window to one of three learned flight regimes, from hovering to aggressive."""
    return regimes.assign_flight_regimes(Fleet(spark, folder).attitudes())


def window_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how far each window's vibration deviates from the baseline for its drone model."""
    fleet = Fleet(spark, folder)
    return anomaly.window_anomaly_scores(fleet.accelerations(), fleet.drones())


def battery_health_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a per-drone model that separates voltage sag from discharge, to identify degraded batteries."""
    return power.fit_battery_health(Fleet(spark, folder).samples("battery_samples"))


def current_draw_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each drone's expected current draw from thrust, to identify overloaded motors."""
    fleet = Fleet(spark, folder)
    return power.predict_current_draw(
        fleet.samples("battery_samples"),
        fleet.samples("command_samples"),
        fleet.drones(),
    )


def remaining_flight_time(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the remaining safe flight time, in seconds, at each battery sample."""
    fleet = Fleet(spark, folder)
    battery = fleet.samples("battery_samples")
    commands = fleet.samples("command_samples")
    return endurance.remaining_flight_time(battery, commands, fleet.drones())
