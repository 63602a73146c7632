"""Conversions, windowing and as-of joins over recorded time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.angles import in_range
from flightlens.operators import align, series, windows
from flightlens.operators.rejects import OnError
from flightlens.operators.windows import WINDOW, tumble
from flightlens.queries.common_sql import (
    ACCEL,
    ATTITUDE,
    BARO,
    COMMAND,
    EARTH_X,
    EARTH_Y,
    EARTH_Z,
    GYRO,
    DRONE_TIME_WINDOW,
    WINDOWED,
    floor_sql,
    nearest_sql,
    deduplicate_timestamps_sql,
    within_sql,
    wrap_sql,
)
from flightlens.schemas import ANGLES, AXES, RATES, SAMPLE_ID
from flightlens.sources.fleet import Fleet


def validate_attitude(
    spark: SparkSession, folder: str, on_error: OnError = "label"
) -> DataFrame:
    """Validate recorded attitude samples. By default, invalid samples are labelled with a reject reason."""
    return series.validate_attitudes(
        Fleet(spark, folder).table("attitude_samples"), on_error
    ).drop(*ANGLES)


VALIDATE_ATTITUDE_SQL = f"""WITH judged AS (
    SELECT *, CASE WHEN ({within_sql(180, "roll")}) IS NOT TRUE THEN 'roll'
                   WHEN ({within_sql(180, "pitch")}) IS NOT TRUE THEN 'pitch'
                   WHEN ({within_sql(180, "yaw")}) IS NOT TRUE THEN 'yaw' END AS bad_axis,
           CASE bad_axis WHEN 'roll' THEN roll WHEN 'pitch' THEN pitch ELSE yaw END AS angle
    FROM attitude_samples)
SELECT seq, drone_id, ts_ms, bad_axis IS NULL AS is_valid, bad_axis,
       CASE WHEN bad_axis IS NULL THEN NULL WHEN angle IS NULL THEN 'missing'
            WHEN isfinite(angle) THEN 'out_of_range' ELSE 'not_finite' END AS reject_reason
FROM judged"""


def scale_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Convert recorded commands to degrees and attitudes to command units, adding an ``in_range`` flag."""
    fleet = Fleet(spark, folder)
    commands = series.commands_to_degrees(fleet.samples("command_samples")).withColumn(
        "in_range", in_range(*ANGLES)
    )
    attitudes = series.degrees_to_commands(
        fleet.samples("attitude_samples").withColumn("in_range", in_range(*ANGLES))
    )
    to_degrees, to_command = (
        df.select(F.lit(direction).alias("direction"), *SAMPLE_ID, *ANGLES, "in_range")
        for direction, df in (("to_degrees", commands), ("to_command", attitudes))
    )
    return to_degrees.union(to_command)


SCALE_COMMANDS_SQL = """
SELECT 'to_degrees' AS direction, seq, drone_id, ts_ms, c.roll * 180 / -2 AS roll, c.pitch * 180 / -2 AS pitch,
       c.yaw * 180 / -2 AS yaw, greatest(abs(c.roll), abs(c.pitch), abs(c.yaw)) <= 2 AS in_range
FROM command_samples c WHERE isfinite(c.roll) AND isfinite(c.pitch) AND isfinite(c.yaw) AND isfinite(thrust)
UNION ALL
SELECT 'to_command', seq, drone_id, ts_ms, roll * -2 / 180, pitch * -2 / 180, yaw * -2 / 180,
       greatest(abs(roll), abs(pitch), abs(yaw)) <= 180
FROM attitude_samples WHERE isfinite(roll) AND isfinite(pitch) AND isfinite(yaw)"""


def axis_series(spark: SparkSession, folder: str, axis: str = "z") -> DataFrame:
    """Return the recorded acceleration time series for a single axis."""
    return series.axis_series(Fleet(spark, folder).accelerations(), axis)


AXIS_SERIES_SQL = f"WITH {ACCEL} SELECT seq, drone_id, ts_ms, z AS value FROM accel"


def snap_to_grid(spark: SparkSession, folder: str, step_ms: int = 1500) -> DataFrame:
    """Add ``grid_ms``, each acceleration sample's timestamp floored to a multiple of ``step_ms``."""
    return series.snap_to_grid(Fleet(spark, folder).accelerations(), step_ms)


SNAP_TO_GRID_SQL = f"WITH {ACCEL} SELECT *, {floor_sql(1500)} AS grid_ms FROM accel"


def tumbling_window(
    spark: SparkSession, folder: str, window_ms: int = 2000
) -> DataFrame:
    """Label each acceleration sample with the start of its tumbling event-time window."""
    return tumble(Fleet(spark, folder).accelerations(), window_ms)


TUMBLING_WINDOW_SQL = f"WITH {WINDOWED} FROM windowed"


def window_stats(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Compute the mean and standard deviation of acceleration per drone, window and axis."""
    return windows.compute_window_stats(
        tumble(Fleet(spark, folder).accelerations(), window_ms), AXES
    )


WINDOW_STATS_SQL = f"""WITH {WINDOWED}
SELECT drone_id, window_start, axis, count(*) AS n_samples, avg(v) AS mean, stddev_samp(v) AS sd
FROM windowed UNPIVOT (v FOR axis IN (x, y, z)) GROUP BY ALL"""


def attitude_history(
    spark: SparkSession, folder: str, window_ms: int = 5000
) -> DataFrame:
    """Collect attitude samples into a time-ordered array per drone and window."""
    return windows.collect_histories(
        tumble(Fleet(spark, folder).attitudes(), window_ms)
    )


ATTITUDE_HISTORY_SQL = f"""WITH {ATTITUDE}
SELECT drone_id, {floor_sql(5000)} AS window_start,
       list(struct_pack(ts_ms, seq, roll, pitch, yaw) ORDER BY ts_ms, seq) AS history
FROM attitude GROUP BY ALL"""


def attach_history(
    spark: SparkSession, folder: str, window_ms: int = align.PAIRING_WINDOW_MS
) -> DataFrame:
    """Join each command, in degrees, to the attitude history for the same drone and window."""
    fleet = Fleet(spark, folder)
    return windows.attach_history(
        tumble(fleet.commands(), window_ms), tumble(fleet.attitudes(), window_ms)
    )


ATTACH_HISTORY_SQL = f"""WITH {ATTITUDE}, {COMMAND},
histories AS (
    SELECT drone_id, {floor_sql(250)} AS window_start,
           list(struct_pack(ts_ms, seq, roll, pitch, yaw) ORDER BY ts_ms, seq) AS history
    FROM attitude GROUP BY ALL)
FROM (SELECT *, {floor_sql(250)} AS window_start FROM command) JOIN histories USING (drone_id, window_start)"""


def history_extent(
    spark: SparkSession, folder: str, window_ms: int = 2000
) -> DataFrame:
    """Return the first and last attitude timestamps and the sample count per drone and window."""
    extents = windows.compute_window_extents(
        tumble(Fleet(spark, folder).attitudes(), window_ms)
    )
    return extents.withColumnRenamed("n_samples", "n_attitudes")


HISTORY_EXTENT_SQL = f"""WITH {ATTITUDE}
SELECT drone_id, {floor_sql(2000)} AS window_start, min(ts_ms) AS starts_at, max(ts_ms) AS ends_at,
       count(*) AS n_attitudes
FROM attitude GROUP BY ALL"""


def bracket_join(spark: SparkSession, folder: str, window_ms: int = 5000) -> DataFrame:
    """Join each acceleration sample to the preceding and following attitude samples in its window."""
    fleet = Fleet(spark, folder)
    joined = align.bracket_join(
        tumble(fleet.accelerations(), window_ms), tumble(fleet.attitudes(), window_ms)
    )
    return joined.select(
        *SAMPLE_ID,
        F.col("before.seq").alias("before_seq"),
        F.col("before.ts_ms").alias("before_ms"),
        F.col("after.seq").alias("after_seq"),
        F.col("after.ts_ms").alias("after_ms"),
    )


BRACKET_JOIN_SQL = f"""WITH {ACCEL}, {ATTITUDE},
found AS (
    SELECT s.seq, max(struct_pack(a.ts_ms, a.seq)) FILTER (a.ts_ms <= s.ts_ms) AS earlier,
           min(struct_pack(a.ts_ms, a.seq)) FILTER (a.ts_ms > s.ts_ms) AS later
    FROM accel s
    JOIN attitude a ON a.drone_id = s.drone_id AND {floor_sql(5000, "a.ts_ms")} = {floor_sql(5000, "s.ts_ms")}
    GROUP BY ALL)
SELECT seq, drone_id, ts_ms, earlier.seq AS before_seq, earlier.ts_ms AS before_ms,
       later.seq AS after_seq, later.ts_ms AS after_ms
FROM accel JOIN found USING (seq)"""


def nearest_join(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Join each gyroscope sample to the attitude sample nearest in time within its window."""
    fleet = Fleet(spark, folder)
    joined = align.nearest_join(
        tumble(fleet.samples("gyro_samples"), window_ms),
        tumble(fleet.attitudes(), window_ms),
    )
    return joined.select(
        *SAMPLE_ID,
        *RATES,
        F.col("nearest.seq").alias("attitude_seq"),
        F.col("nearest.ts_ms").alias("attitude_ms"),
        *(f"nearest.{angle}" for angle in ANGLES),
    )


NEAREST_JOIN_SQL = f"""WITH {GYRO}, {ATTITUDE}, {nearest_sql("gyro", 2000)}
SELECT * EXCLUDE (a), a.seq AS attitude_seq, a.ts_ms AS attitude_ms, a.roll, a.pitch, a.yaw FROM matched"""


def earth_acceleration(
    spark: SparkSession, folder: str, window_ms: int = 5000
) -> DataFrame:
    """Rotate acceleration samples from the drone's body frame to the earth frame."""
    fleet = Fleet(spark, folder)
    rotated = align.to_earth_frame(
        tumble(fleet.accelerations(), window_ms), tumble(fleet.attitudes(), window_ms)
    )
    return rotated.drop(WINDOW).withColumnsRenamed(
        {axis: f"earth_{axis}" for axis in AXES}
    )


EARTH_ACCELERATION_SQL = f"""WITH {ACCEL}, {ATTITUDE}, {nearest_sql("accel", 5000)}
SELECT seq, drone_id, ts_ms, {EARTH_X} AS earth_x, {EARTH_Y} AS earth_y, {EARTH_Z} AS earth_z FROM matched"""


def desired_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each recorded command, in degrees, with the same drone's nearest measured attitude."""
    fleet = Fleet(spark, folder)
    return align.pair_attitudes(fleet.commands(), fleet.attitudes())


DESIRED_VS_ACTUAL_SQL = f"""WITH {COMMAND}, {ATTITUDE}, {nearest_sql("command", 250)}
SELECT seq, drone_id, ts_ms, roll AS d_roll, pitch AS d_pitch, yaw AS d_yaw,
       a.roll AS a_roll, a.pitch AS a_pitch, a.yaw AS a_yaw
FROM matched"""


def interpolated_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate attitude at each acceleration timestamp, across window boundaries and the +/-180 degree wrap."""
    fleet = Fleet(spark, folder)
    return align.interpolate_attitude(fleet.accelerations(), fleet.attitudes())


def _interpolated_sql(angle: str) -> str:
    delta = wrap_sql(f"a1.{angle} - a0.{angle}")
    return f"""CASE WHEN a0.ts_ms = s.ts_ms THEN a0.{angle} WHEN a1.ts_ms - a0.ts_ms <= 1000
                    THEN a0.{angle} + {delta} * (s.ts_ms - a0.ts_ms) / (a1.ts_ms - a0.ts_ms) END AS {angle}"""


INTERPOLATED_ATTITUDE_SQL = f"""WITH {ACCEL}, {ATTITUDE},
estimates AS (
    SELECT s.seq, s.drone_id, s.ts_ms, {", ".join(map(_interpolated_sql, ANGLES))}
    FROM accel s
    ASOF LEFT JOIN {deduplicate_timestamps_sql("attitude")} a0 ON s.drone_id = a0.drone_id AND s.ts_ms >= a0.ts_ms
    ASOF LEFT JOIN {deduplicate_timestamps_sql("attitude", "ASC")} a1 ON s.drone_id = a1.drone_id AND s.ts_ms < a1.ts_ms)
SELECT seq, drone_id, ts_ms, {wrap_sql("roll")} AS roll, {wrap_sql("pitch")} AS pitch, {wrap_sql("yaw")} AS yaw
FROM estimates"""


def aggregated_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each drone's latest known attitude, angular velocity and acceleration into a single time series."""
    fleet = Fleet(spark, folder)
    return align.merge_states(
        {
            "attitude": fleet.attitudes(),
            "rates": fleet.samples("gyro_samples"),
            "acceleration": fleet.accelerations(),
        }
    )


def _fresh_sql(table: str, columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN t.ts_ms - {table}.ts_ms <= 2000 THEN {name} END AS {name}"
        for name in columns
    )


AGGREGATED_STATE_SQL = f"""WITH {ACCEL}, {ATTITUDE}, {GYRO}
SELECT t.drone_id, t.ts_ms, {_fresh_sql("a", ANGLES)}, {_fresh_sql("g", RATES)}, {_fresh_sql("s", AXES)}
FROM (SELECT drone_id, ts_ms FROM attitude UNION SELECT drone_id, ts_ms FROM gyro
      UNION SELECT drone_id, ts_ms FROM accel) t
ASOF LEFT JOIN {deduplicate_timestamps_sql("attitude")} a ON t.drone_id = a.drone_id AND t.ts_ms >= a.ts_ms
ASOF LEFT JOIN {deduplicate_timestamps_sql("gyro")} g ON t.drone_id = g.drone_id AND t.ts_ms >= g.ts_ms
ASOF LEFT JOIN {deduplicate_timestamps_sql("accel")} s ON t.drone_id = s.drone_id AND t.ts_ms >= s.ts_ms"""


def resample_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Resample attitudes to a 250 ms grid, forward-filling only from samples less than one second old."""
    return series.resample(Fleet(spark, folder).attitudes())


RESAMPLE_ATTITUDE_SQL = f"""WITH {ATTITUDE}
SELECT drone_id, grid_ms, roll, pitch, yaw, grid_ms - ts_ms AS age_ms
FROM (SELECT *, {floor_sql(250)} + unnest([0, 250, 500, 750, 1000]) AS grid_ms FROM attitude)
WHERE grid_ms - ts_ms BETWEEN 0 AND 999
QUALIFY 1 = row_number() OVER (PARTITION BY drone_id, grid_ms ORDER BY ts_ms DESC, seq DESC)"""


def rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the climb rate, in metres per millisecond, between consecutive barometer samples."""
    return series.rate_of_change(
        Fleet(spark, folder).samples("baro_samples"), "altitude"
    )


RATE_OF_CHANGE_SQL = f"""WITH {BARO}
SELECT seq, drone_id, ts_ms, ts_ms - earlier.ts_ms AS interval_ms,
       (altitude - earlier.altitude) / nullif(interval_ms, 0) AS rate
FROM (SELECT *, lag(struct_pack(ts_ms, altitude)) OVER {DRONE_TIME_WINDOW} AS earlier FROM baro) WHERE earlier IS NOT NULL"""
