"""DuckDB common table expressions (CTEs) and SQL fragments shared by the reference queries."""


def floor_sql(step_ms: int, time_col: str = "ts_ms") -> str:
    """Build an expression that floors a timestamp to the start of its epoch-aligned interval."""
    return f"({time_col} - ({time_col} % {step_ms} + {step_ms}) % {step_ms})"


def wrap_sql(angle: str) -> str:
    """Build an expression that wraps an angle in [-540, 540) degrees to [-180, 180)."""
    return f"(({angle}) + CASE WHEN ({angle}) >= 180 THEN -360 WHEN ({angle}) < -180 THEN 360 ELSE 0 END)"


def within_sql(limit: int, *columns: str) -> str:
    """Build a predicate that checks every column is finite and at most ``limit`` in absolute value.

    A range check alone is not enough: DuckDB may optimize it away using statistics that omit NaN.
    """
    return " AND ".join(
        f"isfinite({column}) AND abs({column}) <= {limit}" for column in columns
    )


DATE = "epoch_ms(ts_ms)::DATE"
DRONE_TIME_WINDOW = "(PARTITION BY drone_id ORDER BY ts_ms, seq)"
ALERT_LINE = "drone_id || ' @ ' || strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M:%S.%gZ') || ':\tBUMP DETECTED:\t' || axis_accel"

ACCEL = (
    "accel AS (FROM accel_samples WHERE isfinite(x) AND isfinite(y) AND isfinite(z))"
)
ATTITUDE = f"attitude AS (FROM attitude_samples WHERE {within_sql(180, 'roll', 'pitch', 'yaw')})"
GYRO = "gyro AS (FROM gyro_samples WHERE isfinite(roll_rate) AND isfinite(pitch_rate) AND isfinite(yaw_rate))"
BARO = "baro AS (FROM baro_samples WHERE isfinite(altitude) AND isfinite(temperature) AND isfinite(pressure))"
COMMAND = f"""command AS (
    SELECT seq, drone_id, ts_ms, roll * -90 AS roll, pitch * -90 AS pitch, yaw * -90 AS yaw, thrust
    FROM command_samples WHERE {within_sql(2, "roll", "pitch", "yaw")} AND isfinite(thrust))"""
BATTERY = """battery AS (
    FROM battery_samples
    WHERE isfinite(instant_voltage) AND isfinite(instant_current) AND isfinite(average_current)
      AND isfinite(peak_current) AND isfinite(consumed_energy) AND n_cells IS NOT NULL)"""
CONDITIONS = """conditions AS (
    SELECT seq, drone_id, ts_ms, greatest(abs(roll), abs(pitch)) AS tilt FROM attitude
    UNION ALL BY NAME SELECT seq, drone_id, ts_ms, instant_voltage FROM battery WHERE instant_voltage <> 0
    UNION ALL BY NAME SELECT seq, drone_id, ts_ms, altitude FROM baro WHERE altitude <> 0)"""

LOG_LINES = r"""log_lines AS (
    SELECT log_id, line_no, nullif(regexp_extract(file_path, '/drone=([^/]*)/', 1), '') AS drone_id,
           regexp_replace(piece, '\r$', '') AS line
    FROM (SELECT log_id, file_path, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
          FROM (SELECT log_id, file_path, string_split(content, chr(10)) AS pieces FROM flight_logs))
    WHERE regexp_matches(line, '[^ \t]'))"""


def _is_integer(value: str) -> str:
    return f"(json_type({value}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(({value})::VARCHAR AS BIGINT) IS NOT NULL)"


def messages_sql(source: str = "telemetry_lines") -> str:
    """Build the CTEs ``checked`` (all lines with their reject reason) and ``messages`` (valid lines, parsed)."""
    return rf"""checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT regexp_matches(coalesce(line, ''), '[^ \t\r\n]') THEN 'empty'
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN {_is_integer("j -> 'gcs_timestamp_ms'")} IS NOT TRUE THEN 'bad_timestamp'
        WHEN (json_type(j, ['id', 'name', 'setting', 'fields']) = ['VARCHAR', 'VARCHAR', 'BOOLEAN', 'ARRAY']
              AND {_is_integer("j -> 'instance'")}
              AND [] = [f FOR f IN json_extract(j, '$.fields[*]')
                        IF json_type(f, ['name', 'type', 'unit', 'values'])
                               IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY']
                           OR [] <> [v FOR v IN json_extract(f, '$.values[*]')
                                     IF json_type(v, 'name') IS DISTINCT FROM 'VARCHAR']]) IS NOT TRUE
            THEN 'bad_shape' END AS reject_reason
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM {source})),
messages AS (
    SELECT * EXCLUDE (j, reject_reason),
           TRY_CAST(j ->> 'gcs_timestamp_ms' AS BIGINT) AS ts_ms, j ->> 'id' AS message_id,
           TRY_CAST(j ->> 'instance' AS BIGINT) AS instance, j ->> 'name' AS message,
           (j ->> 'setting') = 'true' AS setting,
           [{{'name': f ->> 'name', 'type': f ->> 'type', 'unit': f ->> 'unit', 'values': [
               {{'name': v ->> 'name',
                 'number': CASE WHEN json_type(v, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                 AND isfinite(TRY_CAST(v ->> 'value' AS DOUBLE))
                                THEN TRY_CAST(v ->> 'value' AS DOUBLE) END,
                 'whole': CASE WHEN {_is_integer("v -> 'value'")} THEN TRY_CAST(v ->> 'value' AS BIGINT) END,
                 'text': CASE WHEN json_type(v, 'value') = 'VARCHAR' THEN v ->> 'value' END,
                 'flag': CASE WHEN json_type(v, 'value') = 'BOOLEAN' THEN (v ->> 'value') = 'true' END}}
               FOR v IN json_extract(f, '$.values[*]')]}}
            FOR f IN json_extract(j, '$.fields[*]')] AS fields
    FROM checked WHERE reject_reason IS NULL)"""


MESSAGES = messages_sql()

FIELDS = """message_fields AS (
    SELECT seq, drone_id, ts_ms, message, instance, setting,
           unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
    FROM messages),
message_values AS (
    SELECT *, unnest(field.values) AS item, generate_subscripts(field.values, 1) AS item_no FROM message_fields),
numbers AS (
    SELECT seq, drone_id, ts_ms, message, field_no, field.name AS name, field.unit AS unit,
           field.values[1].number AS number, field.values[1].whole AS whole
    FROM message_fields WHERE number IS NOT NULL)"""


def last_number_sql(
    field_name: str, condition: str = "true", column: str = "number"
) -> str:
    """Build an aggregate over a message's ``numbers`` that returns the value of the last matching field."""
    return f"arg_max({column}, field_no) FILTER (name = '{field_name}' AND {condition})"


def readings_sql(prefix: str = "", usable: str = "true") -> str:
    """Build CTEs for the four core series from ``numbers``. Float fields must satisfy the ``usable`` predicate."""
    is_electrical = f"unit IN ('V', 'A', 'mAh') AND {usable}"
    return f"""{prefix}accel AS (
    SELECT seq, drone_id, ts_ms, v[1] AS x, v[2] AS y, v[3] AS z
    FROM (SELECT seq, drone_id, ts_ms, list(number ORDER BY name, field_no) AS v FROM numbers
          WHERE message = 'AccelSensor' AND unit = 'm/s^2' AND {usable} GROUP BY ALL HAVING count(*) = 3)),
{prefix}any_attitude AS (
    SELECT seq, drone_id, ts_ms,
           {last_number_sql("Roll")} AS roll, {last_number_sql("Pitch")} AS pitch, {last_number_sql("Yaw")} AS yaw
    FROM numbers WHERE message = 'AttitudeState' AND unit = 'degrees' AND {usable}
    GROUP BY ALL HAVING list_sort(list(DISTINCT name)) = ['Pitch', 'Roll', 'Yaw']),
{prefix}any_command AS (
    FROM (SELECT seq, drone_id, ts_ms, {last_number_sql("Roll")} * 180 / -2 AS roll,
                 {last_number_sql("Pitch")} * 180 / -2 AS pitch, {last_number_sql("Yaw")} * 180 / -2 AS yaw,
                 {last_number_sql("Thrust")} AS thrust
          FROM numbers WHERE message = 'ActuatorDesired' AND unit = '%' AND {usable} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
{prefix}attitude AS (FROM {prefix}any_attitude WHERE greatest(abs(roll), abs(pitch), abs(yaw)) <= 180),
{prefix}command AS (FROM {prefix}any_command WHERE greatest(abs(roll), abs(pitch), abs(yaw)) <= 180),
{prefix}battery AS (
    FROM (SELECT seq, drone_id, ts_ms,
                 {last_number_sql("Voltage", is_electrical)} AS instant_voltage,
                 {last_number_sql("Current", is_electrical)} AS instant_current,
                 {last_number_sql("AvgCurrent", is_electrical)} AS average_current,
                 {last_number_sql("PeakCurrent", is_electrical)} AS peak_current,
                 {last_number_sql("ConsumedEnergy", is_electrical)} AS consumed_energy,
                 {last_number_sql("NbCells", "unit = '' AND whole IS NOT NULL", "whole")} AS n_cells
          FROM numbers WHERE message = 'FlightBatteryState' GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL)"""


READINGS = f"{MESSAGES}, {FIELDS}, {readings_sql()}"


def deduplicate_timestamps_sql(source: str, seq_order: str = "DESC") -> str:
    """Build a subquery that deduplicates by drone and timestamp, keeping the highest ``seq`` by default."""
    return f"(FROM {source} QUALIFY 1 = row_number() OVER (PARTITION BY drone_id, ts_ms ORDER BY seq {seq_order}))"


def nearest_sql(source: str, window_ms: int) -> str:
    """Build the ``matched`` CTE, which ranks all attitudes in each sample's window and keeps the nearest as ``a``."""
    return f"""matched AS (
    SELECT s.* EXCLUDE (row_id), a
    FROM (SELECT *, row_number() OVER () AS row_id FROM {source}) s
    JOIN attitude a ON a.drone_id = s.drone_id AND {floor_sql(window_ms, "a.ts_ms")} = {floor_sql(window_ms, "s.ts_ms")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id
        ORDER BY abs(a.ts_ms - s.ts_ms), a.ts_ms, CASE WHEN a.ts_ms <= s.ts_ms THEN -a.seq ELSE a.seq END))"""


def outliers_sql(
    cte_name: str,
    source: str,
    value: str,
    partition_by: str,
    ratio: float,
    deviations: float,
) -> str:
    """Build a CTE that selects the outliers in each partition, with the partition's ``mean`` and ``sd``."""
    return f"""{cte_name} AS (
    SELECT *, avg({value}) OVER w AS mean,
           CASE WHEN min({value}) OVER w < max({value}) OVER w THEN stddev_samp({value}) OVER w ELSE 0 END AS sd
    FROM {source} WINDOW w AS (PARTITION BY {partition_by})
    QUALIFY count(*) OVER w >= 2 AND abs({value} - mean) >= greatest({ratio} * abs(mean), {deviations} * sd))"""


def rotation_sql(roll: str, pitch: str, yaw: str) -> tuple[str, str, str]:
    """Build expressions for the vector (``x``, ``y``, ``z``) rotated by roll, pitch and yaw, in degrees."""
    roll_rad, pitch_rad, yaw_rad = (f"radians({angle})" for angle in (roll, pitch, yaw))
    rolled_y = f"(y * cos({roll_rad}) - z * sin({roll_rad}))"
    rolled_z = f"(y * sin({roll_rad}) + z * cos({roll_rad}))"
    pitched_x = f"(x * cos({pitch_rad}) + {rolled_z} * sin({pitch_rad}))"
    return (
        f"{pitched_x} * cos({yaw_rad}) - {rolled_y} * sin({yaw_rad})",
        f"{pitched_x} * sin({yaw_rad}) + {rolled_y} * cos({yaw_rad})",
        f"{rolled_z} * cos({pitch_rad}) - x * sin({pitch_rad})",
    )


EARTH_X, EARTH_Y, EARTH_Z = rotation_sql("a.roll", "a.pitch", "a.yaw")


def earth_frame_peaks_sql(window_ms: int) -> str:
    """Build the ``peaks`` CTE, which selects outliers in earth-frame vertical acceleration (``axis_accel``)."""
    return f"""{nearest_sql("accel", window_ms)},
upright AS (SELECT seq, drone_id, ts_ms, {EARTH_Z} AS axis_accel FROM matched),
{outliers_sql("peaks", "upright", "axis_accel", f"drone_id, {floor_sql(window_ms)}", 0.75, 2.5)}"""


def max_by_magnitude_sql(value: str = "axis_accel", by: str = "drone_id") -> str:
    """Build a QUALIFY clause that keeps the row with the largest absolute value per key and two-second bucket."""
    return f"QUALIFY 1 = row_number() OVER (PARTITION BY {by}, {floor_sql(2000)} ORDER BY -abs({value}), ts_ms, seq)"


WINDOWED = (
    f"{ACCEL}, windowed AS (SELECT *, {floor_sql(2000)} AS window_start FROM accel)"
)
BUMPS = f"{WINDOWED}, {outliers_sql('bumps', 'windowed', 'z', 'drone_id, window_start', 0.75, 2.5)}"


def runs_sql(source: str, is_same_run: str, by: str = "drone_id") -> str:
    """Build the gaps-and-islands CTE ``numbered``, which assigns each row a ``run`` number.

    A new run starts wherever the predicate ``is_same_run``, evaluated over window ``w``, is false or null.
    """
    window_spec = f"PARTITION BY {by} ORDER BY ts_ms, seq"
    return f"""numbered AS (
    SELECT *, sum(starts) OVER ({window_spec}) AS run
    FROM (SELECT *, CASE WHEN {is_same_run} THEN 0 ELSE 1 END AS starts FROM {source} WINDOW w AS ({window_spec})))"""


SAME_FLIGHT = "ts_ms - lag(ts_ms) OVER w <= 60000"
