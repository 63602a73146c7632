"""Queries that run each streaming alert job over the entire feed."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.detect import strongest_peaks, detect_earth_frame_peaks
from flightlens.plans.staging import new_staging_path
from flightlens.queries.common_sql import (
    ACCEL,
    ALERT_LINE,
    ATTITUDE,
    EARTH_Z,
    FIELDS,
    MESSAGES,
    READINGS,
    floor_sql,
    messages_sql,
    outliers_sql,
    readings_sql,
    max_by_magnitude_sql,
    earth_frame_peaks_sql,
)
from flightlens.sinks.alerts import AlertFeed
from flightlens.sources.bare_lines import write_bare_files
from flightlens.sources.fleet import Fleet
from flightlens.sources.streams import StreamSource
from flightlens.streaming.alerts import (
    ArrivalTimeAlerts,
    BandAlerts,
    NormalizedAlerts,
    OutlierAlerts,
)
from flightlens.streaming.feed_monitor import FeedMonitor


def band_bump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert line for each vertical acceleration within a fixed band."""
    return BandAlerts(spark).catch_up(Fleet(spark, folder).feed()).result()


BAND_BUMP_ALERTS_SQL = f"""WITH {READINGS}
SELECT drone_id, ts_ms, seq, z AS axis_accel, {ALERT_LINE} AS alert FROM accel WHERE z BETWEEN -5 AND 5"""


def outlier_bump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strongest outlier in raw vertical acceleration per drone and two-second window."""
    return OutlierAlerts(spark).catch_up(Fleet(spark, folder).feed()).result()


OUTLIER_BUMP_ALERTS_SQL = f"""WITH {READINGS},
{outliers_sql("peaks", "accel", "z", f"drone_id, {floor_sql(2000)}", 5, 1)}
SELECT drone_id, ts_ms, seq, z AS axis_accel FROM peaks {max_by_magnitude_sql("z")}"""


def normalized_bump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bumps in the live feed after correcting for each drone's tilt."""
    return NormalizedAlerts(spark).catch_up(Fleet(spark, folder).feed()).result()


NORMALIZED_BUMP_ALERTS_SQL = f"""WITH {READINGS}, {earth_frame_peaks_sql(5000)}
SELECT drone_id, ts_ms, seq, axis_accel FROM peaks {max_by_magnitude_sql()}"""


def arrival_time_bump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect tilt-corrected bumps in compatibility mode: arrival-time windows, fleet-wide statistics, strict types."""
    return ArrivalTimeAlerts(spark).catch_up(Fleet(spark, folder).feed()).result()


ARRIVAL_TIME_BUMP_ALERTS_SQL = f"""WITH {MESSAGES}, {FIELDS}, {readings_sql(usable="whole IS NULL")},
arrivals AS (SELECT seq, {floor_sql(5_000_000, "epoch_us(received_at)")} // 1000 AS window_start FROM telemetry_lines),
attitudes AS (
    SELECT drone_id, window_start, struct_pack(ts_ms, seq, roll, pitch) AS t FROM attitude JOIN arrivals USING (seq)),
bracketed AS (
    SELECT s.*, min(t) AS opening, max(t) FILTER (t.ts_ms <= s.ts_ms) AS earlier,
           min(t) FILTER (t.ts_ms > s.ts_ms) AS later
    FROM (FROM accel JOIN arrivals USING (seq)) s JOIN attitudes USING (drone_id, window_start) GROUP BY ALL),
matched AS (
    SELECT *, CASE WHEN earlier IS NULL OR later IS NULL THEN opening
                   WHEN ts_ms - earlier.ts_ms <= later.ts_ms - ts_ms THEN earlier ELSE later END AS a
    FROM bracketed),
upright AS (SELECT seq, drone_id, ts_ms, window_start, {EARTH_Z} AS axis_accel FROM matched),
{outliers_sql("peaks", "upright", "axis_accel", "window_start", 0.75, 2.5)}
SELECT drone_id, ts_ms, seq, axis_accel, window_start FROM peaks {max_by_magnitude_sql(by="drone_id, window_start")}"""


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write tilt-corrected bumps from the recorder data to a text feed and read the lines back."""
    fleet = Fleet(spark, folder)
    feed = AlertFeed(spark, new_staging_path(spark, "alerts"))
    feed.publish(
        strongest_peaks(
            detect_earth_frame_peaks(fleet.accelerations(), fleet.attitudes())
        ),
        batch_id=0,
    )
    return feed.lines()


ALERT_FEED_SQL = f"""WITH {ACCEL}, {ATTITUDE}, {earth_frame_peaks_sql(5000)}
SELECT {ALERT_LINE} AS alert FROM peaks {max_by_magnitude_sql()}"""


def bare_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed as plain text files, print alerts to the console and keep each message's latest version."""
    feed_path = new_staging_path(spark, "bare-feed")
    write_bare_files(Fleet(spark, folder).table("telemetry_lines"), feed_path)
    return (
        FeedMonitor(spark)
        .catch_up(StreamSource(feed_path, "text", drone_id="").feed(spark))
        .result()
    )


BARE_FEED_MONITOR_SQL = f"""WITH bare AS (
    SELECT seq, drone_id, translate(line, chr(10) || chr(13), '  ') AS line,
           row_number() OVER (PARTITION BY drone_id ORDER BY seq) AS place
    FROM telemetry_lines WHERE line IS NOT NULL),
{messages_sql("bare")}, {FIELDS}, {readings_sql()}
SELECT drone_id, message, ts_ms, max(place) AS line_no, arg_max(line, place) AS line, count(*) AS n_lines,
       count(*) FILTER (z BETWEEN -5 AND 5) AS n_alerts
FROM messages LEFT JOIN accel USING (seq, drone_id, ts_ms) GROUP BY ALL"""
