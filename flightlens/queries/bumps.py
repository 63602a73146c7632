"""Bump detection queries and reports over the recorder's time series."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import bumps, cohorts
from flightlens.operators import detect
from flightlens.operators.detect import BUMP_RULE, OutlierRule
from flightlens.operators.series import axis_series
from flightlens.operators.windows import tumble
from flightlens.queries.common_sql import (
    ACCEL,
    ATTITUDE,
    BARO,
    BATTERY,
    BUMPS,
    CONDITIONS,
    DATE,
    WINDOWED,
    floor_sql,
    outliers_sql,
    runs_sql,
    max_by_magnitude_sql,
    earth_frame_peaks_sql,
)
from flightlens.schemas import SAMPLE_ID
from flightlens.sources.fleet import Fleet


def band_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return recorded vertical accelerations between -5 and 5 m/s^2, far from the at-rest value of -9.8."""
    return detect.band_bumps(Fleet(spark, folder).accelerations()).select(
        *SAMPLE_ID, "z"
    )


BAND_BUMPS_SQL = (
    f"WITH {ACCEL} SELECT seq, drone_id, ts_ms, z FROM accel WHERE z BETWEEN -5 AND 5"
)


def outlier_bumps(
    spark: SparkSession,
    folder: str,
    axis: str = "z",
    window_ms: int = 2000,
    ratio: float = 0.0,
    deviations: float = 1.8,
) -> DataFrame:
    """Return the outliers per drone and window, with the window's mean and standard deviation."""
    outliers = detect.detect_outliers(
        Fleet(spark, folder).accelerations(),
        axis,
        OutlierRule(window_ms, ratio, deviations),
    )
    return outliers.select(*SAMPLE_ID, axis, "mean", "sd")


OUTLIER_BUMPS_SQL = f"""WITH {WINDOWED}, {outliers_sql("found", "windowed", "z", "drone_id, window_start", 0, 1.8)}
SELECT seq, drone_id, ts_ms, z, mean, sd FROM found"""


def pooled_outlier_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outliers relative to fleet-wide statistics for the same window."""
    outliers = detect.detect_pooled_outliers(
        tumble(Fleet(spark, folder).accelerations(), BUMP_RULE.window_ms).drop("x", "y")
    )
    return outliers.select(*SAMPLE_ID, "z", "mean", "sd", "n_drones")


POOLED_OUTLIER_BUMPS_SQL = f"""WITH {WINDOWED}, {outliers_sql("found", "windowed", "z", "window_start", 0.75, 2.5)}
SELECT seq, drone_id, ts_ms, z, mean, sd, n_drones
FROM found
JOIN (SELECT window_start, count(DISTINCT drone_id) AS n_drones FROM windowed GROUP BY ALL) USING (window_start)"""


def robust_outlier_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bumps by median absolute deviation (MAD), which also works in sparse windows or near a larger spike."""
    outliers = detect.detect_robust_outliers(Fleet(spark, folder).accelerations())
    return outliers.select(*SAMPLE_ID, "z", outliers["median"].alias("median_z"), "mad")


ROBUST_OUTLIER_BUMPS_SQL = f"""WITH {WINDOWED}
SELECT seq, drone_id, ts_ms, z, median_z, median(abs(z - median_z)) OVER w AS mad
FROM (SELECT *, median(z) OVER (PARTITION BY drone_id, window_start) AS median_z FROM windowed)
WINDOW w AS (PARTITION BY drone_id, window_start)
QUALIFY count(*) OVER w >= 3 AND abs(z - median_z) > greatest(0.75 * abs(median_z), 2.5 * 1.4826 * mad)"""


def strongest_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strongest raw vertical acceleration outlier per drone and two-second bucket, at default settings."""
    vertical_accel = axis_series(
        Fleet(spark, folder).accelerations(), "z", "axis_accel"
    )
    return detect.strongest_peaks(detect.detect_outliers(vertical_accel, "axis_accel"))


_STRONGEST_PER_BUCKET = f"""SELECT drone_id, {floor_sql(2000)} AS bucket_start,
       count(*) OVER (PARTITION BY drone_id, {floor_sql(2000)}) AS n_peaks, seq, ts_ms, axis_accel
FROM peaks {max_by_magnitude_sql()}"""

STRONGEST_PEAKS_SQL = f"""WITH {WINDOWED},
{outliers_sql("peaks", "(SELECT *, z AS axis_accel FROM windowed)", "z", "drone_id, window_start", 0, 1.8)}
{_STRONGEST_PER_BUCKET}"""


def recorded_bump_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drone's tilt-corrected bumps, detected from the recorder's higher-frequency series."""
    fleet = Fleet(spark, folder)
    return detect.strongest_peaks(
        detect.detect_earth_frame_peaks(fleet.accelerations(), fleet.attitudes())
    )


RECORDED_BUMP_HISTORY_SQL = (
    f"WITH {ACCEL}, {ATTITUDE}, {earth_frame_peaks_sql(5000)} {_STRONGEST_PER_BUCKET}"
)


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three detectors per time bucket to expose false positives caused by tilt."""
    fleet = Fleet(spark, folder)
    return bumps.detector_agreement(fleet.accelerations(), fleet.attitudes())


DETECTOR_AGREEMENT_SQL = f"""WITH {WINDOWED}, {ATTITUDE}, {earth_frame_peaks_sql(5000)},
{outliers_sql("raw", "windowed", "z", "drone_id, window_start", 5, 1)}
SELECT drone_id, {floor_sql(2000)} AS bucket_start,
       count(band) AS n_band, count(outlier) AS n_outlier, count(turned) AS n_normalized
FROM (SELECT drone_id, ts_ms, 1 AS band FROM accel WHERE z BETWEEN -5 AND 5
      UNION ALL BY NAME SELECT drone_id, ts_ms, 1 AS outlier FROM raw
      UNION ALL BY NAME SELECT drone_id, ts_ms, 1 AS turned FROM peaks)
GROUP BY ALL"""


def detector_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a grid of outlier thresholds against the labeled windows."""
    fleet = Fleet(spark, folder)
    return bumps.detector_sweep(fleet.accelerations(), fleet.table("bump_reviews"))


DETECTOR_SWEEP_SQL = f"""WITH {WINDOWED},
verdicts AS (
    SELECT drone_id, {floor_sql(2000)} AS window_start, arg_max(is_bump, review_id) AS is_bump
    FROM bump_reviews WHERE is_bump IS NOT NULL GROUP BY ALL),
described AS (
    SELECT drone_id, window_start, avg(z) AS mean, CASE WHEN min(z) < max(z) THEN stddev_samp(z) ELSE 0 END AS sd
    FROM windowed GROUP BY ALL HAVING count(*) >= 2),
grid AS (
    SELECT ratio, unnest([1, 1.8, 2.5]::DOUBLE[]) AS deviations FROM unnest([0, 0.75, 5]::DOUBLE[]) AS ratios(ratio)),
trials AS (
    SELECT ratio, deviations, drone_id, window_start, is_bump,
           bool_or(abs(z - mean) >= greatest(ratio * abs(mean), deviations * sd)) AS fired
    FROM grid, windowed JOIN described USING (drone_id, window_start) JOIN verdicts USING (drone_id, window_start)
    GROUP BY ALL)
SELECT ratio, deviations,
       count(*) FILTER (fired AND is_bump) AS true_pos, count(*) FILTER (fired AND NOT is_bump) AS false_pos,
       count(*) FILTER (NOT fired AND is_bump) AS false_neg, count(*) FILTER (NOT fired AND NOT is_bump) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS hit_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS hit_recall
FROM grid LEFT JOIN trials USING (ratio, deviations) GROUP BY ratio, deviations"""


def bump_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize closely spaced bumps into episodes."""
    return bumps.bump_episodes(Fleet(spark, folder).accelerations())


BUMP_EPISODES_SQL = f"""WITH {BUMPS}, {runs_sql("bumps", "ts_ms - lag(ts_ms) OVER w <= 2000")}
SELECT drone_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_bumps,
       first(ts_ms ORDER BY -abs(z), ts_ms, seq) AS peak_ms, first(z ORDER BY -abs(z), ts_ms, seq) AS peak_z
FROM numbered GROUP BY drone_id, run"""


def bump_context(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize tilt, voltage and altitude in the second before and after each window's strongest bump."""
    fleet = Fleet(spark, folder)
    sensors = (
        fleet.attitudes(),
        fleet.samples("battery_samples"),
        fleet.samples("baro_samples"),
    )
    return bumps.bump_context(fleet.accelerations(), bumps.flight_conditions(*sensors))


BUMP_CONTEXT_SQL = f"""WITH {BUMPS}, {ATTITUDE}, {BATTERY}, {BARO}, {CONDITIONS}
SELECT b.drone_id, b.ts_ms, z, max(tilt) AS max_tilt, min(instant_voltage) AS min_voltage,
       last(altitude ORDER BY c.ts_ms, c.seq) FILTER (altitude IS NOT NULL)
       - first(altitude ORDER BY c.ts_ms, c.seq) FILTER (altitude IS NOT NULL) AS altitude_change
FROM (FROM bumps {max_by_magnitude_sql("z")}) b
LEFT JOIN conditions c ON c.drone_id = b.drone_id AND c.ts_ms BETWEEN b.ts_ms - 1000 AND b.ts_ms + 1000
GROUP BY ALL"""


def site_wide_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find windows in which many drones at one site register a bump, which suggests wind."""
    fleet = Fleet(spark, folder)
    return bumps.site_wide_bumps(fleet.accelerations(), fleet.drones())


_SHAKEN = """shaken AS (
    FROM (SELECT DISTINCT drone_id, window_start FROM windowed)
    LEFT JOIN (SELECT drone_id, window_start, max(abs(z)) AS size FROM bumps GROUP BY ALL)
    USING (drone_id, window_start))"""

SITE_WIDE_BUMPS_SQL = f"""WITH {BUMPS}, {_SHAKEN}
SELECT site, window_start, count(*) AS n_flying, count(size) AS n_bumped,
       list(drone_id ORDER BY drone_id) FILTER (size IS NOT NULL) AS drone_ids, max(size) AS max_abs_z
FROM shaken JOIN drones USING (drone_id) WHERE site IS NOT NULL
GROUP BY ALL HAVING n_bumped >= 2 AND n_bumped >= n_flying / 2"""


def hardest_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspection list: the top five bumps by magnitude per site and day."""
    fleet = Fleet(spark, folder)
    return bumps.hardest_bumps(fleet.accelerations(), fleet.drones())


HARDEST_BUMPS_SQL = f"""WITH {BUMPS}
SELECT site, {DATE} AS event_date,
       (row_number() OVER (PARTITION BY site, {DATE} ORDER BY -abs(z), ts_ms, seq))::INT AS place, drone_id, ts_ms, z
FROM (FROM bumps {max_by_magnitude_sql("z")}) LEFT JOIN drones USING (drone_id) QUALIFY place <= 5"""


def fleet_bump_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bumps per flight hour by site and model, with subtotals and a fleet total."""
    fleet = Fleet(spark, folder)
    return bumps.fleet_bump_rollup(fleet.accelerations(), fleet.drones())


FLEET_BUMP_ROLLUP_SQL = f"""WITH {BUMPS}, {_SHAKEN}
SELECT ['site_model', 'site', 'model', 'fleet'][1 + grouping(site, model)] AS level, site, model,
       count(DISTINCT drone_id) AS n_drones, count(*) AS n_windows, count(size) AS n_bump_windows,
       1800 * n_bump_windows / n_windows AS bumps_per_hour
FROM shaken LEFT JOIN drones USING (drone_id) GROUP BY CUBE (site, model) HAVING n_windows > 0"""


def bump_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Group drones into cohorts: connected components of drones linked by co-occurring bumps."""
    return cohorts.bump_cohorts(Fleet(spark, folder).accelerations())


BUMP_COHORTS_SQL = f"""WITH RECURSIVE {BUMPS}, {_SHAKEN},
links AS (
    SELECT a.drone_id, b.drone_id AS other_id
    FROM shaken a JOIN shaken b ON a.window_start = b.window_start AND a.drone_id <> b.drone_id
    GROUP BY ALL HAVING count(a.size + b.size) >= greatest(2, count(coalesce(a.size, b.size)) / 2)),
reached(drone_id, other_id) AS (
    SELECT drone_id, drone_id FROM bumps
    UNION SELECT r.drone_id, l.other_id FROM reached r JOIN links l ON l.drone_id = r.other_id)
SELECT drone_id, min(other_id) AS cohort_id, count(*) AS cohort_size,
       (SELECT count(*) FROM links l WHERE l.drone_id = r.drone_id) AS n_links
FROM reached r GROUP BY drone_id"""


def similar_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """For each bump, return the three most similar bumps from other drones."""
    return bumps.similar_bumps(Fleet(spark, folder).accelerations())
