"""Run tilt-aware bump detection over recorded log files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.detect import (
    EARTH_FRAME_ALERT_RULE,
    OutlierRule,
    strongest_peaks,
    detect_earth_frame_peaks,
)
from flightlens.operators.measures import ACCELERATION, ATTITUDE
from flightlens.operators.readings import accepted_readings, read_lines, select_series
from flightlens.plans.shaping import run_concurrently, union_all
from flightlens.plans.staging import cached, new_staging_path, materialize
from flightlens.sinks.alerts import AlertLedger
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.logs import log_lines

NO_DRONE = "no_drone"


class LogReprocessor:
    """Write bumps detected in logs to the ``alerts`` directory and rejected records to ``quarantine``.

    Invalid lines are quarantined, as are files without a drone ID (as line 0, with the file path as the text).
    Rerunning on the same logs writes nothing; running on different logs updates the alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        rule: OutlierRule = EARTH_FRAME_ALERT_RULE,
        acceleration_message: str = ACCELERATION.message,
    ):
        self.spark = spark
        self.output = (output or new_staging_path(spark, "reprocessed")).rstrip("/")
        self.rule = rule
        self.measures = [replace(ACCELERATION, message=acceleration_message), ATTITUDE]
        self.feed = AlertLedger(spark, f"{self.output}/alerts")
        self.quarantine = KeyedTable(
            spark, f"{self.output}/quarantine", ["log_id", "line_no"], time=F.lit(0)
        )

    def run(self, logs: DataFrame) -> DataFrame:
        """Process the logs and return the bumps, each with the ``log_id`` where it first appears."""
        has_drone = F.col("drone_id").isNotNull()
        lines = log_lines(logs.where(has_drone)).withColumn(
            "digest", F.unhex(F.sha2("line", 256))
        )
        orphan_logs = logs.where(~has_drone).select(
            "log_id",
            F.lit(0).alias("line_no"),
            F.col("file_path").alias("line"),
            F.lit(NO_DRONE).alias("reject_reason"),
        )
        with cached(read_lines(lines, self.measures)) as parsed:
            bad_lines = parsed.where(F.col("reject_reason").isNotNull())
            rejects = union_all(
                [
                    bad_lines.select(
                        "log_id", "line_no", "drone_id", "line", "reject_reason"
                    ),
                    orphan_logs,
                ]
            )
            bumps = materialize(self._bumps(accepted_readings(parsed)), "bumps")
            run_concurrently(
                self.spark,
                [lambda: self.feed.restate(bumps), lambda: self._set_aside(rejects)],
            )
        return bumps

    def _bumps(self, readings: DataFrame) -> DataFrame:
        """Deduplicate re-uploaded lines and detect bumps, using each line's first occurrence as its ``seq``."""
        dedup_keys = readings.drop("log_id", "line_no").columns
        deduplicated = readings.groupBy(*dedup_keys).agg(
            F.min(F.struct("log_id", "line_no")).alias("seq")
        )
        accelerations, attitudes = (
            select_series(deduplicated, measure) for measure in self.measures
        )
        peaks = strongest_peaks(
            detect_earth_frame_peaks(accelerations, attitudes, self.rule)
        )
        return peaks.select("drone_id", "ts_ms", "axis_accel", "seq.log_id")

    def _set_aside(self, rejects: DataFrame) -> None:
        if self.quarantine.exists():
            rejects = rejects.join(
                self.quarantine.read(), list(self.quarantine.keys), "left_anti"
            )
        self.quarantine.upsert(rejects, [0])
