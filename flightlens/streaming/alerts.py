"""Streaming jobs that generate bump alerts from the live feed.

Each job writes its alerts to the ``bumps`` table, and as one text line per row to the ``alerts`` directory.
With ``console`` it also prints them. Windowed jobs emit an alert when its window closes, when
its drone has been idle for ``patience_ms``, or at the end of ``catch_up``; see ``streaming.holding``.
``acceleration_message`` is the message type that carries acceleration: the raw sensor message by default,
or ``"AccelState"`` for controllers that send only filtered values.
"""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_to, shift_time
from flightlens.functions.columns import ColumnOrName
from flightlens.operators.align import to_earth_frame
from flightlens.operators.detect import (
    BAND,
    PEAK_BUCKET_MS,
    RAW_ALERT_RULE,
    EARTH_FRAME_ALERT_RULE,
    OutlierRule,
    band_bumps,
    detect_outliers,
    detect_pooled_outliers,
    strongest_peaks,
    detect_earth_frame_peaks,
)
from flightlens.operators.measures import ACCELERATION, ATTITUDE, Measure
from flightlens.operators.readings import select_series
from flightlens.operators.series import axis_series
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import DRONE_WINDOW, WINDOW, tumble
from flightlens.plans.shaping import run_concurrently
from flightlens.sinks.alerts import AlertFeed, AlertLedger, alert_line
from flightlens.sinks.tables import KeyedTable
from flightlens.streaming.history import Output, SpanHistory
from flightlens.streaming.holding import HOLD_TIMEOUT_MS, PendingAlerts
from flightlens.streaming.job import ReadingsJob

ALERT_COLUMNS = ("drone_id", "ts_ms", "seq", "axis_accel")


class BandAlerts(ReadingsJob):
    """Stateless job that alerts on every vertical acceleration within a fixed band."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        band: tuple[float, float] = BAND,
        acceleration_message: str = ACCELERATION.message,
        console: bool = False,
    ):
        self.acceleration = replace(ACCELERATION, message=acceleration_message)
        super().__init__(spark, output, [self.acceleration])
        self.band = band
        self.table = KeyedTable(spark, self.path("bumps"), ["seq"], "ts_ms")
        self.feed = AlertFeed(spark, self.path("alerts"), console)

    def detect(self, readings: DataFrame) -> DataFrame:
        """Return the alerts detected in the readings, each with its formatted text line."""
        vertical = axis_series(
            select_series(readings, self.acceleration), "z", "axis_accel"
        )
        return band_bumps(vertical, "axis_accel", self.band).select(
            *ALERT_COLUMNS, alert_line().alias("alert")
        )

    def write_readings(self, readings: DataFrame, batch_id: int) -> None:
        alerts = self.detect(readings)
        writes = partial(self.table.upsert, alerts, [batch_id]), partial(
            self.feed.publish, alerts, batch_id
        )
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.table.read()


class _RevisedAlerts(ReadingsJob):
    """Base class for alerts from windowed statistics, recomputed when late data changes a window."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        measures: Sequence[Measure],
        rule: OutlierRule,
        console: bool,
        patience_ms: int,
        *,
        bucket_ms: int = PEAK_BUCKET_MS,
        strict_types: bool = False,
        by: Sequence[str] = BY_DRONE,
        reading_time: ColumnOrName = "ts_ms",
        alert_time: str = "ts_ms",
    ):
        super().__init__(spark, output, measures, strict_types=strict_types)
        self.table = KeyedTable(spark, self.path("bumps"), ["seq"], alert_time)
        self.feed = AlertLedger(spark, self.path("alerts"), console)
        self.rule = rule

        # An alert is the strongest peak in its bucket, so it must wait for the last window overlapping that bucket.
        bucket_last_ms = shift_time(floor_to(alert_time, bucket_ms), bucket_ms - 1)
        due_ms = shift_time(floor_to(bucket_last_ms, rule.window_ms), rule.window_ms)
        self.held = PendingAlerts(
            self.feed, self.path("held"), due_ms, by, reading_time, patience_ms
        )
        outputs = [Output.of(self.table, self.detect, self.held)]
        span_ms = math.lcm(rule.window_ms, bucket_ms)
        self.history = SpanHistory(
            spark, self.path("readings"), outputs, span_ms, by=by, time=reading_time
        )

    @abstractmethod
    def detect(self, readings: DataFrame) -> DataFrame:
        """Return the alerts detected in complete time spans of readings."""

    def write_readings(self, readings: DataFrame, batch_id: int) -> None:
        self.history.add(readings, batch_id)

    def catch_up(self, *streams: DataFrame) -> Self:
        super().catch_up(*streams)
        self.held.flush()
        return self

    def result(self) -> DataFrame:
        return self.table.read()


class OutlierAlerts(_RevisedAlerts):
    """Alert on the strongest raw vertical acceleration outlier in each two-second bucket."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        rule: OutlierRule = RAW_ALERT_RULE,
        acceleration_message: str = ACCELERATION.message,
        console: bool = False,
        patience_ms: int = HOLD_TIMEOUT_MS,
    ):
        self.acceleration = replace(ACCELERATION, message=acceleration_message)
        super().__init__(spark, output, [self.acceleration], rule, console, patience_ms)

    def detect(self, readings: DataFrame) -> DataFrame:
        vertical = axis_series(
            select_series(readings, self.acceleration), "z", "axis_accel"
        )
        return strongest_peaks(
            detect_outliers(vertical, "axis_accel", self.rule)
        ).select(*ALERT_COLUMNS)


class NormalizedAlerts(_RevisedAlerts):
    """Alert on the strongest bump in each two-second bucket, after correcting for the drone's tilt."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        rule: OutlierRule = EARTH_FRAME_ALERT_RULE,
        acceleration_message: str = ACCELERATION.message,
        console: bool = False,
        patience_ms: int = HOLD_TIMEOUT_MS,
    ):
        measures = [replace(ACCELERATION, message=acceleration_message), ATTITUDE]
        super().__init__(spark, output, measures, rule, console, patience_ms)

    def detect(self, readings: DataFrame) -> DataFrame:
        accelerations, attitudes = (
            select_series(readings, measure) for measure in self.measures
        )
        return strongest_peaks(
            detect_earth_frame_peaks(accelerations, attitudes, self.rule)
        ).select(*ALERT_COLUMNS)


class ArrivalTimeAlerts(_RevisedAlerts):
    """Compatibility mode of ``NormalizedAlerts``, for comparison with results that use the following semantics.

    Windows use arrival time, statistics are pooled across the fleet, integer literals are not accepted as
    numbers, and an acceleration with no subsequent attitude falls back to the first attitude in its window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        rule: OutlierRule = EARTH_FRAME_ALERT_RULE,
        acceleration_message: str = ACCELERATION.message,
        console: bool = False,
        patience_ms: int = HOLD_TIMEOUT_MS,
    ):
        self.arrival = F.unix_millis("received_at")
        super().__init__(
            spark,
            output,
            [replace(ACCELERATION, message=acceleration_message), ATTITUDE],
            rule,
            console,
            patience_ms,
            bucket_ms=rule.window_ms,
            strict_types=True,
            by=(),
            reading_time=self.arrival,
            alert_time=WINDOW,
        )

    def detect(self, readings: DataFrame) -> DataFrame:
        windowed = tumble(readings, self.rule.window_ms, self.arrival)
        accelerations, attitudes = (
            select_series(windowed, measure, WINDOW) for measure in self.measures
        )
        earth_frame = to_earth_frame(accelerations, attitudes, tail="first").drop(
            "x", "y"
        )
        peaks = detect_pooled_outliers(
            earth_frame.withColumnRenamed("z", "axis_accel"), "axis_accel", self.rule
        )
        return strongest_peaks(peaks, by=DRONE_WINDOW).select(*ALERT_COLUMNS, WINDOW)
