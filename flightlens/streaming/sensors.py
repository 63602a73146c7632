"""Streaming alerts and metrics computed from the recorder's typed time series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.analytics.battery import (
    LOW_VOLTAGE_CLEAR_THRESHOLD,
    add_cell_voltage,
    low_battery_warnings,
)
from flightlens.analytics.control import COMMAND_LOOKBACK_MS, commanded_tilts
from flightlens.functions.angles import (
    COMMAND_AT_MAX_ANGLE,
    MAX_ANGLE,
    command_to_degrees,
    in_range,
    tilt,
)
from flightlens.functions.clock import intervals_around, shift_time
from flightlens.functions.geometry import GRAVITY, Vector
from flightlens.functions.totals import MergeableAggregate, row_count
from flightlens.operators.cooldown import apply_cooldown
from flightlens.operators.detect import band_bumps
from flightlens.operators.series import drop_incomplete_samples
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import WINDOW
from flightlens.plans.joins import lookup_join
from flightlens.plans.shaping import union_all
from flightlens.schemas import ANGLES, FLIGHT_GAP_MS, SAMPLE_ID
from flightlens.sinks.tables import KeyedTable
from flightlens.streaming.history import HistoryJob, Output, ReplayHistory, SpanHistory
from flightlens.streaming.windows import WindowTotalsJob


class SlidingVibration(WindowTotalsJob):
    """Measure the deviation of each drone's acceleration magnitude from 1 g over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        window_ms: int = 5000,
        slide_ms: int = 1000
    ):
        super().__init__(spark, output, by=BY_DRONE)
        self.window_ms = window_ms
        self.slide_ms = slide_ms

    def windowed(self, accelerations: DataFrame) -> DataFrame:
        window_starts = F.explode(
            intervals_around("ts_ms", self.slide_ms, before_ms=self.window_ms - 1)
        )
        return (
            drop_incomplete_samples(accelerations)
            .withColumn("excess", Vector.of().length() - GRAVITY)
            .withColumn(WINDOW, window_starts)
            .where(F.col("ts_ms") < shift_time(WINDOW, self.window_ms))
        )

    def totals(self) -> Mapping[str, MergeableAggregate]:
        excess = F.col("excess")
        return {
            "n_samples": row_count(),
            "sum_of_squares": MergeableAggregate(F.sum, excess * excess),
            "max_excess": MergeableAggregate(F.max, F.abs(excess)),
        }

    def result(self) -> DataFrame:
        rms = F.sqrt(F.col("sum_of_squares") / F.col("n_samples")).alias("rms_excess")
        return super().result().select(*self.keys, "n_samples", rms, "max_excess")


class AlertCooldown(HistoryJob):
    """Emit band alerts with a per-drone cooldown of ``quiet_ms`` that persists across restarts."""

    def __init__(
        self, spark: SparkSession, output: str | None = None, *, quiet_ms: int = 5000
    ):
        super().__init__(spark, output)
        self.quiet_ms = quiet_ms
        self.table = KeyedTable(spark, self.path("alerts"), ["seq"], "ts_ms")
        self.history = ReplayHistory(
            spark, self.path("hits"), [Output.of(self.table, self._alerts)], quiet_ms
        )

    def _alerts(self, bumps: DataFrame) -> DataFrame:
        return apply_cooldown(bumps, self.quiet_ms)

    def plan(self, accelerations: DataFrame) -> DataFrame:
        return band_bumps(drop_incomplete_samples(accelerations)).select(
            *SAMPLE_ID, "z"
        )


class LowBattery(HistoryJob):
    """Emit low-battery warnings with the site to notify, using hysteresis to prevent flapping."""

    def __init__(
        self, spark: SparkSession, output: str | None = None, *, drones: DataFrame
    ):
        super().__init__(spark, output)
        self.sites = drones.select("drone_id", "site")
        self.table = KeyedTable(spark, self.path("warnings"), ["seq"], "ts_ms")
        outputs = [Output.of(self.table, self._warnings)]
        is_healthy = F.col("cell_voltage") >= LOW_VOLTAGE_CLEAR_THRESHOLD
        self.history = ReplayHistory(
            spark, self.path("voltages"), outputs, FLIGHT_GAP_MS, resets=is_healthy
        )

    def _warnings(self, voltages: DataFrame) -> DataFrame:
        return lookup_join(low_battery_warnings(voltages), self.sites, BY_DRONE, "left")

    def plan(self, battery: DataFrame) -> DataFrame:
        return add_cell_voltage(drop_incomplete_samples(battery)).select(
            *SAMPLE_ID, "cell_voltage"
        )

    def result(self) -> DataFrame:
        warnings_df = self.table.read().withColumnsRenamed(
            {"seq": "first_seq", "ts_ms": "start_ms"}
        )
        return warnings_df.select(
            "drone_id",
            "first_seq",
            "start_ms",
            "cleared_ms",
            "min_cell_voltage",
            "site",
        )


class CommandedTilts(HistoryJob):
    """Flag whether each band alarm was preceded by a steep commanded tilt.

    Takes an acceleration stream and a command stream; either may lag the other by any amount.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, self.path("alarms"), ["seq"], "ts_ms")
        self.history = SpanHistory(
            spark,
            self.path("events"),
            [Output.of(self.table, self._alarms)],
            span_ms=10 * COMMAND_LOOKBACK_MS,
            lookback_ms=COMMAND_LOOKBACK_MS,
        )

    def _alarms(self, events: DataFrame) -> DataFrame:
        is_bump = F.col("z").isNotNull()
        return commanded_tilts(
            events.where(is_bump).drop("tilt"), events.where(~is_bump).drop("z")
        )

    def plan(self, accelerations: DataFrame, commands: DataFrame) -> DataFrame:
        bumps_df = band_bumps(drop_incomplete_samples(accelerations)).select(
            *SAMPLE_ID, "z"
        )
        valid_commands_df = drop_incomplete_samples(commands).where(
            in_range(*map(command_to_degrees, ANGLES))
        )
        tilt_degrees = tilt() * abs(MAX_ANGLE / COMMAND_AT_MAX_ANGLE)
        return union_all(
            [bumps_df, valid_commands_df.select(*SAMPLE_ID, tilt_degrees.alias("tilt"))]
        )
