"""Definitions of the six result tables: their names, columns and derivation from readings.

Each is keyed by ``drone_id`` and ``event_time`` (epoch milliseconds). Note that tables list angles as
pitch, roll, yaw, while series list them as roll, pitch, yaw.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.align import PAIRING_WINDOW_MS, pair_attitudes
from flightlens.operators.detect import (
    BUMP_RULE,
    PEAK_BUCKET_MS,
    strongest_peaks,
    detect_earth_frame_peaks,
)
from flightlens.operators.measures import (
    ACCELERATION,
    ATTITUDE,
    BATTERY,
    COMMAND,
    Measure,
)
from flightlens.operators.readings import select_series
from flightlens.operators.series import latest_per_key, snap_to_grid
from flightlens.plans.shaping import union_all
from flightlens.schemas import POWER_COLUMNS

KEY = ("drone_id", "event_time")
PEAK_GRID_MS = 1500

# Source priority, the first component of a stored reading's version: recorded logs override the live feed.
FROM_FEED = 0
FROM_LOGS = 1


@dataclass(frozen=True)
class ResultTable:
    """A result table definition.

    ``derive`` takes one series per measure, and ``refine`` transforms its output into the table's values.
    Tables with the same ``derive`` share that computation.

    ``span_ms`` is the length of the epoch-aligned windows within which rows depend on other readings,
    or None if each row is a single reading. ``event_time`` is the sample time snapped to a ``grid_ms`` grid.
    """

    name: str
    values: tuple[str, ...]
    measures: tuple[Measure, ...]
    derive: Callable[..., DataFrame] = lambda series: series
    refine: Callable[[DataFrame], DataFrame] = lambda series: series
    span_ms: int | None = None
    grid_ms: int = 1

    @property
    def columns(self) -> tuple[str, ...]:
        """The key columns followed by the value columns."""
        return (*KEY, *self.values)

    def derived(self, readings: DataFrame) -> DataFrame:
        """Split mixed readings into one series per measure and apply ``derive``."""
        return self.derive(
            *(select_series(readings, measure) for measure in self.measures)
        )

    def candidates(self, derived: DataFrame) -> DataFrame:
        """Refine a derived series and add ``event_time``, without deduplicating by key."""
        return snap_to_grid(self.refine(derived), self.grid_ms, "event_time")

    def rows(self, derived: DataFrame) -> DataFrame:
        """Return the table's rows: the latest per key by ``ts_ms``, with ties broken by the highest ``seq``."""
        return latest_per_key(self.candidates(derived), KEY, ["ts_ms", "seq"]).select(
            *self.columns
        )


def _peaks(accelerations: DataFrame, attitudes: DataFrame) -> DataFrame:
    return detect_earth_frame_peaks(accelerations, attitudes, BUMP_RULE)


PEAKS = ResultTable(
    "peaks",
    ("axis_accel",),
    (ACCELERATION, ATTITUDE),
    _peaks,
    span_ms=BUMP_RULE.window_ms,
)
GROUPED_PEAKS = ResultTable(
    "groupedpeaks",
    ("axis_accel",),
    (ACCELERATION, ATTITUDE),
    _peaks,
    strongest_peaks,
    span_ms=math.lcm(BUMP_RULE.window_ms, PEAK_BUCKET_MS, PEAK_GRID_MS),
    grid_ms=PEAK_GRID_MS,
)
DESIRED_ATTITUDE = ResultTable("desiredattitude", ("pitch", "roll", "yaw"), (COMMAND,))
ACTUAL_ATTITUDE = ResultTable("actualattitude", ("pitch", "roll", "yaw"), (ATTITUDE,))
ATTITUDE_PAIRS = ResultTable(
    "desiredactualattitude",
    ("d_pitch", "d_roll", "d_yaw", "a_pitch", "a_roll", "a_yaw"),
    (COMMAND, ATTITUDE),
    pair_attitudes,
    span_ms=PAIRING_WINDOW_MS,
)
BATTERY_POWER = ResultTable("power", POWER_COLUMNS, (BATTERY,))

RESULT_TABLES = (
    PEAKS,
    GROUPED_PEAKS,
    DESIRED_ATTITUDE,
    ACTUAL_ATTITUDE,
    ATTITUDE_PAIRS,
    BATTERY_POWER,
)


def union_result_tables(dfs_by_table: Mapping[ResultTable, DataFrame]) -> DataFrame:
    """Union result tables into a common schema: ``table_name``, the key, and the values as ``v1``, ``v2``, etc."""
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            *KEY,
            *(
                F.col(name).alias(f"v{i}")
                for i, name in enumerate(table.values, start=1)
            ),
        )
        for table, df in dfs_by_table.items()
    )
