"""Cell voltage and low-battery warnings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import elapsed
from flightlens.functions.totals import MergeableAggregate
from flightlens.operators.runs import aggregate_runs
from flightlens.schemas import FLIGHT_GAP_MS

# Volts per cell. Hysteresis between the two thresholds keeps a warning from flapping as the load varies.
LOW_VOLTAGE_WARN_THRESHOLD = 3.5
LOW_VOLTAGE_CLEAR_THRESHOLD = 3.6


def add_cell_voltage(battery: DataFrame) -> DataFrame:
    """Add ``cell_voltage``, dropping invalid samples whose voltage or cell count is not positive."""
    valid_samples = battery.where(
        (F.col("instant_voltage") > 0) & (F.col("n_cells") > 0)
    )
    return valid_samples.withColumn(
        "cell_voltage", F.try_divide("instant_voltage", "n_cells")
    )


def low_battery_warnings(
    voltages: DataFrame,
    warn_below: float = LOW_VOLTAGE_WARN_THRESHOLD,
    clear_at: float = LOW_VOLTAGE_CLEAR_THRESHOLD,
) -> DataFrame:
    """Return one row per warning, with its triggering sample and the ``min_cell_voltage`` while active.

    A warning lasts until the flight's next sample at or above ``clear_at`` (``cleared_ms``), or until
    the flight ends.
    """

    def is_same_run(previous: Column, current: Column) -> Column:
        same_flight = elapsed(previous["ts_ms"], current["ts_ms"]) <= FLIGHT_GAP_MS
        return same_flight & (previous["cell_voltage"] < clear_at)

    # Split after each sample at or above clear_at, so a run has at most one warning, starting at its first low sample.
    low_sample = F.when(F.col("cell_voltage") < warn_below, F.struct("ts_ms", "seq"))
    aggregates = {
        "opening": MergeableAggregate(F.min, low_sample),
        "min_cell_voltage": MergeableAggregate(F.min, "cell_voltage"),
    }
    runs = aggregate_runs(
        voltages,
        ["cell_voltage"],
        is_same_run,
        totals=aggregates,
        keep=F.col("opening").isNotNull(),
    )
    cleared_ms = F.when(F.col("last.cell_voltage") >= clear_at, F.col("last.ts_ms"))
    return runs.select(
        "opening.seq",
        "drone_id",
        "opening.ts_ms",
        cleared_ms.alias("cleared_ms"),
        "min_cell_voltage",
    )
