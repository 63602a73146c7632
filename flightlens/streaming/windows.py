"""Event-time window aggregations with bounded state in Spark's state store."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.totals import (
    MergeableAggregate,
    merge_partial_aggregates,
    build_row_aggregates,
)
from flightlens.operators.windows import WINDOW
from flightlens.sinks.tables import KeyedTable
from flightlens.streaming.job import ForeachBatchJob

PROCESSING_WINDOW = "10 minutes"


def aggregate_by_processing_window(
    stream: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_duration: str,
) -> DataFrame:
    """Aggregate a stream by key and processing-time window (``shift_start``), so no row is dropped as late."""
    return (
        stream.withColumn("_processed_at", F.current_timestamp())
        .withWatermark("_processed_at", window_duration)
        .groupBy(*keys, F.window("_processed_at", window_duration).alias("_shift"))
        .agg(*aggregates)
        .withColumn("shift_start", F.unix_millis("_shift.start"))
        .drop("_shift")
    )


class WindowTotalsJob(ForeachBatchJob):
    """Maintain running aggregates per key and event-time window, including arbitrarily late rows.

    The watermark uses processing time rather than event time. State is kept per processing-time
    window and expires with it, so a late row starts a new partial aggregate for its event-time window
    instead of being dropped. A window's partial aggregates (usually just one) are merged on read.
    """

    output_mode = "update"
    shift = PROCESSING_WINDOW

    def __init__(self, spark: SparkSession, output: str | None, by: Sequence[str]):
        super().__init__(spark, output)
        self.keys = (*by, WINDOW)
        self.table = KeyedTable(
            spark, self.path("totals"), [*self.keys, "shift_start"], WINDOW
        )

    @abstractmethod
    def windowed(self, stream: DataFrame) -> DataFrame:
        """Return the rows to aggregate, with a ``window_start`` column."""

    @abstractmethod
    def totals(self) -> Mapping[str, MergeableAggregate]:
        """Return the aggregates to compute, keyed by output column name."""

    def plan(self, stream: DataFrame) -> DataFrame:
        return aggregate_by_processing_window(
            self.windowed(stream),
            self.keys,
            build_row_aggregates(self.totals()),
            self.shift,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, [batch_id])

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(*self.keys)
            .agg(*merge_partial_aggregates(self.totals()))
        )
