"""Streaming jobs that monitor feed health and fleet activity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.analytics.link import attitude_outages
from flightlens.functions.clock import HOUR_MS, elapsed, floor_to
from flightlens.functions.totals import (
    MergeableAggregate,
    merge_partial_aggregates,
    row_count,
)
from flightlens.operators.decode import DecodeLevel, messages
from flightlens.operators.measures import ACCELERATION, ATTITUDE
from flightlens.operators.runs import merge_spans, aggregate_spans
from flightlens.operators.slices import BY_DRONE
from flightlens.operators.windows import tumble
from flightlens.plans.joins import lookup_join
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID
from flightlens.sinks.stretches import ScanRange
from flightlens.sinks.tables import KeyedTable
from flightlens.streaming.history import HistoryJob, Output, SpanHistory
from flightlens.streaming.job import ForeachBatchJob
from flightlens.streaming.windows import (
    PROCESSING_WINDOW,
    WindowTotalsJob,
    aggregate_by_processing_window,
)


class MessageRates(WindowTotalsJob):
    """Count messages and UTF-8 bytes per drone, message type and tumbling event-time window."""

    def __init__(
        self, spark: SparkSession, output: str | None = None, *, window_ms: int = 5000
    ):
        super().__init__(spark, output, by=["drone_id", "message"])
        self.window_ms = window_ms

    def windowed(self, feed: DataFrame) -> DataFrame:
        return tumble(messages(feed, detail=DecodeLevel.NONE), self.window_ms)

    def totals(self) -> Mapping[str, MergeableAggregate]:
        return {
            "n_messages": row_count(),
            "n_bytes": MergeableAggregate(F.sum, F.octet_length("line")),
        }


class LatestState(ForeachBatchJob):
    """Track the latest message and the message count per drone, message type and instance.

    State is one row per key, so it grows with fleet size rather than over time. Read cost is bounded
    the same way: every ``batches_per_generation`` batches, a full snapshot is written to a new directory.
    """

    output_mode = "update"
    keys = ("drone_id", "message", "instance")
    batches_per_generation = 100

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, self.path("board"), self.keys, time="generation", period_ms=1
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return (
            messages(feed, detail=DecodeLevel.NONE)
            .groupBy(*self.keys)
            .agg(
                F.max(F.struct("ts_ms", "seq", "line")).alias("newest"),
                F.count("*").alias("n_messages"),
            )
            .select(*self.keys, "newest.*", "n_messages")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        generation, batch_offset = divmod(batch_id, self.batches_per_generation)
        if generation and not batch_offset:
            snapshot_df = self.table.read(
                within=[ScanRange(generation - 1, generation - 1)]
            )
            batch_df = batch_df.unionByName(snapshot_df.drop("generation"))
        self.table.upsert(
            batch_df.withColumn("generation", F.lit(generation)), version=["n_messages"]
        )

    def result(self) -> DataFrame:
        # Read the last two generations: if a crash left the latest incomplete, the previous one is complete.
        return self.table.read(
            within=list(map(ScanRange, self.table.versions.periods()[-2:]))
        ).drop("generation")


class DelayQuantiles(ForeachBatchJob):
    """Compute the median, 99th percentile and maximum delivery delay per site and arrival hour.

    State is one quantile sketch per site, hour and processing-time window, and expires with that window.
    Each sketch is stored as evenly spaced quantiles. An hour's sketches are merged on read, weighted by row count.
    """

    output_mode = "update"
    keys = ("site", "hour_start")
    shift = PROCESSING_WINDOW

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        drones: DataFrame,
        n_quantiles: int = 500,
    ):
        super().__init__(spark, output)
        self.sites = drones.select("drone_id", "site")
        self.n_quantiles = n_quantiles
        self.table = KeyedTable(
            spark, self.path("delays"), [*self.keys, "shift_start"], "hour_start"
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        arrival_ms = F.unix_millis("received_at")
        delays_df = messages(feed, detail=DecodeLevel.NONE).select(
            "drone_id",
            floor_to(arrival_ms, HOUR_MS).alias("hour_start"),
            elapsed("ts_ms", arrival_ms).alias("delay_ms"),
        )
        probabilities = ", ".join(
            f"{(i + 0.5) / self.n_quantiles}D" for i in range(self.n_quantiles)
        )
        quantiles = F.percentile_approx(
            "delay_ms", F.expr(f"array({probabilities})"), 4 * self.n_quantiles
        )
        aggregates = (
            F.count("*").alias("n_rows"),
            F.max("delay_ms").alias("max_ms"),
            quantiles.alias("quantiles"),
        )
        return aggregate_by_processing_window(
            lookup_join(delays_df, self.sites, BY_DRONE, "left"),
            self.keys,
            aggregates,
            self.shift,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, [batch_id])

    def result(self) -> DataFrame:
        hour_window = Window.partitionBy(*self.keys)
        weight = F.sum("n_rows")
        quantiles_df = self.table.read().select(
            "*", F.posexplode_outer("quantiles").alias("place", "ms")
        )
        ranked_df = quantiles_df.withColumn(
            "share", weight.over(hour_window.orderBy("ms")) / weight.over(hour_window)
        )
        return ranked_df.groupBy(*self.keys).agg(
            F.sum(F.when(F.col("place") > 0, 0).otherwise(F.col("n_rows"))).alias(
                "n_messages"
            ),
            F.max("max_ms").alias("max_delay_ms"),
            *(
                F.min(F.when(F.col("share") >= pct / 100, F.col("ms"))).alias(
                    f"p{pct}_ms"
                )
                for pct in (50, 99)
            ),
        )


class FlightSessions(ForeachBatchJob):
    """Sessionize the feed into flights, including flights still in progress.

    Each batch writes one partial aggregate per drone and minute without reading stored data. These are
    merged on read, so a late message can extend a flight or merge two flights.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        gap_ms: int = FLIGHT_GAP_MS,
    ):
        super().__init__(spark, output)
        self.gap_ms = gap_ms
        self.table = KeyedTable(
            spark, self.path("pieces"), ["drone_id", "start_ms", "batch"], "start_ms"
        )
        is_acceleration = (F.col("message") == ACCELERATION.message).cast("int")
        self.totals = {
            "n_messages": row_count(),
            "n_accel": MergeableAggregate(F.sum, is_acceleration),
        }

    def plan(self, feed: DataFrame) -> DataFrame:
        return messages(feed, detail=DecodeLevel.NONE).select(
            "drone_id", "ts_ms", "message"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = aggregate_spans(batch_df, self.totals, self.gap_ms).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        self.table.upsert(spans_df, [batch_id])

    def result(self) -> DataFrame:
        grouped_spans = self.table.read().groupBy(
            "drone_id", floor_to("start_ms", self.gap_ms)
        )
        bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
        return merge_spans(
            grouped_spans.agg(*bounds, *merge_partial_aggregates(self.totals)),
            self.totals,
            self.gap_ms,
        )


class AttitudeOutages(HistoryJob):
    """Report in-flight gaps in a drone's attitude messages, retracting any that late messages fill."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, self.path("outages"), ["drone_id", "last_seen_ms"], "last_seen_ms"
        )
        outputs = [Output.of(self.table, attitude_outages)]
        self.history = SpanHistory(
            spark,
            self.path("messages"),
            outputs,
            FLIGHT_GAP_MS,
            lookahead_ms=FLIGHT_GAP_MS,
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return messages(
            feed, ATTITUDE.message, ACCELERATION.message, detail=DecodeLevel.NONE
        ).select(*SAMPLE_ID, "message")
