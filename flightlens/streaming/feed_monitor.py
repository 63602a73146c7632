"""Monitor a radio link: print bump alerts to the console and store the latest version of each message."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTE_MS
from flightlens.operators.decode import DecodeLevel, decode_lines
from flightlens.operators.detect import band_bumps
from flightlens.operators.measures import ACCELERATION
from flightlens.operators.readings import read_series
from flightlens.operators.series import axis_series
from flightlens.plans.joins import (
    may_exceed_group_limit,
    find_skewed_keys,
    fits_broadcast,
)
from flightlens.plans.shaping import run_concurrently, union_all
from flightlens.plans.staging import cached
from flightlens.schemas import FEED_SCHEMA
from flightlens.sinks.alerts import AlertFeed
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.bare_lines import NUMBERED_FEED_SCHEMA
from flightlens.streaming.job import ForeachBatchJob

# Batch size scales with the core count, so this bounds the number of lines sorted per task.
PARTITIONS_PER_CORE = 8


class FeedMonitor(ForeachBatchJob):
    """Print band alerts from raw lines to the console and upsert the latest version of each message.

    The ``messages`` table has one row per drone, message name and event time, holding the ``line_no`` and text
    of the latest line, the line count, and the number of lines that triggered an alert.
    """

    keys = ("drone_id", "message", "ts_ms")
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        acceleration_message: str = ACCELERATION.message
    ):
        super().__init__(spark, output)
        self.acceleration = replace(ACCELERATION, message=acceleration_message)
        self.table = KeyedTable(
            spark, self.path("messages"), self.keys, "ts_ms", MINUTE_MS
        )
        self.quarantine = KeyedTable(
            spark, self.path("quarantine"), ["seq"], F.unix_millis("received_at")
        )
        self.feed = AlertFeed(spark, self.path("alerts"), console=True)

    def plan(self, feed: DataFrame) -> DataFrame:
        """Decode the feed, using its ``seq`` offsets as line numbers if it has no ``line_no`` column."""
        numbered = (
            feed
            if "line_no" in feed.columns
            else feed.withColumn("line_no", F.col("seq"))
        )
        return decode_lines(numbered, detail=DecodeLevel.NONE)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines:
            is_rejected = F.col("reject_reason").isNotNull()
            rejected = lines.where(is_rejected).select(
                *NUMBERED_FEED_SCHEMA.names, "reject_reason"
            )
            vertical = axis_series(
                read_series(lines.select(*FEED_SCHEMA.names), self.acceleration),
                "z",
                "axis_accel",
            )
            with cached(band_bumps(vertical, "axis_accel")) as alerts:
                writes = [
                    lambda: self.feed.publish(alerts, batch_id),
                    lambda: self._store(lines.where(~is_rejected), alerts, batch_id),
                    lambda: self.quarantine.upsert(rejected, [batch_id]),
                ]
                run_concurrently(self.spark, writes)

    def _store(self, messages: DataFrame, alerts: DataFrame, batch_id: int) -> None:
        one = F.lit(1)
        message_col = F.lit(self.acceleration.message).alias("message")
        update_dfs = [
            messages.select(
                *self.keys,
                "line_no",
                "line",
                one.alias("n_lines"),
                F.lit(0).alias("n_alerts")
            ),
            alerts.select("drone_id", message_col, "ts_ms", one.alias("n_alerts")),
        ]
        updates = union_all(update_dfs)
        # A stuck clock creates a heavily skewed key, so pre-aggregate before shuffling it to a single task.
        if find_skewed_keys(messages.select(*self.keys)) is not None:
            updates = self._merged(updates)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(
            shuffle_partitions,
            PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism,
        )
        with self._stored(messages, batch_id) as stored:
            # A single range shuffle co-locates rows both by key and by per-minute output partition.
            partitioned = union_all([updates, *stored]).repartitionByRange(
                n_partitions, "ts_ms", "drone_id", "message"
            )
            self.table.upsert(self._merged(partitioned), [batch_id], by_time=True)

    def _merged(self, df: DataFrame) -> DataFrame:
        latest_line = F.max(F.struct("line_no", "line")).alias("last")
        count_cols = ("n_lines", "n_alerts")
        merged = df.groupBy(*self.keys).agg(
            latest_line, *(F.sum(name).alias(name) for name in count_cols)
        )
        return merged.select(*self.keys, "last.*", *count_cols)

    @contextmanager
    def _stored(self, messages: DataFrame, batch_id: int) -> Iterator[list[DataFrame]]:
        """Yield the rows that earlier batches stored for these message keys, or an empty list if there is no table.

        For a large batch, look up the existing keys first to avoid shuffling the text of unrelated keys.
        """
        if not self.table.exists():
            yield []
            return
        stored = self.table.read_keys(messages, before=[batch_id])
        if not may_exceed_group_limit(messages):
            yield [stored]
            return
        with cached(stored.select(*self.keys)) as key_df:
            yield [
                self.table.read_keys(
                    F.broadcast(key_df) if fits_broadcast(key_df) else key_df,
                    before=[batch_id],
                )
            ]

    def result(self) -> DataFrame:
        return self.table.read_wide()
