"""Jobs that ingest the live feed for downstream consumers."""

import datetime
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flightlens.functions.clock import MINUTE_MS, utc_date
from flightlens.functions.columns import all_of
from flightlens.operators.decode import DecodeLevel, decode_lines, messages
from flightlens.operators.measures import KNOWN_MEASURES, Measure
from flightlens.operators.readings import read_series
from flightlens.plans.staging import cached
from flightlens.schemas import FEED_SCHEMA
from flightlens.sinks.documents import as_documents, read_documents
from flightlens.sinks.external import ExternalStore
from flightlens.sinks.stretches import compute_scan_ranges
from flightlens.sinks.tables import (
    KeyedTable,
    TimePartitionedTable,
    rebalance_for_write,
)
from flightlens.streaming.job import ForeachBatchJob, StreamJob

# Message types sent by the flight controller. Each gets its own partition; all other types share one.
TOPICS = (
    *(measure.message for measure in KNOWN_MEASURES),
    *(
        "ActuatorCommand",
        "FlightTelemetryStats",
        "ManualControlCommand",
        "RateDesired",
        "ReceiverStatus",
    ),
    *("StabilizationDesired", "SystemAlarms", "TraceDump", "TuningSettings"),
)

# Event dates more than this many days from the arrival date also share a single partition.
MAX_CLOCK_SKEW_DAYS = 7


def _topic(message: Column) -> Column:
    return F.when(message.isin(*TOPICS), message).otherwise("other")


class Ingest(StreamJob):
    """Store every line exactly once, either as a decoded entry or unchanged in quarantine with a reject reason.

    Both tables are partitions of one Parquet sink, ``landed/table=.../topic=.../day=...``, so a batch
    commits to both atomically. Senders cannot create arbitrary partitions.
    The measures in ``operators.measures`` read ``entries`` directly, without decoding again.

    Each task sorts its entries by output partition, and they are about 20x larger than the compressed lines.
    Lines are therefore rebalanced into small partitions before decoding, regardless of input file size.
    """

    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

    def _landed(self, feed: DataFrame) -> DataFrame:
        is_rejected = F.col("reject_reason").isNotNull()
        arrival = utc_date(F.unix_millis("received_at"))
        date = F.when(is_rejected, arrival).otherwise(utc_date("ts_ms"))
        return decode_lines(feed).withColumns(
            {
                "line": F.when(is_rejected, F.col("line")),
                "table": F.when(is_rejected, "quarantine").otherwise("entries"),
                "topic": _topic(F.col("message")),
                "event_date": date,
                "day": F.when(
                    date.between(
                        arrival - MAX_CLOCK_SKEW_DAYS, arrival + MAX_CLOCK_SKEW_DAYS
                    ),
                    date,
                ),
            }
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        sink = self._landed(rebalance_for_write(feed, "seq")).writeStream.format(
            "parquet"
        )
        return sink.partitionBy("table", "topic", "day").option(
            "path", self.path("landed")
        )

    @cached_property
    def _schema(self) -> StructType:
        return self._landed(self.spark.createDataFrame([], FEED_SCHEMA)).schema

    def _read(self, table: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(self.path("landed"))
            .where(F.col("table") == table)
        )

    def entries(
        self, message: str | None = None, date: datetime.date | None = None
    ) -> DataFrame:
        """Read the stored entries. Filtering by message type or UTC date prunes partitions."""
        entries = self._read("entries")
        if message is not None:
            entries = entries.where(
                (F.col("topic") == _topic(F.lit(message)))
                & (F.col("message") == message)
            )
        if date is not None:
            entries = entries.where(
                (F.col("day").isNull() | (F.col("day") == date))
                & (F.col("event_date") == date)
            )
        return entries.drop("table", "topic", "day", "line", "reject_reason")

    def quarantined(self) -> DataFrame:
        """Read the malformed lines, each with its ``reject_reason``."""
        return self._read("quarantine").select(*FEED_SCHEMA.names, "reject_reason")

    def result(self) -> DataFrame:
        """Count stored lines by drone, message and date, or by drone and reject reason if quarantined."""
        stored = self.entries().unionByName(
            self.quarantined(), allowMissingColumns=True
        )
        return stored.groupBy("drone_id", "message", "event_date", "reject_reason").agg(
            F.count("*").alias("n_lines"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )


class SeriesExport(StreamJob):
    """Export one measure as a live time series to a Parquet directory that other streams can consume."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        measure: Measure,
        columns: Sequence[str] = ("*",)
    ):
        super().__init__(spark, output)
        self.measure = measure
        self.columns = columns

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        series = read_series(feed, self.measure).select(*self.columns)
        return series.writeStream.format("parquet").option("path", self.path("series"))

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("series"))


class DocumentExport(StreamJob):
    """Publish each non-null line as a JSON document containing the unparsed line text.

    Documents are written directly to a search ``index`` if given, otherwise to the ``documents`` output directory.
    """

    schema = StructType(
        [FEED_SCHEMA["seq"], FEED_SCHEMA["drone_id"], FEED_SCHEMA["line"]]
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        *,
        index: ExternalStore | None = None
    ):
        super().__init__(spark, output)
        self.index = index

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        rows = feed.where(F.col("line").isNotNull()).select(*self.schema.names)
        if self.index:
            return self.index.stream_writer("documents", rows)
        return (
            as_documents(rows)
            .writeStream.format("text")
            .option("path", self.path("documents"))
        )

    def result(self) -> DataFrame:
        return read_documents(self.spark, self.path("documents"), self.schema)


class ResendFilter(ForeachBatchJob):
    """Deduplicate well-formed messages, keeping the lowest ``seq`` for each.

    Duplicates share the same event time, however far apart they arrive. Each batch therefore only scans
    the matching minute partitions of a narrow digest table, and there is no state to expire.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, self.path("messages"), ["drone_id", "digest"], "ts_ms"
        )
        self.digests = TimePartitionedTable(
            spark, self.path("digests"), "ts_ms", MINUTE_MS
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        return messages(feed, detail=DecodeLevel.NONE).select(
            "seq", "drone_id", "ts_ms", "message", "line"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = batch_df.groupBy("drone_id", "ts_ms", "message", "line").agg(
            F.min("seq").alias("seq")
        )
        with cached(
            deduplicated.withColumn("digest", F.unhex(F.sha2("line", 256)))
        ) as incoming:
            updates = incoming
            if self.digests.exists():
                stored = self.digests.scan(
                    compute_scan_ranges(incoming, "ts_ms", "ts_ms")
                )
                is_duplicate = all_of(
                    incoming[key] == stored[key] for key in self.table.keys
                ) & (stored["seq"] <= incoming["seq"])
                updates = incoming.join(stored, is_duplicate, "left_anti")
            # The upsert keeps the lowest seq. Append digests last, so a retry between the two writes loses no data.
            self.table.upsert(updates, [F.bitwise_not("seq")])
            self.digests.append(updates.drop("message", "line"))

    def result(self) -> DataFrame:
        return self.table.read().select("seq", "drone_id", "ts_ms", "message", "line")
