"""Base classes for streaming jobs: an output directory, its checkpoint, and background or catch-up execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.operators.measures import Measure
from flightlens.operators.readings import accepted_readings, read_lines
from flightlens.plans.shaping import run_concurrently
from flightlens.plans.staging import cached, new_staging_path
from flightlens.schemas import FEED_SCHEMA
from flightlens.sinks.files import Location
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.bare_lines import NumberedFeed
from flightlens.sources.streams import ORIGIN

DEFAULT_INTERVAL_MS = 250
CHECKPOINT = "_checkpoint"
STARTED_MARKER = "_started"

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _override_conf_for_start(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark config while a query starts. The query runs on a cloned session that retains the overrides."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class ChainedQuery(NamedTuple):
    """A query that numbers raw lines and its downstream job, managed as a single query."""

    numbering: StreamingQuery
    job: StreamingQuery

    def processAllAvailable(self) -> None:
        """Block until both queries have processed all available data."""
        for query in self:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until either query terminates, then stop the other and propagate any error."""
        try:
            while not any(query.awaitTermination(1) for query in self):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint under ``output``.

    Restarting with the same output resumes from the checkpoint. If ``output`` is omitted, a new directory
    under the session's ``spark.checkpoint.dir`` is used. Raw lines are first staged in ``numbered``.
    ``settings`` are Spark config overrides for the job's own query; they do not affect results.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = (output or new_staging_path(spark, type(self).__name__)).rstrip(
            "/"
        )

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its output."""

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.output}/{name}"

    def _launch(self, streams: Sequence[DataFrame], **trigger) -> StreamingQuery:
        """Start the query. Fail if the checkpoint was lost, as stored versions would supersede restarted batch IDs."""
        output_dir = Location(self.spark, self.output)
        if (output_dir / STARTED_MARKER).exists() and not (
            output_dir / CHECKPOINT
        ).exists():
            raise FileNotFoundError(
                f"{self.output} has lost its {CHECKPOINT}; restore it or use a new output folder"
            )
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", self.path(CHECKPOINT))
            .trigger(**trigger)
        )
        with _override_conf_for_start(streams[0].sparkSession, self.settings):
            query = writer.start()
        output_dir.add_once(
            STARTED_MARKER, lambda marker: marker.write_text(type(self).__name__)
        )
        return query

    def _numbering(self, streams: Sequence[DataFrame]) -> NumberedFeed | None:
        return (
            NumberedFeed(self.spark, self.path("numbered"))
            if ORIGIN in streams[0].columns
            else None
        )

    def start(
        self, *streams: DataFrame, interval_ms: int = DEFAULT_INTERVAL_MS
    ) -> StreamingQuery | ChainedQuery:
        """Process the streams in the background, triggering a micro-batch at most every ``interval_ms``."""
        trigger = {"processingTime": f"{interval_ms} milliseconds"}
        if (numbered_feed := self._numbering(streams)) is None:
            return self._launch(streams, **trigger)
        job_query = self._launch([numbered_feed.stream()], **trigger)
        return ChainedQuery(
            numbered_feed.writer(*streams).trigger(**trigger).start(), job_query
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        if (numbered_feed := self._numbering(streams)) is not None:
            numbered_feed.writer(*streams).trigger(
                availableNow=True
            ).start().awaitTermination()
            streams = [numbered_feed.stream()]
        self._launch(streams, availableNow=True).awaitTermination()
        return self


class ForeachBatchJob(StreamJob):
    """A job that writes with ``foreachBatch``. A failed write fails the job, and the batch is retried on restart."""

    output_mode = "append"

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan. Must be idempotent, even after a partial failure."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )


class ReadingsJob(ForeachBatchJob):
    """A job that processes live feed readings. Lines are decoded once, and invalid ones go to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        measures: Sequence[Measure],
        *,
        strict_types: bool = False,
    ):
        super().__init__(spark, output)
        self.measures = tuple(dict.fromkeys(measures))
        self.strict_types = strict_types
        self.quarantine = KeyedTable(
            spark, self.path("quarantine"), ["seq"], F.unix_millis("received_at")
        )

    @abstractmethod
    def write_readings(self, readings: DataFrame, batch_id: int) -> None:
        """Write the results derived from one micro-batch's accepted readings."""

    def plan(self, feed: DataFrame) -> DataFrame:
        return read_lines(feed, self.measures, strict_types=self.strict_types)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded:
            rejected = decoded.where(F.col("reject_reason").isNotNull()).select(
                *FEED_SCHEMA.names, "reject_reason"
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.write_readings(accepted_readings(decoded), batch_id),
                    lambda: self.quarantine.upsert(rejected, [batch_id]),
                ],
            )
