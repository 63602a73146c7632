"""Streaming sources for the live feed and recorder tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flightlens.schemas import FEED_SCHEMA
from flightlens.sources.logs import drone_id_from_uri

UNKNOWN_DRONE = "unknown"
ORIGIN = "origin"
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class StreamSource:
    """Configuration of a streaming source.

    ``location`` is a file or directory for the ``parquet``, ``orc``, ``json`` and ``text`` formats, or
    ``host:port`` for ``socket``. ``options`` are passed to Spark's reader. Unless they set ``maxFilesPerTrigger``
    or ``maxBytesPerTrigger``, a file backlog is processed in micro-batches sized to the cluster's parallelism.
    ``drone_id`` is the fallback for raw lines whose path contains no drone ID.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    drone_id: str = UNKNOWN_DRONE

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format == "socket" or any(
            key.lower().endswith("pertrigger") for key in self.options
        ):
            return reader
        return reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )

    def _pattern(self) -> str:
        """Convert a single-file location to a glob, because file streams reject a plain path to one file."""
        parent, slash, name = self.location.rstrip("/").rpartition("/")
        is_file_like = re.fullmatch(r"[\w-]+(\.\w+)+", name) and not parent.endswith(
            ":/"
        )
        return f"{parent}{slash}{{{name}}}" if is_file_like else self.location

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read a table as a stream with the given schema."""
        return self._reader(spark).schema(schema).load(self._pattern())

    def feed(self, spark: SparkSession) -> DataFrame:
        """Read telemetry lines as a stream of ``seq``, ``drone_id``, ``received_at`` and ``line``.

        The ``text`` and ``socket`` formats produce a raw stream with ``origin`` instead of ``seq``.
        All jobs accept raw streams and assign sequence numbers first; see ``sources.bare_lines``.
        """
        if self.format == "text":
            lines = (
                self._reader(spark)
                .option("recursiveFileLookup", "true")
                .load(self._pattern())
            )
            path = F.col("_metadata.file_path")
            received_at = F.col("_metadata.file_modification_time")
            origin = F.struct(
                path.alias("path"), F.col("_metadata.file_block_start").alias("offset")
            )
            drone_id = F.coalesce(drone_id_from_uri(path), F.lit(self.drone_id))
        elif self.format == "socket":
            host, _, port = self.location.rpartition(":")
            lines = (
                self._reader(spark)
                .options(host=host, port=port, includeTimestamp="true", numPartitions=1)
                .load()
            )
            origin = F.lit(self.location)
            received_at = F.col("timestamp")
            drone_id = F.lit(self.drone_id)
        else:
            return self.rows(spark, FEED_SCHEMA).select(*FEED_SCHEMA.names)
        return lines.select(origin, drone_id, received_at, "value").toDF(
            ORIGIN, *FEED_SCHEMA.names[1:]
        )
