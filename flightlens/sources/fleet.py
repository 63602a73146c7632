"""Readers for a fleet's tables, stored as ``<folder>/<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.angles import in_range
from flightlens.operators.decode import DecodeLevel, messages
from flightlens.operators.series import commands_to_degrees, drop_incomplete_samples
from flightlens.plans.shaping import (
    is_underpartitioned,
    repartition_to_cores,
    ensure_scan_parallelism,
)
from flightlens.schemas import ANGLES, TABLE_SCHEMAS
from flightlens.sources.logs import with_drone_id
from flightlens.sources.streams import StreamSource


@dataclass(frozen=True)
class Fleet:
    """A reader for the tables in ``folder``, each a Parquet file or directory. See ``schemas`` for their columns."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without filtering."""
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self.path(name))
            .select(*TABLE_SCHEMAS[name].names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        return (
            StreamSource(self.path(name))
            .rows(self.spark, TABLE_SCHEMAS[name])
            .select(*TABLE_SCHEMAS[name].names)
        )

    def lines(self) -> DataFrame:
        """Read the live feed's telemetry lines as a batch DataFrame."""
        return ensure_scan_parallelism(self.table("telemetry_lines"))

    def feed(self) -> DataFrame:
        """Read the live feed's telemetry lines as a stream."""
        stream = self.stream("telemetry_lines")
        return (
            repartition_to_cores(stream)
            if is_underpartitioned(self.table("telemetry_lines"))
            else stream
        )

    def messages(
        self, *names: str, detail: DecodeLevel = DecodeLevel.FULL
    ) -> DataFrame:
        """Return the feed's well-formed messages of the given types, or of all types if none are given."""
        return messages(self.lines(), *names, detail=detail)

    def logs(self) -> DataFrame:
        """Read the uploaded flight logs and add ``drone_id``."""
        return with_drone_id(ensure_scan_parallelism(self.table("flight_logs")))

    def drones(self) -> DataFrame:
        """Read the drone registry. Loaned drones appear in flight data but are not registered."""
        return self.table("drones")

    def samples(self, name: str) -> DataFrame:
        """Read a recorder table, dropping samples with null, NaN or infinite values."""
        return drop_incomplete_samples(self.table(name))

    def accelerations(self) -> DataFrame:
        """Read recorded accelerations, dropping incomplete samples."""
        return self.samples("accel_samples")

    def attitudes(self) -> DataFrame:
        """Read recorded attitudes whose angles all lie within +/-180 degrees."""
        return self.table("attitude_samples").where(in_range(*ANGLES))

    def commands(self) -> DataFrame:
        """Read complete recorded commands, converted to degrees, whose angles all lie within +/-180."""
        return commands_to_degrees(self.samples("command_samples")).where(
            in_range(*ANGLES)
        )
