"""Sinks for external data stores, using any Spark connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class ExternalStore:
    """A Spark data source and its options, where ``{table}`` is a placeholder for the target table name.

    Delivery is at least once: rows may be resent after a failure. The target store should therefore
    upsert by key, as wide-column stores and search indexes do.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, table: str) -> dict[str, str]:
        return {
            key: value.replace("{table}", table) for key, value in self.options.items()
        }

    def write(self, table: str, df: DataFrame) -> None:
        """Write a batch to ``table`` directly from the executors."""
        df.write.format(self.format).options(**self._options(table)).mode(
            "append"
        ).save()

    def stream_writer(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer configured for ``table``."""
        return df.writeStream.format(self.format).options(**self._options(table))
