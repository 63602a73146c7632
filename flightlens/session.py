"""SparkSession factory with defaults tuned for the flightlens jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Decoding JSON costs far more than opening a file, so even a small feed is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Even a small write spans many partition directories, so keep enough tasks to open the files in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A micro-batch plans dozens of stages; cache the generated code for all of them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "flightlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The defaults affect only performance, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
