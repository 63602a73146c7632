"""Ingestion of raw JSON lines from a radio link, which carry no offset, drone ID or arrival time.

A *bare stream* has the feed's columns with ``origin`` in place of ``seq``. The origin identifies a block of
consecutive lines, such as a file split. Spark can determine a line's position in its block only within a
micro-batch, so a dedicated query numbers the lines and writes them to a landing directory for downstream jobs.
"""

import re
import time
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from flightlens.plans.joins import lookup_join
from flightlens.plans.staging import cached
from flightlens.schemas import FEED_SCHEMA
from flightlens.sinks.files import Location
from flightlens.sources.streams import BATCH_BYTES_PER_CORE, ORIGIN, StreamSource

NUMBERED_FEED_SCHEMA = StructType([*FEED_SCHEMA, StructField("line_no", LongType())])
_LINE_COUNT_SCHEMA = "drone_id STRING, n_lines BIGINT"

# Small row groups let downstream jobs split a landed file across tasks.
_LANDING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def _write_order_key(uri: str) -> tuple[int, str, int]:
    """Parse a part file URI into a sort key: writer task, directory, and the task's file counter in that directory."""
    folder, task_id, file_number = re.fullmatch(
        r"(.*)/part-(\d+)-[^/]*c(\d+)\.txt\.gz", uri
    ).groups()
    return int(task_id), folder, int(file_number)


def write_bare_files(
    feed: DataFrame, folder: str, lines_per_file: int = 250_000
) -> None:
    """Write a stored feed's raw lines to a new directory, as text files partitioned by ``drone=<id>``.

    Null lines are dropped, and embedded line breaks become spaces. A high-volume drone gets multiple files,
    whose names and modification times both increase with ``seq`` to simulate sequential arrival.
    The files are gzipped, so they are not splittable, and each holds at most ``lines_per_file`` lines.
    """
    line = F.replace(
        F.replace("line", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    ).alias("line")
    lines = feed.where(F.col("line").isNotNull()).select(
        F.col("drone_id").alias("drone"), "seq", line
    )
    sorted_lines = lines.repartitionByRange("drone", "seq").sortWithinPartitions(
        "drone", "seq"
    )
    writer = (
        sorted_lines.drop("seq")
        .write.partitionBy("drone")
        .option("maxRecordsPerFile", lines_per_file)
    )
    writer.text(folder, compression="gzip")

    spark = feed.sparkSession
    files = sorted(
        spark.read.text(folder, recursiveFileLookup=True).inputFiles(),
        key=_write_order_key,
    )
    for modified_ms, uri in enumerate(files, round(1000 * time.time()) - len(files)):
        Location(spark, unquote(uri)).set_modified(modified_ms)


class NumberedFeed:
    """A landing directory that stores each line of a bare stream exactly once, adding ``seq`` and ``line_no``.

    ``line_no`` is the 1-based sequence number per drone, and ``seq`` is the global sequence number across
    all drones. Files are ordered by modification time, then by path.
    Each batch also stores cumulative line counts per drone, so the next batch can continue the numbering.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def writer(self, bare_stream: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that numbers the lines and writes them to the landing directory."""
        checkpoint = (self.folder / "_checkpoint").path
        return bare_stream.writeStream.foreachBatch(self._land).option(
            "checkpointLocation", checkpoint
        )

    def stream(self) -> DataFrame:
        """Stream the landed lines. They compress twice as well as usual, so ``maxBytesPerTrigger`` is halved."""
        batch_bytes = (
            BATCH_BYTES_PER_CORE // 2 * self.spark.sparkContext.defaultParallelism
        )
        options = {
            "recursiveFileLookup": "true",
            "maxBytesPerTrigger": str(batch_bytes),
        }
        source = StreamSource(
            (self.folder / "lines").make_folder().path, options=options
        )
        return source.rows(self.spark, NUMBERED_FEED_SCHEMA)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dir = self.folder / f"counts/batch={batch_id - 1}"
        prev_counts = (
            spark.read.schema(_LINE_COUNT_SCHEMA).parquet(prev_dir.path)
            if batch_id
            else spark.createDataFrame([], _LINE_COUNT_SCHEMA)
        )

        def block_offset(*partition_by: str) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                "began_at", ORIGIN, "drone_id"
            )
            return F.sum("n_lines").over(window) - F.col("n_lines") - F.col("first_row")

        aggs = (
            F.count("*").alias("n_lines"),
            F.min("row").alias("first_row"),
            F.min("received_at").alias("began_at"),
        )
        # A batch's splits are fixed, so row IDs are deterministic across scans and the lines need not be cached.
        lines = batch.withColumn("row", F.monotonically_increasing_id())
        stats = (
            lines.groupBy("drone_id", ORIGIN)
            .agg(*aggs)
            .unionByName(prev_counts, allowMissingColumns=True)
        )
        with cached(
            stats.withColumns(
                {"to_seq": block_offset(), "to_line_no": block_offset("drone_id")}
            )
        ) as blocks:
            offsets = blocks.where(F.col(ORIGIN).isNotNull()).select(
                ORIGIN, "to_seq", "to_line_no"
            )
            positions = {
                name: F.col("row") + F.col(f"to_{name}") + 1
                for name in ("seq", "line_no")
            }
            numbered = (
                lookup_join(lines, offsets, [ORIGIN])
                .withColumns(positions)
                .select(*NUMBERED_FEED_SCHEMA.names)
            )
            writer = numbered.write.options(**_LANDING_WRITE_OPTIONS)
            counts = blocks.groupBy("drone_id").agg(F.sum("n_lines").alias("n_lines"))
            (self.folder / "lines").add_once(
                f"batch={batch_id}", lambda tmp: writer.parquet(tmp.path)
            )
            (self.folder / "counts").add_once(
                f"batch={batch_id}", lambda tmp: counts.write.parquet(tmp.path)
            )
