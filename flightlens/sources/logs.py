"""Read and write flight logs: JSON Lines files with the drone ID in the path, e.g. ``logs/drone=uav-7/a.jsons``.

A *log* is a row with ``log_id``, ``file_path``, ``drone_id`` and ``content``. Logs are read from an
uploads table or from a directory of files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName

# Directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_value(path: ColumnOrName, key: str) -> Column:
    return F.nullif(F.regexp_extract(path, f"/{key}=([^/]*)/", 1), F.lit(""))


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def drone_id_from_path(path: ColumnOrName) -> Column:
    """Extract the first ``/drone=`` partition value from a path, or null if it is missing or empty."""
    return _partition_value(path, "drone")


def drone_id_from_uri(uri: ColumnOrName) -> Column:
    """Extract the drone ID from a Spark file URI, decoding both the URI and the partition name escaping."""
    return F.nullif(
        _unescape(_unescape(drone_id_from_path(uri))), F.lit(_NULL_PARTITION)
    )


def with_drone_id(
    df: DataFrame, drone_id: str | None = None, path: ColumnOrName = "file_path"
) -> DataFrame:
    """Add ``drone_id`` from the given value or from each row's path, since messages do not include it."""
    return df.withColumn(
        "drone_id", drone_id_from_path(path) if drone_id is None else F.lit(drone_id)
    )


def write_log_files(logs: DataFrame, output_dir: str) -> None:
    """Write each log as one text file under ``drone=<drone_id>/log_id=<log_id>`` in a new directory."""
    files = logs.where(F.col("content").isNotNull()).select(
        F.col("drone_id").alias("drone"), "log_id", "content"
    )
    files.write.partitionBy("drone", "log_id").text(output_dir)


def read_log_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each file as a log. Its ID is the ``log_id=`` partition value, or else a hash of its path.

    Each file is read as a single row so that its lines can be numbered; recorders rotate files at a few
    megabytes. Larger files can be read line by line as a ``text`` stream.
    """
    files = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    uri = F.col("_metadata.file_path")
    return files.select(
        F.coalesce(
            _partition_value(uri, "log_id").try_cast("long"), F.xxhash64(uri)
        ).alias("log_id"),
        uri.alias("file_path"),
        drone_id_from_uri(uri).alias("drone_id"),
        F.col("value").alias("content"),
    )


def log_lines(logs: DataFrame) -> DataFrame:
    """Split logs on LF or CRLF into one row per non-blank line, with 1-based line numbers per log."""
    raw_lines = logs.select(
        "log_id",
        "drone_id",
        F.posexplode(F.split("content", "\n")).alias("index", "piece"),
    )
    raw_line = F.col("piece")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    return raw_lines.where(~raw_line.rlike(r"\A[ \t]*+\r?\z")).select(
        "log_id",
        (F.col("index").cast("long") + 1).alias("line_no"),
        "drone_id",
        line.alias("line"),
    )
