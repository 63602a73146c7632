"""Read and write Zstandard-compressed web archives (WARC, ISO 28500), one task per file."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flightlens.llm.rows import id_rank, or_empty
from flightlens.llm.workers import ROW_BYTES
from flightlens.llm.zstd_frames import EMPTY_FRAME, read_frames, write_frames
from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize
from flightlens.sinks.files import Location

SUFFIX = ".warc.zst"
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

HEADER_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE
)

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# Spark loads each file into memory in full, so files larger than this are streamed instead.
MAX_LOADED_BYTES = 128 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024

# Spark rows and Arrow batches must stay under 2 GiB, including both the payload and its headers.
MAX_BLOCK_BYTES = 2000 * 1024 * 1024

FRAME_SCHEMA = pa.schema([("frame", pa.binary())])
RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("frame_bytes", pa.int64()),
        ("record_type", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.binary()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


def _batch_rows(
    rows: Iterable[dict], schema: pa.Schema, data_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, estimating each row's size from ``data_column``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get(data_column) or b"") + ROW_BYTES
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _is_digest_valid(declared_digest: str | None, content: bytes) -> bool:
    """Verify a hex or Base32 digest. A missing digest or an unsupported algorithm is treated as valid."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def parse_record(record: bytes, max_block_bytes: int = MAX_BLOCK_BYTES) -> dict:
    """Parse a WARC record into column values, setting ``error`` if it is invalid."""
    raw_headers, separator, body = record.partition(BLANK_LINE)
    version, *lines = HEADER_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        return {"error": "bad_version"}
    fields = [HEADER_PATTERN.fullmatch(line) for line in lines]
    if not separator or not all(fields):
        return {"error": "bad_header"}
    headers = {}
    for field in fields:
        name = field[1].lower()
        value = field[2].rstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    parsed = {"record_type": headers.get("warc-type"), "headers": list(headers.items())}
    if not all(map(headers.get, REQUIRED_HEADERS)):
        return parsed | {"error": "missing_header"}
    if not DATE_PATTERN.fullmatch(headers["warc-date"]) or not LENGTH_PATTERN.fullmatch(
        headers["content-length"]
    ):
        return parsed | {"error": "bad_header"}
    length = int(headers["content-length"])
    if length > max_block_bytes:
        return parsed | {"error": "too_large"}
    if body[length:] != BLANK_LINE:
        return parsed | {"error": "bad_length"}

    block = payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        parsed["http_headers"], _, payload = block.partition(BLANK_LINE)
    if not _is_digest_valid(headers.get("warc-block-digest"), block):
        return parsed | {"error": "bad_digest"}
    if parsed["record_type"] == "revisit":
        length_match = HTTP_LENGTH_PATTERN.search(parsed.get("http_headers", b""))
        return parsed | {"payload_bytes": length_match and int(length_match[1])}
    is_complete = not {"warc-truncated", "warc-segment-number"} & headers.keys()
    if is_complete and not _is_digest_valid(
        headers.get("warc-payload-digest"), payload
    ):
        return parsed | {"error": "bad_digest"}
    return parsed | {"payload": payload, "payload_bytes": len(payload)}


def _parse_declared_length(start: bytes, max_block_bytes: int) -> int:
    """Return the total record length declared in the prefix ``start``, or 0 if more data cannot make it valid."""
    parsed = parse_record(start, max_block_bytes)
    if parsed.get("error") != "bad_length":
        return 0 if "error" in parsed else len(start)
    return (
        start.index(BLANK_LINE)
        + int(dict(parsed["headers"])["content-length"])
        + 2 * len(BLANK_LINE)
    )


def read_records(
    archive: BinaryIO, max_block_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[dict]:
    """Yield each parsed record in an archive. Memory use per frame is bounded by the length its headers declare."""
    for frame in read_frames(
        archive, partial(_parse_declared_length, max_block_bytes=max_block_bytes)
    ):
        parsed = (
            {"error": frame.error}
            if frame.error
            else parse_record(frame.content, max_block_bytes)
        )
        yield {"offset": frame.offset, "frame_bytes": frame.size} | parsed


def _open_archive(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(filesystem.open_input_file(path), BATCH_BYTES)


def _read_files(
    batches: Iterator[pa.RecordBatch], max_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(path, content.as_py()) as archive:
                    yield from (
                        {"path": path} | record
                        for record in read_records(archive, max_block_bytes)
                    )

    return _batch_rows(iter_records(), RECORD_SCHEMA, "payload")


def read_archives(
    spark: SparkSession,
    path: str,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under a path into one row per record, using ``RECORD_SCHEMA``.

    ``headers`` has lowercase keys, and the values of a repeated header are comma-separated. A revisit has a
    null ``payload`` and takes ``payload_bytes`` from its HTTP headers. An invalid record does not fail the
    job; it has a null payload and an ``error``: ``bad_dictionary``, ``bad_frame``, ``truncated``,
    ``bad_version``, ``bad_header``, ``missing_header``, ``bad_length`` or ``bad_digest``. Each frame must contain
    exactly one record. A record that declares more than ``max_block_bytes`` (by default, roughly Spark's
    row size limit) is marked ``too_large``. Empty files and directories produce no rows.

    Files up to ``max_loaded_bytes`` are loaded by Spark from any file system it supports. Larger
    files are streamed through PyArrow (local, HDFS, S3, GCS or Azure), with the same result.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    uri = F.col("_metadata.file_path").alias("path")
    is_small = F.col("length") <= max_loaded_bytes
    large_files = files.where(~is_small).select(
        uri, F.lit(None).cast("binary").alias("content")
    )
    archives = files.where(is_small).select(uri, "content").union(large_files)
    return archives.mapInArrow(
        lambda batches: _read_files(batches, max_block_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _build_record_id(page_id: Column) -> Column:
    return F.concat(
        F.lit("<urn:page:"),
        or_empty(page_id.cast("string")),
        F.lit(":"),
        "digest",
        F.lit(">"),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``. Return null for any other ID."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_record(captured_at: datetime) -> Column:
    """Build a response record from ``html``, or a revisit record if ``first`` references the original page."""
    is_revisit = F.col("first").isNotNull()
    http = F.format_string(HTTP_HEADERS, "n_bytes")
    payload = or_empty("html")
    # Percent-encode line breaks in the URL, which would otherwise terminate the header.
    target_uri = F.regexp_replace(F.regexp_replace("url", r"\r", "%0D"), r"\n", "%0A")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(target_uri, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(F.col("first"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())
    return F.concat(
        F.concat_ws("\r\n", F.lit(VERSIONS[-1]), *lines, F.lit(""), http),
        payload,
        F.lit("\r\n\r\n"),
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames = write_frames(
        record.as_py() for batch in batches for record in batch["record"]
    )
    return _batch_rows(({"frame": frame} for frame in frames), FRAME_SCHEMA, "frame")


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Find rows of materialized metadata whose ``digest`` also occurs at a lower ``rank``; ``first`` is the lowest."""
    digest_stats = page_metadata.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_rows")
    )
    duplicates = counted_join(
        page_metadata,
        materialize(digest_stats.where("n_rows > 1"), "payloads"),
        ["digest"],
    )
    return materialize(
        duplicates.where(F.col("rank") > F.col("first")).drop("n_rows"), "revisits"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to archives in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    stored as a response and the others as revisits of it. Null IDs sort last, and rows tied for the lowest
    ID are all responses. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Revisits are identified from digests alone. Payloads are shuffled at most once, by ID, so heavily
    duplicated pages do not cause skew.

    Frames are written with Spark's built-in writer, so a failed task leaves no partial archive on any file
    system. The writer requires a row separator, so an empty skippable frame is used.
    """
    df = pages.select("page_id", "url", or_empty("html").alias("html")).withColumns(
        {
            "rank": id_rank("page_id"),
            "digest": F.sha2("html", 256),
            "n_bytes": F.octet_length("html"),
        }
    )
    revisits = _find_revisits(
        materialize(
            df.where(F.col("n_bytes") >= min_revisit_bytes).drop("html"), "payloads"
        )
    )
    deduplicated = df.join(revisits, ["rank", "digest"], "left_anti").unionByName(
        revisits, allowMissingColumns=True
    )
    records = deduplicated.select(
        _build_record(captured_at or datetime.now(UTC)).cast("binary").alias("record")
    )
    frames = records.mapInArrow(_compress, from_arrow_schema(FRAME_SCHEMA)).select(
        F.col("frame").cast("string")
    )
    frames.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep=EMPTY_FRAME.decode()
    )

    output_dir = Location(pages.sparkSession, folder)
    for name in output_dir.names("part-*.txt"):
        (output_dir / name).rename(output_dir / name.replace(".txt", SUFFIX))
