"""Tests for WARC round trips and corruption reporting. All pages and corrupt inputs are synthetic."""

import base64
import hashlib
import io
import struct
import tracemalloc

import pytest
import zstandard

from flightlens.llm import queries
from flightlens.llm.warc import (
    extract_page_id,
    parse_record,
    read_archives,
    read_records,
    write_archives,
)
from flightlens.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    TRUSTED_BYTES,
    read_frames,
    write_frames,
)
from flightlens.plans.joins import GROUP_LIMIT_SETTING
from tests.builders import configured
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    read_table_rows,
    write_corpus,
)

HEAD = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2031-01-02T03:04:05Z\r\n"


def record(block: bytes, extra_headers: bytes = b"") -> bytes:
    return (
        HEAD
        + extra_headers
        + b"Content-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


RECORDS = [record(random_text(seed, 80).encode()) for seed in range(60)]


def read(*frames: bytes) -> list:
    return [
        frame.error or frame.content
        for frame in read_frames(io.BytesIO(b"".join(frames)))
    ]


def test_archived_pages_matches_sql(spark, sample_fleet, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "e" * 99,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 9,
        random_text(0, 200_000),
    ] * 3
    urls = [
        None,
        "",
        "http://example.org/a\r\nWARC-Type: forged",
        "http://example.org/é ü",
    ]
    pages = [
        (-n - 1, urls[n % 4], html) for n, html in enumerate(edge_cases)
    ] + read_table_rows(sample_fleet, "pages")
    corpus_dir = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(
        queries.archived_pages(spark, corpus_dir),
        queries.ARCHIVED_PAGES_SQL,
        corpus_dir,
    )


def test_payloads_round_trip_for_loaded_and_streamed_files(
    spark, sample_fleet, tmp_path
):
    pages = read_table_rows(sample_fleet, "pages")
    archive_dir = tmp_path / "crawl 1"
    write_archives(
        make_corpus_df(spark, pages, "pages").selectExpr(
            "*", "1 AS digest", "2 AS first"
        ),
        str(archive_dir),
    )
    loaded_df = read_archives(spark, str(archive_dir))
    actual_df = loaded_df.select(
        extract_page_id(loaded_df.headers["warc-record-id"]),
        "headers.`warc-target-uri`",
        "payload",
    )
    assert_rows_equal(
        actual_df, [(page_id, url, html.encode()) for page_id, url, html in pages]
    )
    assert_rows_equal(
        read_archives(spark, str(archive_dir), max_loaded_bytes=0).drop("headers"),
        loaded_df.drop("headers"),
    )

    n_records = 0
    for path in archive_dir.glob("*.warc.zst"):
        data = path.read_bytes()
        magic, size = struct.unpack("<II", data[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decompressed = (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert magic == 0x184D2A5D and decompressed.endswith(b"\r\n\r\n")
        n_records += decompressed.count(b"WARC/1.1\r\n")
    assert n_records == len(pages)


def test_tied_page_ids_are_all_responses_and_null_ids_sort_last(spark, tmp_path):
    html = "x" * 100
    corpus_dir = write_corpus(
        tmp_path,
        pages=[(None, None, html), (4, None, html), (4, None, html), (5, None, html)],
    )
    actual_df = queries.archived_pages(spark, corpus_dir).select(
        "page_id", "record_type", "refers_to"
    )
    assert_rows_equal(
        actual_df,
        [
            (None, "revisit", 4),
            (4, "response", None),
            (4, "response", None),
            (5, "revisit", 4),
        ],
    )


def test_deduplicates_skewed_payloads(spark, tmp_path, without_broadcasts):
    corpus_dir = write_corpus(
        tmp_path,
        pages=[
            (n, None, random_text(n if n % 10 == 0 else "same", 40)) for n in range(300)
        ],
    )
    with configured(spark, {GROUP_LIMIT_SETTING: "20"}):
        assert_matches_sql(
            queries.archived_pages(spark, corpus_dir),
            queries.ARCHIVED_PAGES_SQL,
            corpus_dir,
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(spark, write_corpus(tmp_path, pages=[])).collect() == []
    )


def test_reads_frames_with_compressed_uncompressed_or_no_dictionary():
    dictionary_frame, *frames = write_frames(RECORDS)
    raw_dictionary = zstandard.decompress(dictionary_frame[8:])
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"any"
    assert read(dictionary_frame, extension_frame, *frames, extension_frame) == RECORDS
    assert (
        read(
            DICTIONARY_MAGIC,
            struct.pack("<I", len(raw_dictionary)),
            raw_dictionary,
            *frames,
        )
        == RECORDS
    )
    assert read(*write_frames(RECORDS[:1])) == RECORDS[:1]
    assert read(*frames[:2]) == ["bad_frame"] * 2
    assert read() == []


def test_reader_resumes_after_corrupt_frames():
    dictionary_frame, first, second, third, *_ = write_frames(RECORDS)
    corrupt_frame = second[:-1] + bytes([second[-1] ^ 1])
    assert read(dictionary_frame, first, corrupt_frame, third) == [
        RECORDS[0],
        "bad_frame",
        RECORDS[2],
    ]
    assert read(dictionary_frame, b"junk" * 9000, first, third[:-9]) == [
        "bad_frame",
        RECORDS[0],
        "truncated",
    ]
    assert read(dictionary_frame[:-1] + bytes([dictionary_frame[-1] ^ 1]), first) == [
        "bad_dictionary",
        "bad_frame",
    ]
    assert read(dictionary_frame[:50]) == ["truncated"]


@pytest.mark.parametrize("has_checksum", [False, True])
def test_detects_frame_truncation_at_any_offset(has_checksum):
    frame = zstandard.ZstdCompressor(write_checksum=has_checksum).compress(RECORDS[0])
    assert read(frame, frame) == [RECORDS[0]] * 2
    assert all(
        read(frame, frame[:offset]) == [RECORDS[0], "truncated"]
        for offset in range(1, len(frame))
    )


@pytest.mark.parametrize(
    ("start", "error"),
    [
        (record(b"body"), "bad_length"),
        (HEAD, "bad_header"),
        (HEAD + b"Content-Length: 9999999999\r\n\r\n", "too_large"),
    ],
    ids=lambda value: "" if isinstance(value, bytes) else None,
)
def test_decompression_bomb_uses_bounded_memory(start, error):
    compressor = zstandard.ZstdCompressor().compressobj()
    bomb_frame = (
        b"".join(map(compressor.compress, [start, *[b"x" * TRUSTED_BYTES] * 32]))
        + compressor.flush()
    )
    tracemalloc.start()
    records = list(
        read_records(io.BytesIO(bomb_frame + zstandard.compress(record(b"next"))))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(row.get("error"), row.get("payload")) for row in records] == [
        (error, None),
        (None, b"next"),
    ]
    assert peak_bytes < 8 * TRUSTED_BYTES


@pytest.mark.parametrize("n_bytes", [TRUSTED_BYTES, 2 * TRUSTED_BYTES])
def test_large_record_with_declared_length_round_trips(n_bytes):
    block = b"x" * n_bytes
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    archive = compressor.compress(record(block)) + compressor.compress(
        record(block) + b"!"
    )
    valid_record, overlong_record = read_records(io.BytesIO(archive))
    assert valid_record["payload"] == block and overlong_record["error"] == "bad_length"
    assert [row["error"] for row in read_records(io.BytesIO(archive), n_bytes - 1)] == [
        "too_large"
    ] * 2


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (record(b"body", b"X-Note: folded\r\n\tvalue\r\nX-Note: again\r\n"), None),
        (
            record(
                b"body",
                b"WARC-Block-Digest: sha1:%s\r\n"
                % base64.b32encode(hashlib.sha1(b"body").digest()),
            ),
            None,
        ),
        (record(b"body", b"WARC-Payload-Digest: sha256:00\r\n"), "bad_digest"),
        (record(b"body").replace(b"1.0", b"9.9"), "bad_version"),
        (record(b"body", b"no colon\r\n"), "bad_header"),
        (record(b"body").replace(b"2031-", b"soon-"), "bad_header"),
        (record(b"body").replace(b": 4", b": -4"), "bad_header"),
        (record(b"body", b"Content-Length: 4\r\n"), "bad_header"),
        (record(b"body").replace(b"WARC-Type", b"Type"), "missing_header"),
        (record(b"body").replace(b": 4", b": 5"), "bad_length"),
        (record(b"body") * 2, "bad_length"),
        (b"", "bad_version"),
    ],
    ids=lambda value: "" if isinstance(value, bytes) else None,
)
def test_headers_and_lengths_are_validated(content, error):
    parsed = parse_record(content)
    assert (parsed.get("error"), parsed.get("payload")) == (
        error,
        None if error else b"body",
    )
