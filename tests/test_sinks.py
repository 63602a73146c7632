"""Tests for the keyed table and alert sinks."""

import contextlib
import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightlens.functions.clock import DAY_MS
from flightlens.sinks.alerts import AlertFeed, AlertLedger
from flightlens.sinks.files import Location
from flightlens.sinks.stretches import (
    MAX_SCAN_RANGES,
    ScanRange,
    in_scan_ranges,
    compute_scan_ranges,
)
from flightlens.sinks.tables import KeyedTable
from tests.builders import read_sorted_lines, make_series_df
from tests.compare import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path, request):
    file_format = getattr(request, "param", "parquet")
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        ["drone_id", "ts_ms"],
        "ts_ms",
        file_format=file_format,
    )


def content(df):
    return df.select("ts_ms", "v")


@pytest.mark.parametrize("table", ["parquet", "orc"], indirect=True)
def test_upsert_keeps_highest_version_on_out_of_order_and_duplicate_writes(
    spark, table
):
    df = make_series_df(spark, "v", [(0, 1.0), (0, 2.0), (-1, 3.0), (0, None)])
    for batch_df in (df.where("seq = 3"), df.where("seq < 3"), df.where("seq = 1")):
        table.upsert(batch_df, ["seq"])
    assert_rows_equal(content(table.read()), [(0, None), (-1, 3.0)])


def test_empty_first_upsert_creates_table_and_sets_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = make_series_df(spark, "v", [])
    table.upsert(empty_df, [0])
    assert table.read().dtypes == empty_df.dtypes and table.read().isEmpty()
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(make_series_df(spark, "w", [(0, 1.0)]), [1])


def test_failed_upsert_raises_and_leaves_table_unchanged(spark, table):
    table.upsert(make_series_df(spark, "v", [(0, 1.0)]), [0])
    batch_df = make_series_df(spark, "v", [(0, 2.0), (DAY_MS, 3.0)])
    failing_expr = F.when(batch_df.v < 3, batch_df.v).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(batch_df.repartition(2).withColumn("v", failing_expr), [1])
    assert_rows_equal(content(table.read()), [(0, 1.0)])
    table.upsert(batch_df, [1])
    assert_rows_equal(content(table.read()), [(0, 2.0), (DAY_MS, 3.0)])


def test_replace_removes_rows_but_preserves_time_travel(spark, table, tmp_path):
    table.replace(None, make_series_df(spark, "v", [(0, 1.0), (1, 1.0)]), 0)
    table.replace(table.read(), make_series_df(spark, "v", [(1, 2.0)]), 1)
    assert_rows_equal(content(table.read()), [(1, 2.0)])
    assert_rows_equal(content(table.read(before=[1])), [(0, 1.0), (1, 1.0)])
    compacted = table.compact_to(str(tmp_path / "compacted"))
    assert_rows_equal(compacted.read(), table.read())
    assert compacted.versions.scan().count() < table.versions.scan().count()


def test_read_prunes_partitions_outside_scan_ranges(spark, table):
    table.upsert(
        make_series_df(spark, "v", [(day * DAY_MS, day) for day in (-1, 0, 1, 2)]), [0]
    )
    scan_ranges = [
        ScanRange(-DAY_MS, -5),
        ScanRange(0, 0, "b", "c"),
        ScanRange(DAY_MS, DAY_MS + 5),
        ScanRange(9 * DAY_MS),
    ]
    assert_rows_equal(table.read(within=scan_ranges).select("v"), [(-1.0,), (1.0,)])
    assert len(table.read(within=[ScanRange(2 * DAY_MS - 1)]).inputFiles()) == 2
    assert table.read(within=[]).isEmpty()


def test_scan_ranges_cover_sparse_timestamps_within_range_limit(spark):
    df = spark.range(5000).select(
        F.xxhash64("id").alias("ts_ms"), F.col("id").cast("string").alias("drone_id")
    )
    scan_ranges = compute_scan_ranges(df, "ts_ms", "ts_ms")
    assert (
        len(scan_ranges) <= MAX_SCAN_RANGES
        and df.where(in_scan_ranges("ts_ms", scan_ranges)).count() == 5000
    )


def test_mirror_matches_table_after_out_of_order_upserts(spark, table):
    mirrored = {}
    table.mirror = lambda updates_df: mirrored.update(
        {row.ts_ms: row for row in updates_df.collect()}
    )
    df = make_series_df(
        spark, "v", [(0, 1.0), (-(2**63), 2.0), (0, 3.0), (DAY_MS, 4.0)]
    )
    for predicate in ("seq = 2", "seq < 2", "seq = 3"):
        table.upsert(df.where(predicate), ["seq"])
    assert_rows_equal(mirrored.values(), table.read())


FIRST_ALERT = "a @ 1970-01-01T00:00:00.006Z:\tBUMP DETECTED:\t-20.5"
SECOND_ALERT = "a @ 1970-01-01T00:00:00.007Z:\tBUMP DETECTED:\t1.0E-7"


def test_alert_feed_publish_is_idempotent_per_batch(spark, tmp_path):
    feed = AlertFeed(spark, str(tmp_path / "alerts"))
    alerts_df = make_series_df(spark, "axis_accel", [(6, -20.5), (7, 1e-7)])
    assert feed.lines().isEmpty()
    for batch_id, batch_df in ((0, alerts_df), (0, alerts_df), (1, alerts_df.limit(0))):
        feed.publish(batch_df, batch_id)
    assert feed.batches() == [0] and read_sorted_lines(tmp_path / "alerts") == [
        FIRST_ALERT,
        SECOND_ALERT,
    ]


@pytest.mark.parametrize("failing_move", [None, 1, 2, 3])
def test_alert_ledger_keeps_one_line_per_alert_after_retry(
    spark, tmp_path, monkeypatch, failing_move
):
    ledger = AlertLedger(spark, str(tmp_path / "alerts"))
    alerts_df = make_series_df(spark, "axis_accel", [(6, -20.5), (7, 1e-7)])
    ledger.restate(alerts_df)
    original_rename = Location.rename
    call_counter = itertools.count()

    def failing_rename(source, target):
        if next(call_counter) == failing_move:
            raise OSError("made-up failure")
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename", failing_rename)
    with pytest.raises(OSError) if failing_move else contextlib.nullcontext():
        ledger.restate(alerts_df.where("ts_ms = 6"))
    ledger.restate(alerts_df.where("ts_ms = 6"))
    assert read_sorted_lines(tmp_path / "alerts") == [
        FIRST_ALERT
    ] and ledger.changes.batches() == [0, 1]
    assert read_sorted_lines(tmp_path / "alerts-changes") == [
        FIRST_ALERT,
        SECOND_ALERT,
        SECOND_ALERT.replace("DETECTED", "WITHDRAWN"),
    ]
