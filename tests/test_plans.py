"""Test the physical plan properties that determine whether a query scales."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from flightlens.cli import QUERIES
from flightlens.operators.detect import detect_outliers
from flightlens.plans.iteration import passes_over
from flightlens.plans.joins import (
    GROUP_LIMIT_SETTING,
    counted_join,
    dealt_join,
    lookup_join,
)
from flightlens.plans.shaping import run_concurrently, ensure_scan_parallelism
from flightlens.plans.staging import materialize, shared_folder
from tests.builders import configured
from tests.compare import assert_rows_equal


def get_query_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_shuffle_keys(df) -> list[list[str]]:
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_query_plan(df)
    )
    return [re.findall(r"(\w+)#\d+", keys) for keys in exchanges]


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("attitude_series", 0),
        ("extract_measure", 0),
        ("rotate_frame", 0),
        ("window_stats", 1),
        ("outlier_bumps", 1),
        ("earth_acceleration", 1),
        ("interpolated_attitude", 1),
        ("aggregated_state", 1),
        ("recorded_bump_history", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_never_shuffles_by_drone_id_alone(
    spark, sample_fleet, name, n_shuffles
):
    shuffle_keys = get_shuffle_keys(QUERIES[name](spark, sample_fleet))
    assert len(shuffle_keys) == n_shuffles and ["drone_id"] not in shuffle_keys


def test_json_is_parsed_once_despite_downstream_filters(spark, sample_fleet):
    plan = get_query_plan(
        QUERIES["battery_state"](spark, sample_fleet).where("n_cells > 2 AND ts_ms > 0")
    )
    assert plan.count("from_json(StructField(gcs_timestamp_ms,LongType") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_fleet):
    assert "GreaterThanOrEqual(z,-5.0)" in get_query_plan(
        QUERIES["band_bumps"](spark, sample_fleet), "formatted"
    )
    assert "received_at" not in get_query_plan(
        QUERIES["attitude_series"](spark, sample_fleet)
    )


def test_lookup_join_salts_hot_keys_when_lookup_cannot_be_broadcast(
    spark, without_broadcasts
):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    )
    lookup_df = spark.createDataFrame(
        [(None, "unknown"), (1, "one")], "key BIGINT, fact STRING"
    )
    with configured(spark, {GROUP_LIMIT_SETTING: "100"}):
        joined_df = lookup_join(df, lookup_df, ["key"], "left")
    assert "Broadcast" not in get_query_plan(joined_df) and all(
        "_salt" in keys[-1] for keys in get_shuffle_keys(joined_df)
    )
    assert_rows_equal(
        joined_df.groupBy("key", "fact").count(),
        [(None, "unknown", 1000), (1, "one", 1000), (2, None, 1000)],
    )


@pytest.mark.parametrize("join", [dealt_join, counted_join])
def test_partitions_per_join_key_scale_with_row_count(spark, without_broadcasts, join):
    rows_per_key = {"cold": 100, "warm": 2000, "hot": 30_000}
    lookup_df = spark.createDataFrame(
        list(rows_per_key.items()), "key STRING, n_rows INT"
    )
    skewed_df = materialize(
        lookup_df.selectExpr("key", "explode(sequence(1, n_rows)) AS id"), "rows"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "199",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, {GROUP_LIMIT_SETTING: "500"}):
        joined_df = join(skewed_df, lookup_df, ["key"])
    with configured(spark, shuffle_conf):
        tasks_by_key = (
            joined_df.select("key", F.spark_partition_id().alias("task"))
            .toPandas()
            .groupby("key")
            .task
        )
    assert (
        joined_df.columns == ["key", "id", "n_rows"]
        and tasks_by_key.size().to_dict() == rows_per_key
    )
    assert (
        tasks_by_key.nunique().cold == 1
        and 3 <= tasks_by_key.nunique().warm <= 5
        and tasks_by_key.nunique().hot > 40
    )


@pytest.mark.parametrize("name", ["window_anomaly_scores", "current_draw_model"])
def test_model_scoring_does_not_shuffle_samples(spark, sample_fleet, name):
    assert get_shuffle_keys(QUERIES[name](spark, sample_fleet)) == []


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_scan_parallelism(df) is df


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_skewed_window_is_detected_by_sampling_and_split_across_partitions(spark):
    is_duplicate = F.col("id") % 3 == 0
    seq = F.when(is_duplicate, -1).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        seq.alias("seq"),
        F.lit("a").alias("drone_id"),
        (50 * seq).alias("ts_ms"),
        F.lit(-9.8).alias("z"),
    )
    with configured(spark, {GROUP_LIMIT_SETTING: "2000"}):
        tasks_pdf = (
            detect_outliers(skewed_df)
            .select("seq", F.spark_partition_id().alias("task"))
            .toPandas()
        )
    assert len(tasks_pdf) == 30_000
    assert tasks_pdf[tasks_pdf.seq == -1].task.value_counts().max() <= 2000


def test_iterative_join_splits_hot_key_without_reshuffling_cached_samples(
    spark, without_broadcasts
):
    drone_id = F.when(F.col("id") % 3 == 0, "busy").otherwise(
        (F.col("id") % 50).cast("string")
    )
    samples_df = spark.range(3000).select(
        F.col("id").alias("seq"), drone_id.alias("drone_id")
    )
    state_df = materialize(samples_df.groupBy("drone_id").count(), "state")
    with configured(spark, {GROUP_LIMIT_SETTING: "100"}), passes_over(
        samples_df, state_df
    ) as join_state:
        joined_df = join_state(state_df)
        plan_above_cache = get_query_plan(joined_df).partition("InMemoryTableScan")[0]
        tasks_pdf = joined_df.select(
            "drone_id", F.spark_partition_id().alias("task")
        ).toPandas()
    assert "Join" in plan_above_cache and "Exchange" not in plan_above_cache
    assert (
        len(tasks_pdf) == 3000
        and tasks_pdf[tasks_pdf.drone_id == "busy"].task.nunique() > 2
    )
