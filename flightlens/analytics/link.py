"""Radio link quality metrics: message loss, late arrivals and outages."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import DAY_MS, HOUR_MS, elapsed, floor_to, utc_date
from flightlens.operators.decode import DecodeLevel
from flightlens.operators.decode import messages as well_formed
from flightlens.operators.measures import ACCELERATION, ATTITUDE
from flightlens.operators.slices import (
    IS_HALO,
    SLICE,
    assign_slices,
    slice_length,
    with_previous,
)
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import materialize
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID

# Maximum number of arrival-order blocks. This bounds the only step that processes all blocks together.
MAX_ARRIVAL_BLOCKS = 20_000


def feed_loss(logged_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the distinct logged messages that never reached the feed intact, per drone and UTC date.

    Lines are compared by their SHA-256 digests, so their text is never shuffled.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    logged = well_formed(
        logged_lines.where(F.col("drone_id").isNotNull()), detail=DecodeLevel.NONE
    )
    all_digests = union_all(
        [
            logged.select(
                "drone_id",
                digest,
                utc_date("ts_ms").alias("event_date"),
                F.lit(True).alias("in_log"),
            ),
            feed.where(F.col("line").isNotNull()).select(
                "drone_id", digest, F.lit(False).alias("in_log")
            ),
        ]
    )
    return (
        all_digests.groupBy("drone_id", "digest")
        .agg(
            F.max("event_date").alias("event_date"),
            F.some("in_log").alias("logged"),
            F.every("in_log").alias("lost"),
        )
        .where("logged")
        .groupBy("drone_id", "event_date")
        .agg(F.count("*").alias("n_logged"), F.count_if("lost").alias("n_lost"))
        .withColumn("loss_rate", F.col("n_lost") / F.col("n_logged"))
    )


def sampling_cadence(messages: DataFrame, dropout_factor: float = 3.0) -> DataFrame:
    """Compute the median in-flight message gap and the dropout count per drone and message type.

    Gaps are pre-aggregated into a histogram. They are whole milliseconds up to a minute, so each exact
    median is computed from at most 60,000 rows.
    """
    key_cols = ["drone_id", "message"]
    timestamps = messages.select(*key_cols, "ts_ms").distinct()
    lagged = with_previous(
        timestamps, by=key_cols, ties=(), reach_ms=FLIGHT_GAP_MS, crowded=False
    )
    gap, count = F.col("gap_ms"), F.col("count")
    return (
        lagged.groupBy(*key_cols, elapsed("previous.ts_ms", "ts_ms").alias("gap_ms"))
        .count()
        .withColumn(
            "median", F.percentile(gap, 0.5, count).over(Window.partitionBy(*key_cols))
        )
        .groupBy(*key_cols)
        .agg(
            F.sum(count).alias("n_times"),
            F.sum(F.when(gap.isNotNull(), count).otherwise(0)).alias("n_gaps"),
            F.max("median").alias("median_gap_ms"),
            F.max(gap).alias("max_gap_ms"),
            F.sum(
                F.when(gap > dropout_factor * F.col("median"), count).otherwise(0)
            ).alias("n_dropouts"),
        )
    )


def _assign_arrival_blocks(arrivals: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, the quantile bucket of ``seq``, so blocks are similar in size even if ``seq`` has gaps."""
    n_blocks = min(MAX_ARRIVAL_BLOCKS, 1 + arrivals.count() // block_rows)
    if n_blocks == 1:
        return arrivals.withColumn("block", F.lit(0.0))
    quantiles = arrivals.approxQuantile(
        "seq", [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    return Bucketizer(splits=splits, inputCol="seq", outputCol="block").transform(
        arrivals
    )


def late_messages(
    messages: DataFrame, watermark_delay_ms: int = 2000, block_rows: int = 25_000
) -> DataFrame:
    """Count the messages per drone that a stream with the given watermark delay would drop.

    A message's lateness is how far it lags behind the latest event time received before it, either from
    the same drone (``own``) or from any drone (``fleet``). These running maxima are computed within
    arrival-order blocks and combined with the maxima of all earlier blocks.
    """
    bucketed = _assign_arrival_blocks(
        materialize(messages.select(*SAMPLE_ID), "arrivals"), block_rows
    )

    def get_prior_blocks_max(*keys: str) -> DataFrame:
        block_maxima = bucketed.groupBy(*keys, "block").agg(
            F.max("ts_ms").alias("latest")
        )
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return block_maxima.select(
            *keys, "block", F.max("latest").over(prior_window).alias("ts_ms")
        )

    def get_running_max(*keys: str) -> Column:
        running_window = (
            Window.partitionBy("block", *keys)
            .orderBy("seq")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.max("ts_ms").over(running_window)

    # Seed each block with the maxima of earlier blocks. Seed rows have a null seq, so they sort first.
    seeded = union_all(
        [bucketed, get_prior_blocks_max(), get_prior_blocks_max("drone_id")]
    ).repartition("block")
    drone_lateness = F.col("own")
    fleet_lateness = F.col("fleet")
    return (
        seeded.withColumn("fleet", elapsed("ts_ms", get_running_max()))
        .withColumn("own", elapsed("ts_ms", get_running_max("drone_id")))
        .where(F.col("seq").isNotNull())
        .groupBy("drone_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(drone_lateness > 0).alias("n_out_of_order"),
            F.count_if(drone_lateness > watermark_delay_ms).alias("n_late_own"),
            F.count_if(fleet_lateness > watermark_delay_ms).alias("n_late_fleet"),
            F.max(fleet_lateness).alias("max_lateness_ms"),
        )
    )


def attitude_outages(messages: DataFrame, min_gap_ms: int = 1000) -> DataFrame:
    """Find in-flight gaps in each drone's attitude messages and count the acceleration messages in each gap."""
    is_attitude = F.col("message") == ATTITUDE.message
    is_acceleration = F.col("message") == ACCELERATION.message
    per_timestamp = (
        messages.where(is_attitude | is_acceleration)
        .groupBy("drone_id", "ts_ms")
        .agg(
            F.some(is_attitude).alias("has_attitude"),
            F.count_if(is_acceleration).alias("n_now"),
        )
    )
    slice_window = Window.partitionBy("drone_id", SLICE).orderBy("ts_ms")
    gap = elapsed("last_seen_ms", "ts_ms")
    return (
        assign_slices(
            per_timestamp, slice_length(FLIGHT_GAP_MS), after_ms=FLIGHT_GAP_MS
        )
        .withColumn(
            "n_so_far",
            F.sum("n_now").over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .where("has_attitude")
        .withColumns(
            {
                "last_seen_ms": F.lag("ts_ms").over(slice_window),
                "n_then": F.lag("n_so_far").over(slice_window),
            }
        )
        .where(~F.col(IS_HALO) & (gap > min_gap_ms) & (gap <= FLIGHT_GAP_MS))
        .select(
            "drone_id",
            "last_seen_ms",
            F.col("ts_ms").alias("resumed_ms"),
            (F.col("n_so_far") - F.col("n_now") - F.col("n_then")).alias("n_accel"),
        )
    )


def active_fleet(feed: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct drones, drone-seconds and lines per arrival hour, per day and overall.

    HyperLogLog sketches are built once per hour and merged for the coarser grains. The standard
    error is about ``2 ** (-precision_bits / 2)``, or 0.8% by default.
    """
    key_hashes = {
        "n_drones": F.xxhash64("drone_id"),
        "n_drone_seconds": F.xxhash64("drone_id", F.unix_seconds("received_at")),
        "n_distinct_lines": F.when(
            F.col("line").isNotNull(), F.xxhash64("drone_id", "line")
        ),
    }
    hourly_sketches = feed.groupBy(
        floor_to(F.unix_millis("received_at"), HOUR_MS).alias("hour")
    ).agg(
        F.count("*").alias("n_lines"),
        *(
            F.hll_sketch_agg(key_hash, precision_bits).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    starts = {
        "hour": F.col("hour"),
        "day": floor_to("hour", DAY_MS),
        "all": F.lit(None).cast("long"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "n_lines", *key_hashes)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
