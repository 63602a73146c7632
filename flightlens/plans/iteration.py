"""Iteratively join per-drone state to the same samples without reshuffling the samples on each pass."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.plans.joins import dealt_join, fits_broadcast, group_limit
from flightlens.plans.staging import cached, truncate_lineage


@contextmanager
def passes_over(
    samples: DataFrame, initial_state: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-drone state to the cached samples.

    ``initial_state`` should be materialized, and later states must be no larger. Small state is
    broadcast, so the samples are never shuffled. For a large fleet, the samples are repartitioned once
    by drone and salt, with the number of salt buckets based on each drone's row count, and each state
    is replicated to those buckets.
    """
    if fits_broadcast(initial_state):
        yield lambda state: samples.join(F.broadcast(state), "drone_id")
        return

    n_buckets = F.ceil(F.count("*") / group_limit(samples)).alias("_n_parts")
    bucket_counts = truncate_lineage(samples.groupBy("drone_id").agg(n_buckets))
    buckets = bucket_counts.select(
        "drone_id",
        F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1)).alias("_part"),
    )
    salt = F.pmod(F.xxhash64(*samples.columns), "_n_parts").alias("_part")
    salted = dealt_join(samples, bucket_counts, ["drone_id"]).select(
        *samples.columns, salt
    )
    with cached(salted.repartition("drone_id", "_part")) as cached_df:
        yield lambda state: cached_df.join(
            buckets.join(state, "drone_id").hint("shuffle_hash"), ["drone_id", "_part"]
        )
