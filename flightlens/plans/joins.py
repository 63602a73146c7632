"""Skew-aware joins of a large DataFrame to a lookup table, where one join key may account for most rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import all_of
from flightlens.plans.staging import materialize

BROADCAST_LIMIT_SETTING = "spark.flightlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
GROUP_LIMIT_SETTING = "spark.flightlens.groupLimitRows"
DEFAULT_GROUP_LIMIT = 2_000_000
SALT_BUCKETS = 16

# Expected number of rows sampled from a group whose size equals the group limit.
SAMPLES_PER_GROUP_LIMIT = 100

# Lower bound on the optimizer's size estimate for the key columns of a compressed row.
MIN_ROW_BYTES = 4

Join = Callable[..., DataFrame]


def group_limit(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )


def may_exceed_group_limit(rows: DataFrame) -> bool:
    """Check optimizer statistics for whether the total row count may exceed the group limit. Runs no Spark job."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes > group_limit(rows) * MIN_ROW_BYTES


def find_skewed_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the keys that exceed the group limit, with the number of salt buckets each needs in ``_parts``.

    The result only selects between equivalent plans, so it is estimated from a small sample. An input
    whose total size is below the limit is not scanned. Returns None if no key is skewed.
    """
    if not may_exceed_group_limit(keys_df):
        return None
    limit = group_limit(keys_df)
    fraction = SAMPLES_PER_GROUP_LIMIT / max(limit, SAMPLES_PER_GROUP_LIMIT)
    n_buckets = F.ceil(F.count("*") / (fraction * limit)).alias("_parts")
    skewed_keys = (
        keys_df.sample(fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg(n_buckets)
        .where("_parts > 1")
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so that null keys match each other."""
    key_aliases = {key: f"_facts_{key}" for key in on}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return _null_safe_join(rows, F.broadcast(lookup), on, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, n_buckets: Column
) -> DataFrame:
    """Join on the keys plus a salt. The salt is a hash of the row, so it is deterministic across task retries."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = rows.withColumn("_salt", F.pmod(F.hash(*hashable_cols), n_buckets)).drop(
        "_parts"
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return _null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with a fixed number of salt buckets per key, for input that cannot be sampled.

    Adaptive query execution may split a salted partition further, or broadcast a small lookup table.
    """
    return _salted_join(rows, lookup, on, how, F.lit(SALT_BUCKETS))


def _skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Join with each skewed key salted into ``_parts`` buckets.

    The number of skewed keys is bounded by the total row count divided by the group limit.
    """
    if skewed_keys is None:
        return _null_safe_join(rows, lookup, on, how)
    skewed_keys = materialize(skewed_keys, "crowds")
    join = _broadcast_join if fits_broadcast(skewed_keys) else salted_join
    # Rows may be exact duplicates, so include the source partition ID in the salt hash.
    sides = (
        join(df, skewed_keys, on, "left")
        for df in (rows.withColumn("_origin", F.spark_partition_id()), lookup)
    )
    return _salted_join(*sides, on, how, F.coalesce("_parts", F.lit(1))).drop(
        "_origin", "_parts"
    )


def dealt_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, sampling ``rows`` to choose the number of salt buckets for each key."""
    if rows.isStreaming:
        return salted_join(rows, lookup, on, how)
    return _skew_join(rows, lookup, on, how, find_skewed_keys(rows.select(*on)))


def counted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``dealt_join``, but read per-key row counts from the materialized lookup table's ``n_rows``."""
    n_buckets = F.ceil(F.max("n_rows") / group_limit(rows)).alias("_parts")
    skewed_keys = (
        lookup.where(F.col("n_rows") > group_limit(rows)).groupBy(*on).agg(n_buckets)
    )
    return _skew_join(
        rows, lookup, on, how, None if skewed_keys.isEmpty() else skewed_keys
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast limit.

    Measuring runs a Spark job, so pass a materialized DataFrame. The size is that of the rows serialized
    as JSON, which approximates their in-memory size for any column type.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= limit


def choose_join_strategy(lookup: DataFrame) -> Join:
    """Return a broadcast join if the lookup table is small enough, otherwise the skew-aware ``dealt_join``."""
    return _broadcast_join if fits_broadcast(lookup) else dealt_join


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table to ``rows``, choosing the strategy from its measured size."""
    return choose_join_strategy(lookup)(rows, lookup, on, how)
