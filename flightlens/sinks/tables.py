"""Append-only, time-partitioned file tables, stored as Parquet by default.

Upserts are merge-on-read: a write appends versioned rows, and readers keep the highest version of each key.
Write cost therefore depends on batch size rather than table size, a failed write cannot corrupt existing
data, and writes are idempotent and order-independent.
As with any Spark file table, concurrent writes to the same table are not supported.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.functions.clock import DAY_MS, floor_to
from flightlens.functions.columns import ColumnOrName, all_of, as_column
from flightlens.operators.series import latest_per_key
from flightlens.plans.joins import may_exceed_group_limit, fits_broadcast
from flightlens.plans.staging import cached, materialize
from flightlens.sinks.files import Location
from flightlens.sinks.stretches import ScanRange, in_scan_ranges, compute_scan_ranges

PERIOD = "period_start"
VERSION = "_version"
DELETED = "_deleted"
SIGN = "sign"
SCHEMA_FILE = "_schema.json"

# Spark's null partition, which holds rows whose timestamp is so early that the period start underflows.
_NULL_PERIOD_PARTITION = f"{PERIOD}=__HIVE_DEFAULT_PARTITION__"

Version = Sequence[ColumnOrName | int]


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a rebalance hint to merge small output partitions and split large ones, if AQE is enabled."""
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *partition_by) if aqe_enabled else df


def diff_rows(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Return the rows only in ``new`` with a ``sign`` of 1, and those only in ``old`` with a ``sign`` of -1."""
    added = new.withColumn(SIGN, F.lit(1))
    if old is None:
        return added
    combined = added.unionByName(old.withColumn(SIGN, F.lit(-1)))
    return (
        combined.groupBy(*new.columns)
        .agg(F.sum(SIGN).cast("int").alias(SIGN))
        .where(F.col(SIGN) != 0)
    )


def _version(parts: Version) -> Column:
    return F.array(
        *(
            (F.lit(part) if isinstance(part, int) else as_column(part)).cast("long")
            for part in parts
        )
    )


class TimePartitionedTable:
    """A table with one partition per period of ``time`` (epoch milliseconds). Each file is sorted by drone."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: ColumnOrName,
        period_ms: int = DAY_MS,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.time = time
        self.period_ms = period_ms
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table exists. Any write creates it, even an empty one."""
        return (self.folder / SCHEMA_FILE).exists()

    def schema(self) -> StructType:
        """Return the schema recorded by the first write."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return StructType.fromJson(json.loads((self.folder / SCHEMA_FILE).read_text()))

    def append(self, df: DataFrame, *, by_time: bool = False) -> None:
        """Append rows. The first write creates the table, and later writes must match its column names and types.

        Set ``by_time`` to skip the shuffle when ``df`` is already partitioned by time and so produces few files.
        """
        self.folder.add_once(SCHEMA_FILE, lambda tmp: tmp.write_text(df.schema.json()))
        expected, actual = (
            sorted(field.simpleString() for field in schema)
            for schema in (self.schema(), df.schema)
        )
        if expected != actual:
            raise ValueError(
                f"{self.folder.path} has the columns {expected}, not {actual}"
            )
        with_period = df.withColumn(PERIOD, floor_to(self.time, self.period_ms))
        sort_keys = [
            name for name in (PERIOD, "drone_id") if name in with_period.columns
        ]
        output = (
            with_period if by_time else rebalance_for_write(with_period, PERIOD)
        ).sortWithinPartitions(*sort_keys)
        output.write.save(
            self.folder.path, self.file_format, mode="append", partitionBy=PERIOD
        )

    def periods(self) -> list[int]:
        """Return the sorted start times of the periods that contain rows."""
        return self.folder.numbers(PERIOD)

    def scan(self, within: Sequence[ScanRange] | None = None) -> DataFrame:
        """Read all stored rows, or only those ``within`` the given ranges, at a cost independent of table size."""
        schema = self.schema()
        if within is None:
            names = self.folder.names(f"{PERIOD}=*")
        else:
            periods = [scan_range.periods(self.period_ms) for scan_range in within]
            names = [
                f"{PERIOD}={start}" for start in self.folder.numbers(PERIOD, periods)
            ]
            names += (
                self.folder.names(_NULL_PERIOD_PARTITION)
                if any(span.start < -(2**63) for span in periods)
                else []
            )
        if not names:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        df = self.spark.read.schema(schema).load(
            [f"{self.folder.path}/{name}" for name in names], self.file_format
        )
        return df if within is None else df.where(in_scan_ranges(self.time, within))


class KeyedTable:
    """A versioned table with one current row per key.

    Partition-pruned reads are correct as long as all versions of a key have the same ``time``.
    After each write, ``mirror`` is called with the latest stored version of each affected key, so it converges
    to the table's contents even if versions arrive out of order. Deleted rows are mirrored with null values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("drone_id", "event_time"),
        time: ColumnOrName = "event_time",
        period_ms: int = DAY_MS,
        file_format: str = "parquet",
        mirror: Callable[[DataFrame], None] | None = None,
    ):
        self.mirror = mirror
        self.keys = tuple(keys)
        self.time = time
        self.versions = TimePartitionedTable(spark, path, time, period_ms, file_format)

    def exists(self) -> bool:
        """Return whether the table exists. Any write creates it, even an empty one."""
        return self.versions.exists()

    def upsert(
        self,
        df: DataFrame,
        version: Version,
        columns: Sequence[str] | None = None,
        *,
        by_time: bool = False,
    ) -> None:
        """Upsert rows, optionally selecting only ``columns``. Each row supersedes any lower version of its key.

        ``version`` is a sequence of integers or integer columns, compared lexicographically.
        For ``by_time``, see ``TimePartitionedTable.append``.
        """
        versioned = df.select(
            *(columns or df.columns), _version(version).alias(VERSION)
        )
        self._write(versioned.withColumn(DELETED, F.lit(False)), by_time)

    def replace(self, old: DataFrame | None, new: DataFrame, revision: int) -> None:
        """Replace the ``old`` rows with the ``new`` ones, without rewriting unchanged rows."""
        self.apply(diff_rows(old, new), revision)

    def apply(self, changes: DataFrame, revision: int) -> None:
        """Apply changes from ``diff_rows``. If a key has both a deleted and an inserted row, the insert is kept."""
        is_insert = F.col(SIGN) > 0
        self._write(
            changes.withColumns(
                {VERSION: _version([revision, is_insert]), DELETED: ~is_insert}
            ).drop(SIGN)
        )

    def _write(self, changes: DataFrame, by_time: bool = False) -> None:
        if self.mirror is None:
            self.versions.append(changes, by_time=by_time)
            return
        value_columns = [
            name
            for name in changes.columns
            if name not in (*self.keys, VERSION, DELETED)
        ]
        null_if_deleted = {
            name: F.when(~F.col(DELETED), F.col(name)) for name in value_columns
        }
        with cached(changes) as cached_df:
            self.versions.append(cached_df, by_time=by_time)
            self.mirror(
                self._current(self._versions_of(cached_df))
                .withColumns(null_if_deleted)
                .drop(VERSION, DELETED)
            )

    def _versions_of(self, df: DataFrame) -> DataFrame:
        stored = self.versions.scan(compute_scan_ranges(df, self.time, self.time))
        return stored.join(df, list(self.keys), "left_semi").select(*stored.columns)

    def _current(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, [VERSION])

    def _live(self, versions: DataFrame, before: Version | None) -> DataFrame:
        if before is not None:
            versions = versions.where(F.col(VERSION) < _version(before))
        return self._current(versions).where(~F.col(DELETED)).drop(VERSION, DELETED)

    def read(
        self,
        *,
        before: Version | None = None,
        within: Sequence[ScanRange] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot just ``before`` a version. See ``TimePartitionedTable.scan``."""
        return self._live(self.versions.scan(within), before)

    def read_wide(self) -> DataFrame:
        """Like ``read``, but optimized for wide rows: rows whose key has a single version are not shuffled.

        Duplicate keys are found eagerly from the key columns alone. Falls back to the same plan as ``read``
        if there are too many to broadcast.
        """
        versions = self.versions.scan()
        if not may_exceed_group_limit(versions):
            return self._live(versions, None)
        version_counts = versions.groupBy(*self.keys).agg(
            F.count("*").alias("_n_versions")
        )
        duplicate_keys = materialize(
            version_counts.where("_n_versions > 1").select(*self.keys), "rewritten-keys"
        )
        if not fits_broadcast(duplicate_keys):
            return self._live(versions, None)
        keys_match = all_of(
            versions[key].eqNullSafe(duplicate_keys[key]) for key in self.keys
        )
        unique, duplicates = (
            versions.join(F.broadcast(duplicate_keys), keys_match, how)
            for how in ("left_anti", "left_semi")
        )
        return (
            unique.unionByName(self._current(duplicates))
            .where(~F.col(DELETED))
            .drop(VERSION, DELETED)
        )

    def read_keys(self, df: DataFrame, *, before: Version | None = None) -> DataFrame:
        """Like ``read``, but limited to the keys present in ``df``."""
        return self._live(self._versions_of(df), before)

    def compact_to(self, path: str) -> "KeyedTable":
        """Write a compacted copy to ``path``, dropping superseded versions. The source table is unchanged."""
        source = self.versions
        compacted = KeyedTable(
            source.spark,
            path,
            self.keys,
            self.time,
            source.period_ms,
            source.file_format,
        )
        compacted.versions.append(self._current(source.scan()))
        return compacted
