"""Incrementally compute exact results from a stream with arbitrarily late data.

A watermark would drop late rows, and without one the state would grow unbounded. Rows are instead
stored in a Parquet table, partitioned by minute and sorted by drone. Each micro-batch reads back only the
data its new rows can affect, runs the regular batch operator on it, and writes the changed results.
The cost per batch scales with the number of minutes it touches, not with the size of the history.

Each row is stored with its batch ID, which makes retries idempotent: a retried batch sees the same
deduplicated old and new rows and writes the same output.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTE_MS, floor_to, intervals_around, shift_time
from flightlens.functions.columns import ColumnOrName
from flightlens.operators.series import deduplicate_samples
from flightlens.operators.slices import BY_DRONE
from flightlens.plans.shaping import run_concurrently
from flightlens.plans.staging import cached, materialize
from flightlens.sinks.stretches import compute_scan_ranges
from flightlens.sinks.tables import KeyedTable, TimePartitionedTable, diff_rows
from flightlens.streaming.holding import PendingAlerts
from flightlens.streaming.job import ForeachBatchJob

_SPAN = "_span"
_BATCH = "_batch"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Output:
    """Output tables derived by a shared ``compute`` transform followed by a per-table transform.

    Table changes can also be published to an ``alerts`` text feed.
    """

    compute: Step
    tables: Mapping[KeyedTable, Step]
    alerts: PendingAlerts | None = None

    @classmethod
    def of(
        cls, table: KeyedTable, compute: Step, alerts: PendingAlerts | None = None
    ) -> Self:
        """Create an output with a single table."""
        return cls(compute, {table: lambda results: results}, alerts)

    def revise(
        self,
        old_rows: DataFrame | None,
        current_rows: DataFrame,
        batch_df: DataFrame,
        batch_id: int,
        trim: Callable[
            [DataFrame, ColumnOrName], DataFrame
        ] = lambda results, _time: results,
    ) -> None:
        """Write the diff between the results for ``old_rows`` and ``current_rows``, both filtered by ``trim``."""

        def write(table: KeyedTable, step: Step) -> None:
            diff = diff_rows(*(df and trim(step(df), table.time) for df in snapshots))
            if self.alerts is None:
                table.apply(diff, batch_id)
                return
            with cached(diff) as changes:
                writes = partial(table.apply, changes, batch_id), partial(
                    self.alerts.add, changes, batch_df, batch_id
                )
                run_concurrently(batch_df.sparkSession, writes)

        with ExitStack() as stack:
            snapshots = [df and self.compute(df) for df in (old_rows, current_rows)]
            if len(self.tables) > 1:
                snapshots = [df and stack.enter_context(cached(df)) for df in snapshots]
            run_concurrently(
                batch_df.sparkSession,
                [partial(write, table, step) for table, step in self.tables.items()],
            )


class SpanHistory:
    """Store a job's full input history and maintain outputs that depend only on nearby rows with the same key.

    A result at time t (its table's ``time`` column) may depend on rows in the epoch-aligned span
    of ``span_ms`` containing t, and on rows up to ``lookback_ms`` before and ``lookahead_ms`` after t.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        outputs: Sequence[Output],
        span_ms: int,
        *,
        lookback_ms: int = 0,
        lookahead_ms: int = 0,
        by: Sequence[str] = BY_DRONE,
        time: ColumnOrName = "ts_ms",
    ):
        self.spark = spark
        self.rows = TimePartitionedTable(spark, path, time, MINUTE_MS)
        self.outputs = outputs
        self.span_ms = span_ms
        self.lookback_ms = lookback_ms
        self.lookahead_ms = lookahead_ms
        self.by = tuple(by)
        self.time = time

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the history and update the outputs. The caller should cache the batch."""
        append = partial(
            self.rows.append, batch_df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        )
        if self.rows.exists():
            append()
            self._revise(batch_df, batch_id)
        else:
            writes = (
                partial(
                    out.revise, None, deduplicate_samples(batch_df), batch_df, batch_id
                )
                for out in self.outputs
            )
            run_concurrently(self.spark, [append, *writes])

    def _spans_around(
        self, df: DataFrame, time: ColumnOrName, before_ms: int, after_ms: int
    ) -> DataFrame:
        return df.select(
            *self.by,
            F.explode(intervals_around(time, self.span_ms, before_ms, after_ms)).alias(
                _SPAN
            ),
        )

    def _within(self, df: DataFrame, time: ColumnOrName, spans: DataFrame) -> DataFrame:
        with_span = df.withColumn(_SPAN, floor_to(time, self.span_ms))
        return with_span.join(spans, [*self.by, _SPAN], "left_semi").select(*df.columns)

    def _read(self, spans: DataFrame) -> DataFrame:
        stored = self.rows.scan(
            compute_scan_ranges(spans, _SPAN, shift_time(_SPAN, self.span_ms - 1))
        )
        return self._within(stored, self.time, spans)

    def _context(self, stale_spans: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored rows needed to recompute the stale spans."""
        return self._read(
            self._spans_around(
                stale_spans,
                _SPAN,
                self.lookback_ms,
                self.span_ms - 1 + self.lookahead_ms,
            )
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the results affected by a batch. Previous results are derived from earlier rows, not read back."""
        with cached(
            self._spans_around(
                batch_df, self.time, self.lookahead_ms, self.lookback_ms
            ).distinct()
        ) as stale_spans:

            def trim(results: DataFrame, time: ColumnOrName) -> DataFrame:
                return (
                    self._within(results, time, stale_spans)
                    if self.lookback_ms or self.lookahead_ms
                    else results
                )

            with cached(
                self._context(stale_spans, batch_id)
                .groupBy(*batch_df.columns)
                .agg(F.min(_BATCH).alias(_BATCH))
            ) as rows:
                snapshots = rows.where(F.col(_BATCH) < batch_id).drop(
                    _BATCH
                ), rows.drop(_BATCH)
                run_concurrently(
                    self.spark,
                    [
                        partial(out.revise, *snapshots, batch_df, batch_id, trim)
                        for out in self.outputs
                    ],
                )


class ReplayHistory(SpanHistory):
    """History for a per-drone state machine that emits episodes of unbounded length.

    The state machine is idle after a gap longer than ``span_ms`` or any row matching ``resets``. Each batch
    replays from an idle point before its new rows to one after them, no matter how late those rows arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        outputs: Sequence[Output],
        span_ms: int,
        resets: Column | bool = False,
    ):
        super().__init__(spark, path, outputs, span_ms)
        self.resets = resets

    def _context(self, stale_spans: DataFrame, batch_id: int) -> DataFrame:
        """Expand the read range until every boundary span is empty or contains a reset from an earlier batch."""
        padding_ms = self.span_ms
        span_keys = [*self.by, _SPAN]
        spans = self._spans_around(
            stale_spans, _SPAN, padding_ms, padding_ms
        ).distinct()
        while True:
            rows = self._read(spans)
            neighbour_counts = (
                self._spans_around(spans, _SPAN, self.span_ms, self.span_ms)
                .groupBy(span_keys)
                .count()
            )
            by_span = rows.withColumn(_SPAN, floor_to(self.time, self.span_ms)).groupBy(
                span_keys
            )
            without_reset = by_span.agg(
                F.count_if((F.col(_BATCH) < batch_id) & self.resets).alias("n")
            ).where("n = 0")
            spans_to_expand = without_reset.join(
                neighbour_counts.where("count = 3"), span_keys, "left_anti"
            )
            if spans_to_expand.isEmpty():
                return rows
            padding_ms *= 4
            extra_spans = self._spans_around(
                spans_to_expand, _SPAN, padding_ms, padding_ms
            )
            spans = materialize(spans.union(extra_spans).distinct(), "spans")


class HistoryJob(ForeachBatchJob):
    """A job that appends each micro-batch to its ``history`` and reads its result from a single ``table``."""

    history: SpanHistory
    table: KeyedTable

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            self.history.add(cached_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
