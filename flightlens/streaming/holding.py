"""Buffer alerts until their window closes, to avoid publishing results from incomplete windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName, is_true
from flightlens.sinks.alerts import AlertLedger, to_ledger_entries
from flightlens.sinks.files import Location
from flightlens.sinks.tables import SIGN

HOLD_TIMEOUT_MS = 5000

_PENDING_SCHEMA = (
    "alert STRING, hour BIGINT, clock STRING, due_ms BIGINT, heard_ms BIGINT"
)


class PendingAlerts:
    """Buffer of alert table changes that have not yet been published to the ledger.

    A change is due once a reading for its key (``by``) has a ``time`` at or after ``due_ms``, or once the feed
    has advanced by ``patience_ms`` with no data for that key. Windows therefore close independently per drone.
    An alert that is retracted while pending is never published.

    Batch n persists its pending and due changes as revision 2n before updating the ledger, and a subsequent
    flush is revision 2n + 1. Retries therefore publish the same changes.
    """

    def __init__(
        self,
        ledger: AlertLedger,
        path: str,
        due_ms: Column,
        by: Sequence[str],
        time: ColumnOrName,
        patience_ms: int,
    ):
        self.ledger = ledger
        self.folder = Location(ledger.spark, path)
        self.due_ms = due_ms
        self.clock = F.concat_ws("/", *by).alias("clock")
        self.time = time
        self.patience_ms = patience_ms

    def add(self, changes: DataFrame, readings: DataFrame, batch_id: int) -> None:
        """Buffer the signed changes produced by a batch of readings and publish those that are due."""
        revision = 2 * batch_id
        pending = to_ledger_entries(
            changes,
            self.clock,
            self.due_ms.alias("due_ms"),
            F.lit(None).alias("heard_ms"),
            SIGN,
        )
        if self._stored(revision - 1).exists():
            self._release(revision - 2, "held", revision - 1)
        elif (previous := self._read(revision - 2, "held")) is not None:
            grouped = pending.unionByName(previous).groupBy(
                "alert", "hour", "clock", "due_ms"
            )
            pending = grouped.agg(
                F.max("heard_ms").alias("heard_ms"), F.sum(SIGN).alias(SIGN)
            ).where(F.col(SIGN) != 0)

        def write_revision(staging_dir: Location) -> None:
            self._judged(pending, readings).write.partitionBy("state", SIGN).parquet(
                staging_dir.path
            )
            # Persist empty revisions too, otherwise a flush would publish the previous revision.
            (staging_dir / "_batch").write_text(str(batch_id))

        self.folder.add_once(f"revision={revision}", write_revision)
        self._release(revision, "due", revision)

    def flush(self) -> None:
        """Publish all pending changes. Call this when no more readings are expected for now."""
        for latest in self.folder.numbers("revision")[-1:]:
            self.folder.add_once(
                f"revision={latest | 1}", lambda marker: marker.write_text("flushed")
            )
            self._release(latest & ~1, "held", latest | 1)

    def _judged(self, pending: DataFrame, readings: DataFrame) -> DataFrame:
        max_arrival = F.max(F.unix_millis("received_at"))
        max_times = readings.groupBy(self.clock).agg(
            F.max(self.time).alias("now_ms"), max_arrival.alias("arrival_ms")
        )
        joined = pending.join(max_times, "clock", "left").withColumn(
            "heard_ms", F.coalesce("arrival_ms", "heard_ms")
        )
        is_idle = (
            readings.agg(max_arrival).scalar() - F.col("heard_ms") > self.patience_ms
        )
        state = F.when(
            is_true((F.col("now_ms") >= F.col("due_ms")) | is_idle), "due"
        ).otherwise("held")
        return joined.withColumn("state", state).drop("now_ms", "arrival_ms")

    def _stored(self, revision: int) -> Location:
        return self.folder / f"revision={revision}"

    def _read(self, revision: int, state: str) -> DataFrame | None:
        state_dir = self._stored(revision) / f"state={state}"
        return (
            self.ledger.spark.read.schema(f"{_PENDING_SCHEMA}, {SIGN} INT").parquet(
                state_dir.path
            )
            if state_dir.exists()
            else None
        )

    def _release(self, source_revision: int, state: str, ledger_revision: int) -> None:
        if (changes := self._read(source_revision, state)) is None:
            return

        def explode_entries(sign: int) -> DataFrame:
            return changes.select(
                F.explode(F.array_repeat("alert", sign * F.col(SIGN))).alias("alert"),
                "hour",
            )

        retraction_partitions = (
            self._stored(source_revision) / f"state={state}"
        ).names(f"{SIGN}=-*")
        self.ledger.amend(
            explode_entries(1),
            explode_entries(-1) if retraction_partitions else None,
            ledger_revision,
        )
