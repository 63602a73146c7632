"""Text sinks that write one line per alert, for operators and for tools that tail files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import HOUR_MS, floor_to, iso_utc
from flightlens.functions.columns import built_once
from flightlens.plans.shaping import union_all
from flightlens.sinks.files import Location
from flightlens.sinks.stretches import compute_scan_ranges
from flightlens.sinks.tables import rebalance_for_write

DETECTED = "BUMP DETECTED"
WITHDRAWN = "BUMP WITHDRAWN"


@built_once
def alert_line(value: str = "axis_accel") -> Column:
    """Format an alert as ``<drone> @ <UTC time>:<TAB>BUMP DETECTED:<TAB><value>``. The value round-trips exactly."""
    return F.format_string(
        f"%s @ %s:\t{DETECTED}:\t%s",
        "drone_id",
        iso_utc("ts_ms"),
        F.col(value).cast("string"),
    )


def to_ledger_entries(alerts: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert alerts to ledger entries: the formatted line (``alert``) and the start of its ``hour``."""
    hour = F.coalesce(floor_to("ts_ms", HOUR_MS), F.lit(0)).alias("hour")
    return alerts.select(alert_line().alias("alert"), hour, *extra_columns)


def _read_lines(spark: SparkSession, folders: list[Location]) -> DataFrame:
    """Read the alert lines under ``folders``, parsing ``hour`` from each file path."""
    if not folders:
        return spark.range(0).select(
            F.lit("").alias("alert"), F.col("id").alias("hour")
        )
    hour = F.regexp_extract(
        "_metadata.file_path", r"/hour=(-?\d+)/batch=\d+/[^/]*$", 1
    ).try_cast("long")
    lines = spark.read.text(
        [folder.path for folder in folders], recursiveFileLookup=True
    )
    return lines.select(F.col("value").alias("alert"), hour.alias("hour"))


class AlertFeed:
    """An append-only alert log with one subdirectory of text files per non-empty batch.

    With ``console``, each line is also printed in full after it is written, and again if its batch is retried.
    """

    def __init__(self, spark: SparkSession, path: str, console: bool = False):
        self.spark = spark
        self.folder = Location(spark, path)
        self.console = console

    def batches(self) -> list[int]:
        """Return the sorted IDs of the batches that wrote lines."""
        return self.folder.numbers("batch")

    def publish(self, alerts: DataFrame, batch_id: int) -> None:
        """Write one line per alert, skipping the write if the batch already exists."""
        lines = rebalance_for_write(alerts.select(alert_line()))
        self.folder.add_once(
            f"batch={batch_id}", lambda tmp: lines.write.text(tmp.path)
        )
        self.show(batch_id)

    def show(self, batch_id: int) -> None:
        """Print a batch's lines if ``console`` is enabled, fetching one partition at a time."""
        if self.console and (batch_dir := self.folder / f"batch={batch_id}").exists():
            for row in _read_lines(self.spark, [batch_dir]).toLocalIterator():
                print(row.alert, flush=True)

    def lines(self) -> DataFrame:
        """Return all lines written so far in the ``alert`` column."""
        return _read_lines(
            self.spark, [self.folder] if self.folder.exists() else []
        ).select("alert")


class AlertLedger:
    """A text store with exactly one line per active alert, partitioned as ``hour=<start>/batch=<revision>``.

    New alerts are appended. Withdrawing an alert rewrites its hour partition without it and archives the old
    files under ``<path>-revisions``. Tools that tail files should read ``<path>-changes`` instead, a change
    feed in which a withdrawn alert is emitted again with the label ``BUMP WITHDRAWN``.
    """

    def __init__(self, spark: SparkSession, path: str, console: bool = False):
        self.spark = spark
        self.folder = Location(spark, path)
        self.changes = AlertFeed(spark, f"{self.folder.path}-changes", console)
        self._revisions = Location(spark, f"{self.folder.path}-revisions")

    def lines(self) -> DataFrame:
        """Return the lines of all active alerts in the ``alert`` column."""
        return self._entries().select("alert")

    def amend(
        self, raised: DataFrame, withdrawn: DataFrame | None, revision: int
    ) -> None:
        """Add the ``raised`` entries and remove the ``withdrawn`` ones (see ``to_ledger_entries``).

        All files are staged atomically, then moved into place one directory at a time.
        Retrying a staged revision only completes the remaining moves.
        """

        def stage(tmp: Location) -> None:
            rebalance_for_write(
                self._routed(raised, withdrawn), "to"
            ).write.partitionBy("to").text(tmp.path)

        self._revisions.add_once(f"revision={revision}", stage)
        self._deliver(revision)

    def restate(self, alerts: DataFrame) -> None:
        """Replace all active alerts with ``alerts``. Nothing is written if they already match."""
        new = to_ledger_entries(alerts)
        revisions = self._revisions.numbers("revision")
        if not revisions:
            self.amend(new, None, 0)
            return
        self._deliver(revisions[-1])
        old = self._entries()
        self.amend(new.exceptAll(old), old.exceptAll(new), revisions[-1] + 1)

    def _entries(self) -> DataFrame:
        return _read_lines(self.spark, [self.folder] if self.folder.exists() else [])

    def _routed(self, raised: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
        """Return a revision's lines with their staging partition in the ``to`` column."""

        def route_by_hour(entries: DataFrame, prefix: str) -> DataFrame:
            return entries.select(
                "alert",
                F.concat(F.lit(f"{prefix}-"), F.col("hour").cast("string")).alias("to"),
            )

        changes_route = F.lit("changes").alias("to")
        if withdrawn is None:
            return route_by_hour(raised, "new").union(
                raised.select("alert", changes_route)
            )
        hours = [
            scan_range.periods(HOUR_MS)
            for scan_range in compute_scan_ranges(withdrawn, "hour", "hour")
        ]
        stored = _read_lines(
            self.spark,
            [
                self.folder / f"hour={hour}"
                for hour in self.folder.numbers("hour", hours)
            ],
        )
        merged = (
            stored.join(withdrawn, "hour", "left_semi")
            .unionByName(raised)
            .select(*withdrawn.columns)
        )
        withdrawal_line = F.regexp_replace(
            "alert", rf"{DETECTED}(?=:\t[^\t]*\z)", WITHDRAWN
        ).alias("alert")
        changes = (
            raised.select("alert")
            .union(withdrawn.select(withdrawal_line))
            .select("alert", changes_route)
        )
        return union_all(
            [
                route_by_hour(merged.exceptAll(withdrawn), "new"),
                route_by_hour(withdrawn, "withdrawn"),
                changes,
            ]
        )

    def _deliver(self, revision: int) -> None:
        staging_dir = self._revisions / f"revision={revision}"
        batch_name = f"batch={revision}"
        for name in staging_dir.names("to=withdrawn-*"):
            hour_partition = name.replace("to=withdrawn-", "hour=")
            if not (staging_dir / hour_partition).exists():
                (self.folder / hour_partition).make_folder().rename(
                    staging_dir / hour_partition
                )
        for name in staging_dir.names("to=new-*"):
            (staging_dir / name).rename(
                (self.folder / name.replace("to=new-", "hour=")).make_folder()
                / batch_name
            )
        if (changes_dir := staging_dir / "to=changes").exists():
            changes_dir.rename(self.changes.folder.make_folder() / batch_name)
            self.changes.show(revision)
