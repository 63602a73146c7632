"""Backfill a result table from recorded logs, which contain messages missing from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.readings import read_series
from flightlens.operators.series import latest_per_key
from flightlens.sinks.results import ACTUAL_ATTITUDE, FROM_LOGS, KEY, ResultTable
from flightlens.sinks.tables import KeyedTable
from flightlens.sources.logs import log_lines


def merge_logs(
    table: KeyedTable, logs: DataFrame, table_spec: ResultTable = ACTUAL_ATTITUDE
) -> None:
    """Upsert log readings into a table of unaggregated readings. No rows are deleted.

    Log readings take precedence over the live feed; among logs, the latest upload wins, then the last line.
    This precedence is stored with each row, so merges are idempotent and order-independent.
    """
    if table_spec.span_ms:
        raise ValueError(
            f"{table_spec.name} is derived from many readings and cannot be repaired row by row"
        )
    (measure,) = table_spec.measures
    lines = log_lines(logs.where(F.col("drone_id").isNotNull())).withColumn(
        "seq", F.struct("log_id", "line_no")
    )
    readings = read_series(lines, measure).withColumnRenamed("ts_ms", "event_time")
    table.upsert(
        latest_per_key(readings, KEY),
        [FROM_LOGS, "seq.log_id", "seq.line_no"],
        table_spec.columns,
    )


def with_outcomes(
    table: KeyedTable, table_spec: ResultTable = ACTUAL_ATTITUDE
) -> DataFrame:
    """Return the table with each row's backfill ``outcome``: inserted, updated or kept."""
    values = F.struct(*table_spec.values)
    feed_rows = table.read(before=[FROM_LOGS]).select(*KEY, values.alias("fed"))
    outcome = (
        F.when(F.col("fed").isNull(), "inserted")
        .when(F.col("fed") == values, "kept")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(feed_rows, list(KEY), "left")
        .select(*table_spec.columns, outcome.alias("outcome"))
    )
