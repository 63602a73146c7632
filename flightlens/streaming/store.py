"""Main streaming application: maintain the keyed result tables from a single live feed."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.columns import any_of
from flightlens.plans.shaping import run_concurrently
from flightlens.schemas import SAMPLE_ID
from flightlens.sinks.external import ExternalStore
from flightlens.sinks.results import (
    FROM_FEED,
    RESULT_TABLES,
    ResultTable,
    union_result_tables,
)
from flightlens.sinks.tables import KeyedTable
from flightlens.streaming.history import Output, SpanHistory
from flightlens.streaming.job import ReadingsJob


def store_readings(table: KeyedTable, spec: ResultTable, readings: DataFrame) -> None:
    """Upsert individual feed readings into a table, keeping the row with the highest ``seq`` per key."""
    table.upsert(
        spec.candidates(spec.derived(readings)), [FROM_FEED, "seq"], spec.columns
    )


class ResultStore(ReadingsJob):
    """Maintain the result tables (all six by default), each in an output subdirectory named after it.

    Per-reading tables are upserted directly from the batch. Peaks and attitude pairs depend on
    neighbouring readings, so they share one history and are recomputed when late lines arrive. If ``mirror``
    is set, each batch's rows are also written to an external key-value store; retracted peaks get a null value.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        tables: Sequence[ResultTable] = RESULT_TABLES,
        mirror: ExternalStore | None = None,
    ):
        super().__init__(
            spark, output, [measure for spec in tables for measure in spec.measures]
        )
        self.tables = {
            spec: KeyedTable(
                spark,
                self.path(spec.name),
                mirror=mirror and partial(mirror.write, spec.name),
            )
            for spec in tables
        }
        self.windowed = [spec for spec in tables if spec.span_ms]
        outputs = [
            Output(
                derived,
                {
                    self.tables[spec]: spec.rows
                    for spec in self.windowed
                    if spec.derive is derive
                },
            )
            for derive, derived in {
                spec.derive: spec.derived for spec in self.windowed
            }.items()
        ]
        span_ms = math.lcm(*(spec.span_ms for spec in self.windowed))
        self.history = SpanHistory(spark, self.path("readings"), outputs, span_ms)

    def write_readings(self, readings: DataFrame, batch_id: int) -> None:
        per_reading_specs = [spec for spec in self.tables if not spec.span_ms]
        write_tasks = [
            partial(store_readings, self.tables[spec], spec, readings)
            for spec in per_reading_specs
        ]
        if self.windowed:
            measure_cols = sorted(
                {measure.message for spec in self.windowed for measure in spec.measures}
            )
            history_df = readings.where(
                any_of(F.col(name).isNotNull() for name in measure_cols)
            ).select(*SAMPLE_ID, *measure_cols)
            write_tasks.insert(0, partial(self.history.add, history_df, batch_id))
        run_concurrently(self.spark, write_tasks)

    def read(self, table: ResultTable) -> DataFrame:
        """Read one result table with its table-specific column names."""
        return self.tables[table].read()

    def result(self) -> DataFrame:
        return union_result_tables({spec: self.read(spec) for spec in self.tables})
