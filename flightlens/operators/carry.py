"""Propagate recurrence state across each drone's time slices.

A recurrence that cannot be expressed as a window function runs in three steps. Each slice is
summarised by how its final state depends on its initial state; this module scans those summaries to
find each slice's actual initial state; and the slices are then evaluated in parallel. Only the scan is
sequential, and it processes one small row per slice.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.operators.slices import SLICE

Step = Callable[[Any, dict], tuple[dict, Any]]


def propagate_slice_state(
    summaries: DataFrame, step: Step, state_ddl: str
) -> DataFrame:
    """Return the initial state of each drone and slice, with the columns defined by ``state_ddl``.

    ``step(state, summary)`` returns those column values and the slice's final state. The state is
    None for each drone's first slice.
    """
    schema = StructType(
        [*summaries.select("drone_id", SLICE).schema, *StructType.fromDDL(state_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drone_id = state = None
        for batch in batches:
            initial_states = []
            for summary in batch.to_pylist():
                if summary["drone_id"] != drone_id:
                    drone_id, state = summary["drone_id"], None
                values, state = step(state, summary)
                initial_states.append(
                    {"drone_id": drone_id, SLICE: summary[SLICE], **values}
                )
            yield pa.RecordBatch.from_pylist(initial_states, arrow_schema)

    return (
        summaries.repartition("drone_id")
        .sortWithinPartitions("drone_id", SLICE)
        .mapInArrow(scan_partition, schema)
    )
