"""A size-bounded Bloom filter of 64-bit hashes, built with a distributed aggregation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.words import mix64
from flightlens.llm.workers import list_array

# With one 64-bit cell per hash, this gives a false positive rate of about 4 in 100 million.
N_PROBES = 8
CELL_BYTES = 8
MAX_FILTER_BYTES = 64 * 1024 * 1024


def _probe_bit_positions(hashes: np.ndarray, probe: int, n_cells: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(probe)) % np.uint64(64 * n_cells)).view(np.int64)


def build_bloom_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build the filter's cells from a materialized hash column. False positives increase if capped by ``max_bytes``."""
    n_cells = max(min(hashes.count(), max_bytes // CELL_BYTES), 1)

    @F.arrow_udf("array<long>")
    def compute_bit_positions(batch: pa.Array) -> pa.Array:
        bits = [
            _probe_bit_positions(batch.to_numpy().view(np.uint64), probe, n_cells)
            for probe in range(N_PROBES)
        ]
        return list_array(np.full(len(batch), N_PROBES), np.column_stack(bits).ravel())

    bits = hashes.select(
        F.explode(compute_bit_positions(hashes.columns[0])).alias("bit")
    )
    masks = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    cell_indices, values = masks.toArrow().columns
    cells = np.zeros(n_cells, np.int64)
    cells[cell_indices.to_numpy()] = values.to_numpy()
    return cells


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter. There are no false negatives."""
    indices = np.arange(len(hashes))
    for probe in range(N_PROBES):
        bits = _probe_bit_positions(hashes[indices], probe, len(cells))
        indices = indices[((cells[bits >> 6] >> (bits & 63)) & 1) == 1]
    return indices
