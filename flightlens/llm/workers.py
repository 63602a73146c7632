"""Run NumPy and Arrow code over a text column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.rows import or_empty

# Processing a slice uses tens of times its size in memory, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 512 * 1024

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 512


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(or_empty(text))


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of at most ``slice_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the sanitized text and any additional ``cols``."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        slices = iter_batch_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    # Marking the UDF nondeterministic stops the optimizer from duplicating it in every filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text), *cols
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Broadcast ``source`` (plain data of bounded size) and return a lazy getter for ``build(source)``.

    Python workers reuse broadcast values across tasks, so each worker builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), values
    )


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
