"""Pack tokenized documents into training sequences with little padding and no unnecessary truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A sequence holds at most two pieces larger than a third of its capacity, so those are
paired first; smaller pieces then fill the remaining space using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import wrap_rows, unwrap_rows
from flightlens.llm.tokenizing import Encoder
from flightlens.llm.workers import (
    list_array,
    segment_offsets,
    apply_text_udf,
    segment_positions,
)
from flightlens.plans.staging import materialize

CAPACITY = 2048
ID_BYTES = 4

# Packing a shard independently wastes less than one sequence, and this size gives enough pieces of each length to pair.
SHARD_PIECES = 100_000

# Large slices reduce repeated lookups in an encoder that caches words.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024


def cut_into_pieces(
    docs: DataFrame, encode: Encoder, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces one piece containing only the
    EOS token. Document IDs are passed through, so they may be null or duplicated.
    """

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = encode(texts)
        lengths = np.diff(encoded.offsets.to_numpy())
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
        ).astype("<u4", copy=False)
        n_pieces = lengths // capacity + 1
        starts = (
            np.repeat(segment_offsets(lengths + 1)[:-1], n_pieces)
            + segment_positions(n_pieces) * capacity
        )
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(ids)) * ID_BYTES),
            pa.py_buffer(ids),
        ]
        return list_array(
            n_pieces,
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        )

    pieces = apply_text_udf(
        encode_and_split, "array<binary>", "text", slice_bytes=ENCODING_SLICE_BYTES
    )
    exploded = docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    return exploded.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


class _SizeIndex:
    """An index of item IDs by size, with logarithmic-time lookup."""

    def __init__(self):
        self._sizes, self._things = [], defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item)

    def take_largest(self, max_size: int) -> int | None:
        return self._take(bisect_right(self._sizes, max_size) - 1)

    def take_smallest(self, min_size: int) -> int | None:
        return self._take(bisect_left(self._sizes, min_size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._things[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()


def match_and_fill(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items into bins and return each item's bin ID and offset within that bin.

    The largest remaining item above a third of the capacity opens a bin and is paired with the largest
    other such item that fits. Smaller items are then placed using best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None = None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    large_items = _SizeIndex()
    small_items = []
    bins_by_free_space = _SizeIndex()
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.add(length, item)
        else:
            small_items.append(item)
    while (item := large_items.take_largest(capacity)) is not None:
        new_bin = assign_to_bin(item)
        if (
            paired_item := large_items.take_largest(capacity - bin_loads[new_bin])
        ) is not None:
            assign_to_bin(paired_item, new_bin)
        bins_by_free_space.add(capacity - bin_loads[new_bin], new_bin)
    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        best_bin = assign_to_bin(item, bins_by_free_space.take_smallest(lengths[item]))
        bins_by_free_space.add(capacity - bin_loads[best_bin], best_bin)
    return bins, offsets


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that sequences are contiguous and within capacity.

    Pieces are distributed evenly into shards of about ``shard_pieces``, regardless of IDs or content,
    and one task packs each shard using only the lengths. Ties in length are broken by storage order.
    Raises ``ValueError`` if a ``length`` is null, negative or greater than the capacity.
    """
    staged = materialize(
        wrap_rows(pieces).withColumn("serial", F.monotonically_increasing_id()),
        "pieces",
    )
    lengths = staged.select("serial", "row.length")
    n_pieces, n_valid = lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(0, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 0 and {capacity}"
        )
    n_shards = n_pieces // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("serial")
        bins, offsets = match_and_fill(shard["length"].to_numpy().tolist(), capacity)
        sequence_ids = np.array(bins, np.int64) * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "serial": shard["serial"],
                "sequence_id": sequence_ids,
                "offset": np.array(offsets, np.int64),
            }
        )

    shards = lengths.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(n_shards))
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "serial long, sequence_id long, offset long"
    )
    return unwrap_rows(
        staged.join(assignments, "serial"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, its ``doc_ids`` and their start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
