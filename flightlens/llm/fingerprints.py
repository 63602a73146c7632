"""Bottom-k sketches of documents (Broder, 1997; Cohen and Kaplan, 2007).

A sketch is the ``k`` smallest hashes of a text's distinct word shingles, in ascending order. The smallest
hashes of a union are among those of its inputs, so sketches merge losslessly. The hashes are a uniform sample
of the shingles, which supports similarity estimates, and their density estimates cardinality. Sketches are
exact for texts with fewer than ``k`` shingles. All functions must be called with the same ``k``.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import let
from flightlens.llm.words import SHINGLE_WORDS, shingle_bags
from flightlens.llm.workers import list_array, apply_text_udf, segment_positions

SKETCH_SIZE = 128
HASH_RANGE = 2.0**63


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's bottom-k sketch, ignoring case and spacing. Null or blank text gives an empty sketch."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_words)
        return list_array(
            np.minimum(bags.sizes, k),
            bags.elements[segment_positions(bags.sizes) < k].view(np.int64),
        )

    return apply_text_udf(compute_sketches, "array<long>", text)


def merge(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into a sketch of the union of their shingles."""
    return F.slice(F.sort_array(reduce(F.array_union, sketches)), 1, k)


def merge_sketches_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Return one merged sketch per group. Supports null keys and arbitrarily skewed groups.

    Hashes are deduplicated across the cluster, then each task emits only its ``k`` smallest per group.
    """
    hashes = df.select(
        F.struct(*group_cols).alias("key"), F.explode_outer(column).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).where(F.col("place") <= k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", F.col("hashes").alias(column))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(subset), F.size(superset)), F.lit(1.0))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sets have similarity 1."""
    intersection = F.array_intersect(left, right)
    return let(
        merge(left, right, k=k),
        lambda sample: _size_ratio(F.array_intersect(sample, intersection), sample),
    )


def estimate_containment(inner: Column, outer: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the inner text's shingles found in the outer text, or 1 if the inner is empty.

    Only hashes within the outer sketch's range can be compared. Returns null if the outer text is so
    much larger that no inner hash falls in that range.
    """

    def compute_containment(outer_sketch: Column) -> Column:
        sample = F.filter(
            inner,
            lambda value: (F.size(outer_sketch) < k)
            | (value <= F.get(outer_sketch, k - 1)),
        )
        return F.when(
            (F.size(sample) > 0) | (F.size(inner) == 0),
            _size_ratio(F.array_intersect(sample, outer_sketch), sample),
        )

    return let(outer, compute_containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate shingle cardinality: exact below ``k``, otherwise unbiased with relative error about ``1 / sqrt(k)``."""
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        (k - 1) * HASH_RANGE / (F.get(hashes, k - 1) + 1.0)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.concat_ws(
            "", F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""
    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0),
        lambda x: F.conv(x, 16, 10).cast("long"),
    )
