"""Deduplicate passages using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", 2016) is computed over each text, and a chunk starts wherever
the hash is the minimum within a radius. Boundaries depend only on nearby bytes, so they shift with the
text after an insertion, and a copied passage yields the same chunks as the original except at its edges.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import DOCUMENT_KEY, wrap_with_document_key, unwrap_rows
from flightlens.llm.spans import remove_spans, merge_adjacent_spans, total_length
from flightlens.llm.words import GOLDEN_GAMMA, mix64, segment_ids
from flightlens.llm.workers import (
    list_array,
    apply_text_udf,
    segment_positions,
    to_utf8_buffers,
)
from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize

# Chunk length averages about twice the radius and is always under six times the radius.
RADIUS_BYTES = 20

# A 50-word passage is about 300 bytes, of which about 60 (rarely over 150) go unmatched at its two edges.
MIN_SPAN_BYTES = 128

# One random number per byte value. With a 16-bit hash, a byte is shifted out after 16 steps.
GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 48).astype(
    np.uint16
)
GEAR_WINDOW = 16

# Score penalties for a boundary inside a word or inside a multi-byte character.
INSIDE_WORD, INSIDE_CHARACTER = 1 << 16, 1 << 17

CHUNKS_SCHEMA = "array<struct<start: int, stop: int, digest: long, is_echo: boolean>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window on each pass."""
    hashes, window = GEAR_TABLE[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    window = 1
    while window < width:
        step = min(window, width - window)
        values = np.minimum(values[:-step], values[step:])
        window = window + step
    return values


def _find_forced_boundaries(
    boundaries: np.ndarray, scores: np.ndarray, radius: int
) -> np.ndarray:
    """Pick the best split every few radii in oversized chunks, where periodic text has no strict local minimum."""
    step = 3 * radius
    n_splits = np.maximum(np.diff(boundaries) // step - 1, 0)
    window_starts = (
        np.repeat(boundaries[:-1], n_splits) + (segment_positions(n_splits) + 1) * step
    )
    return window_starts + scores[window_starts[:, None] + np.arange(radius)].argmin(
        axis=1
    )


def _find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the byte offsets of chunk boundaries in a buffer of concatenated texts, preferring word starts."""
    # Pad with spaces so each text's boundaries are independent of its neighbors in the batch.
    pad_idx = np.repeat(text_offsets, radius + GEAR_WINDOW)
    padded = np.insert(data, pad_idx, ord(" "))
    in_text = np.insert(np.ones(len(data), bool), pad_idx, False)[1:]
    scores = gear_hashes(padded[:-1]).astype(np.int32)
    scores += (padded[:-1] > ord(" ")) * np.int32(INSIDE_WORD)
    scores[((padded[1:] & 0xC0) == 0x80) | ~in_text] = INSIDE_CHARACTER
    minima = _sliding_minima(scores, radius)
    center_scores = scores[radius:-radius]
    is_local_min = (center_scores < minima[: -radius - 1]) & (
        center_scores <= minima[radius + 1 :]
    )
    boundaries = np.union1d(
        np.flatnonzero(is_local_min[in_text[radius:-radius]]), text_offsets
    )
    return np.union1d(
        boundaries, _find_forced_boundaries(boundaries, scores[in_text], radius)
    )


def gear_chunks(text: Column | str, radius: int = RADIUS_BYTES) -> Column:
    """Chunk a text and return each chunk's byte offsets, digest and whether it occurs earlier in the same text."""

    def chunk_texts(texts: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_buffers(texts)
        bounds = _find_chunk_boundaries(data, text_offsets, radius)
        n_chunks = np.diff(np.searchsorted(bounds, text_offsets))
        content = data.tobytes()
        digests = np.array(
            [
                xxhash.xxh3_64_intdigest(content[a:b])
                for a, b in pairwise(bounds.tolist())
            ],
            np.uint64,
        )
        text_indices = segment_ids(n_chunks)
        fields = {
            "start": (bounds[:-1] - text_offsets[text_indices]).astype(np.int32),
            "stop": (bounds[1:] - text_offsets[text_indices]).astype(np.int32),
            "digest": digests.view(np.int64),
            "is_echo": pd.Series(
                digests + text_indices.astype(np.uint64) * GOLDEN_GAMMA
            )
            .duplicated()
            .to_numpy(),
        }
        return list_array(
            n_chunks, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    return apply_text_udf(chunk_texts, CHUNKS_SCHEMA, text)


def remove_repeated_passages(
    docs: DataFrame, min_span_bytes: int = MIN_SPAN_BYTES, radius: int = RADIUS_BYTES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from ``text``.

    A chunk is a duplicate if its digest occurs in a document with a lower ``doc_id`` or earlier in the same
    text. Consecutive duplicates are removed only if they total at least ``min_span_bytes``, which preserves
    common phrases. Adds ``removed_spans`` (byte offsets in the original), ``n_removed_bytes``,
    ``n_repeated_bytes`` and ``has_repeats``. The last two also count a passage's retained first occurrence.

    Rows with the same ``doc_id``, including null, are not deduplicated against each other. Null text stays
    null, and characters are never split. Only digests and offsets are shuffled by content; texts are
    shuffled once, by ID.
    """
    keyed_docs = wrap_with_document_key(docs)
    chunked = keyed_docs.select(
        *DOCUMENT_KEY, gear_chunks("row.text", radius).alias("chunks")
    )
    chunks = chunked.select(*DOCUMENT_KEY, F.inline("chunks"))
    digest_stats = chunks.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_rows")
    )
    repeated_digests = materialize(digest_stats.where(F.col("n_rows") > 1), "chunks")

    is_duplicate = (F.col("is_echo") | (F.col("rank") > F.col("first"))).alias(
        "is_copy"
    )
    doc_chunks = F.sort_array(
        F.collect_set(F.struct("start", "stop", is_duplicate))
    ).alias("own")

    def merge_into_passages(spans: Column) -> Column:
        return F.filter(
            merge_adjacent_spans(spans),
            lambda span: span.stop - span.start >= min_span_bytes,
        )

    repeats_by_doc = (
        counted_join(chunks, repeated_digests, ["digest"])
        .groupBy(*DOCUMENT_KEY)
        .agg(doc_chunks)
    )
    passages_by_doc = repeats_by_doc.select(
        *DOCUMENT_KEY,
        merge_into_passages(F.filter("own", lambda chunk: chunk.is_copy)).alias(
            "removed"
        ),
        total_length(merge_into_passages(F.col("own"))).alias("n_repeated"),
    )
    removed_spans = F.coalesce("removed", F.array())
    n_repeated = F.coalesce("n_repeated", F.lit(0))
    return unwrap_rows(
        keyed_docs.join(passages_by_doc, DOCUMENT_KEY, "left"),
        text=remove_spans(F.col("row.text"), removed_spans),
        removed_spans=removed_spans,
        n_removed_bytes=total_length(removed_spans),
        n_repeated_bytes=n_repeated,
        has_repeats=n_repeated > 0,
    )
