"""Deduplicate multi-line chunks across the corpus, using DataFrame functions only.

Lines are grouped by content-defined chunking, so boundaries depend only on nearby lines. A block pasted
into another document at any line number is therefore split at the same boundaries, except at its edges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import let
from flightlens.llm.rows import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    or_empty,
    unwrap_rows,
)
from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize

MAX_CHUNK_LINES = 8


def _find_chunk_boundaries(hashes: Column) -> Column:
    """Return the zero-based start line of each chunk, followed by the line count.

    The rolling hash covers each pair of adjacent lines. A boundary is placed at a local minimum: a hash
    lower than the previous one and no higher than the next. This happens at every third position on
    average and never at two in a row. The first and last lines are never split off on their own.
    """

    def rolling_hash(index: Column) -> Column:
        previous = F.get(hashes, index - 1)
        return (
            F.shiftleft(previous, 1)
            .bitwiseOR(F.shiftrightunsigned(previous, 63))
            .bitwiseXOR(F.get(hashes, index))
        )

    def is_boundary(index: Column) -> Column:
        is_minimum = (rolling_hash(index) < rolling_hash(index - 1)) & (
            rolling_hash(index) <= rolling_hash(index + 1)
        )
        return (index == 0) | (index == F.size(hashes)) | is_minimum

    return F.filter(F.sequence(F.lit(0), F.size(hashes)), is_boundary)


def _map_spans(boundaries: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, stop)`` to each pair of consecutive boundaries."""
    return let(
        boundaries,
        lambda xs: F.zip_with(
            F.slice(xs, 1, F.size(xs) - 1), F.slice(xs, 2, F.size(xs) - 1), func
        ),
    )


def line_chunks(text: Column | str, max_lines: int = MAX_CHUNK_LINES) -> Column:
    """Split a text into chunks of two or more lines. Joining them with newlines restores the text.

    A span without a boundary, such as one line repeated many times, is split every ``max_lines`` lines,
    and a single leftover line stays with the preceding chunk. A single-line text is one chunk.
    """
    if max_lines < 2:
        raise ValueError("a chunk has at least two lines")

    def build_chunks(lines: Column) -> Column:
        def split_span(start: Column, stop: Column) -> Column:
            return F.sequence(start, F.greatest(start, stop - 2), F.lit(max_lines))

        boundaries = let(
            F.transform(lines, lambda line: F.xxhash64(line)), _find_chunk_boundaries
        )
        offsets = F.concat(
            F.flatten(_map_spans(boundaries, split_span)), F.array(F.size(lines))
        )
        return _map_spans(
            offsets,
            lambda start, stop: F.concat_ws(
                "\n", F.slice(lines, start + 1, stop - start)
            ),
        )

    return let(F.split(or_empty(text), "\n"), build_chunks)


def _digest(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _count_lines(text: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _drop_duplicate_chunks(chunks: Column, candidates: Column) -> Column:
    """Remove the candidate chunks that are byte-identical to their originals."""
    duplicates = F.filter(
        candidates,
        lambda candidate: F.get(chunks, candidate.place) == candidate.original,
    )
    boundaries = F.concat(
        F.array(F.lit(-1)), F.sort_array(duplicates.place), F.array(F.size(chunks))
    )
    return F.flatten(
        _map_spans(
            boundaries, lambda left, right: F.slice(chunks, left + 2, right - left - 1)
        )
    )


def remove_repeated_lines(
    docs: DataFrame, max_lines: int = MAX_CHUNK_LINES
) -> DataFrame:
    """Remove duplicate multi-line chunks from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Keeps the first occurrence in the corpus, ordered by ``doc_id`` and then position in the text. Rows
    that tie on both, such as duplicate rows, all keep it. Hashes only identify candidates; a chunk is
    removed only if its bytes equal the original's. Whitespace-only chunks and single-line texts are
    always kept. A text with every line removed becomes empty. Null stays null and, like the empty
    string, counts as one line.
    """
    rows = wrap_with_document_key(docs)
    chunks = (
        rows.select(
            *DOCUMENT_KEY,
            F.posexplode(line_chunks("row.text", max_lines)).alias("place", "chunk")
        )
        .where(
            F.col("chunk").contains("\n") & (F.btrim("chunk", F.lit(" \t\r\n")) != "")
        )
        .withColumn("digest", _digest(F.col("chunk")))
    )
    position = F.struct("rank", "place")
    chunk_stats = chunks.groupBy("digest", F.col("chunk").alias("original")).agg(
        F.min(position).alias("first"), F.count("*").alias("n_rows")
    )
    repeated = materialize(chunk_stats.where(F.col("n_rows") > 1), "line-chunks")
    matches = counted_join(chunks.drop("chunk"), repeated, ["digest"]).where(
        position != F.col("first")
    )
    candidates = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("place", "original")).alias("suspects")
    )

    deduped_chunks = let(
        line_chunks("row.text", max_lines),
        lambda xs: _drop_duplicate_chunks(xs, F.col("suspects")),
    )
    deduped_rows = rows.join(candidates, DOCUMENT_KEY, "left").select(
        "row",
        F.when(F.col("suspects").isNotNull(), deduped_chunks).alias("left"),
        _count_lines(or_empty("row.text")).alias("n_lines"),
    )
    is_unchanged = F.col("left").isNull()
    deduped_text = F.concat_ws("\n", "left")
    n_kept = (
        F.when(is_unchanged, F.col("n_lines"))
        .when(F.size("left") == 0, 0)
        .otherwise(_count_lines(deduped_text))
    )
    return unwrap_rows(
        deduped_rows,
        text=F.when(is_unchanged, F.col("row.text")).otherwise(deduped_text),
        n_lines=F.col("n_lines"),
        n_removed_lines=F.col("n_lines") - n_kept,
    )
