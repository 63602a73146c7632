"""Column expressions for document spans: sorted, disjoint structs with a ``start`` and an exclusive ``stop``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import let
from flightlens.llm.workers import sanitize_text


def merge_adjacent_spans(spans: Column) -> Column:
    """Merge consecutive spans where one starts exactly where the previous one stops."""

    def merge(span_array: Column) -> Column:
        run_starts = F.filter(
            span_array,
            lambda span, i: ~F.get(span_array, i - 1).stop.eqNullSafe(span.start),
        )
        run_ends = F.filter(
            span_array,
            lambda span, i: ~F.get(span_array, i + 1).start.eqNullSafe(span.stop),
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
        )

    return let(spans, merge)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove spans, given as byte offsets into the sanitized UTF-8 text. Text with no spans is unchanged."""

    def concat_remaining(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans.stop)
        stops = F.concat(spans.start, F.array(F.octet_length(data)))
        return F.concat_ws(
            "",
            F.zip_with(
                starts,
                stops,
                lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
            ),
        )

    return F.when(
        F.size(spans) > 0, let(sanitize_text(text).cast("binary"), concat_remaining)
    ).otherwise(text)
