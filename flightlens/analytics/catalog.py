"""Profile the feed's actual contents against its declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import let
from flightlens.functions.totals import (
    MergeableAggregate,
    merge_partial_aggregates,
    build_row_aggregates,
    row_count,
)
from flightlens.functions.values import FRACTION, INTEGER, OTHER, TEXT, kind_of
from flightlens.operators.decode import DecodeLevel, decode_lines, may_be_message_type
from flightlens.operators.measures import CORE_MEASURES, Measure
from flightlens.plans.shaping import with_column_evaluated_once


def message_catalog(messages: DataFrame) -> DataFrame:
    """List each message type's fields with their declared types and counts of the observed value kinds."""

    def describe_field(field: Column) -> Column:
        return F.struct(
            field["name"].alias("field_name"),
            field["type"].alias("declared_type"),
            field["unit"].alias("unit"),
            F.transform(field["values"], lambda item: kind_of(item["value"])).alias(
                "kinds"
            ),
        )

    def count_kind(kind: str) -> MergeableAggregate:
        return MergeableAggregate(
            F.sum, F.size("kinds") - F.size(F.array_remove("kinds", kind))
        )

    group_keys = ["message", "field_name", "declared_type", "unit"]
    counts = {
        "n_fields": row_count(),
        "max_values": MergeableAggregate(F.max, F.size("kinds")),
        **{f"n_{kind}": count_kind(kind) for kind in (INTEGER, FRACTION, TEXT, OTHER)},
    }
    time_bounds = {
        "first_ms": MergeableAggregate(F.min, "ts_ms"),
        "last_ms": MergeableAggregate(F.max, "ts_ms"),
    }
    return (
        messages.select(
            "message",
            "drone_id",
            "ts_ms",
            F.inline(F.transform("fields", describe_field)),
        )
        .groupBy(*group_keys, "drone_id")
        .agg(*build_row_aggregates(counts), *build_row_aggregates(time_bounds))
        .groupBy(*group_keys)
        .agg(
            *merge_partial_aggregates(counts),
            F.count("*").alias("n_drones"),
            *merge_partial_aggregates(time_bounds),
        )
    )


def extraction_yield(
    lines: DataFrame, measures: Sequence[Measure] = CORE_MEASURES
) -> DataFrame:
    """Count messages and extracted readings per drone and measure, with and without ``strict_types``."""

    def build_outcome(measure: Measure) -> Column:
        def validate_reading(reading: Column) -> Column:
            return F.struct(
                measure.accepts(reading).alias("lenient"),
                (reading.isNotNull() & ~measure.accepts(reading)).alias("out_of_range"),
                let(measure.reading(strict_types=True), measure.accepts).alias(
                    "strict"
                ),
            )

        return F.when(
            F.col("message") == measure.message,
            let(measure.reading(), validate_reading),
        )

    # Fast path: a line that yields a usual_reading under strict types passes every check, so skip decoding it.
    message_types = [measure.message for measure in measures]
    fast_path_type = F.coalesce(
        *(
            F.when(m.usual_reading(strict_types=True).isNotNull(), m.message)
            for m in measures
        )
    )
    is_fast_path = F.col("flawless").isNotNull()
    candidates = with_column_evaluated_once(
        lines.where(may_be_message_type(message_types)), "flawless", fast_path_type
    )
    decoded = decode_lines(
        candidates.withColumn("line", F.when(~is_fast_path, F.col("line"))),
        detail=DecodeLevel.VALUES,
    )
    return (
        with_column_evaluated_once(
            decoded, "outcome", F.coalesce(*map(build_outcome, measures))
        )
        .where(is_fast_path | F.col("outcome").isNotNull())
        .groupBy("drone_id", F.coalesce("flawless", "message").alias("message"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_fast_path | F.col("outcome.lenient")).alias("n_readings"),
            F.count_if("outcome.out_of_range").alias("n_out_of_range"),
            F.count_if(is_fast_path | F.col("outcome.strict")).alias("n_strict"),
        )
    )
