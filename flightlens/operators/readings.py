"""Parse raw lines into readings and flag invalid lines in one pass. Supports batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import all_of, any_of, built_once, let
from flightlens.operators.decode import DecodeLevel, decode_lines, may_be_message_type
from flightlens.operators.measures import Measure
from flightlens.plans.shaping import with_column_evaluated_once
from flightlens.schemas import SAMPLE_ID

OUT_OF_RANGE = "out_of_range"


@built_once
def _classify_line(measures: tuple[Measure, ...], strict_types: bool) -> Column:
    """Build a decoded line's output struct, or return null if it has neither a reading nor a reject reason."""

    def build_result(readings: Column) -> Column:
        checks = {
            measure.message: measure.accepts(readings[measure.message])
            for measure in measures
        }
        is_accepted = any_of(checks.values())
        is_complete = any_of(readings[name].isNotNull() for name in checks)
        result = F.struct(
            F.coalesce(
                *(F.col("_usual")[name]["ts_ms"] for name in checks), "ts_ms"
            ).alias("ts_ms"),
            *(
                F.when(is_valid, readings[name]).alias(name)
                for name, is_valid in checks.items()
            ),
            F.when(
                ~is_accepted, F.coalesce("reject_reason", F.lit(OUT_OF_RANGE))
            ).alias("reject_reason"),
            F.when(~is_accepted, F.col("line")).alias("line"),
        )
        return F.when(is_complete | F.col("reject_reason").isNotNull(), result)

    def get_reading(measure: Measure) -> Column:
        decoded = measure.reading(strict_types=strict_types)
        return F.coalesce(F.col("_usual")[measure.message]["reading"], decoded).alias(
            measure.message
        )

    return let(F.struct(*map(get_reading, measures)), build_result)


def read_lines(
    lines: DataFrame, measures: Sequence[Measure], *, strict_types: bool = False
) -> DataFrame:
    """Parse lines into readings and rejected records, in a form compact enough to cache.

    Each measure gets a struct column named after its message, which is null in all other rows. Lines that
    are malformed or have an out-of-range angle get a ``reject_reason`` instead, and only they keep their raw
    text. A line is decoded only if the ``Measure.usual_reading`` fast path returns null for every measure.
    """
    message_names = [measure.message for measure in measures]
    fast_path_cols = (
        measure.usual_reading(strict_types=strict_types).alias(measure.message)
        for measure in measures
    )
    needs_decoding = all_of(F.col("_usual")[name].isNull() for name in message_names)
    fast_path_df = with_column_evaluated_once(
        lines, "_usual", F.struct(*fast_path_cols)
    ).withColumn("line", F.when(needs_decoding, F.col("line")))
    decoded_df = decode_lines(
        fast_path_df, detail=DecodeLevel.VALUES, only=message_names
    )
    classified_df = with_column_evaluated_once(
        decoded_df, "_verdict", _classify_line(tuple(measures), strict_types)
    )
    return classified_df.where(F.col("_verdict").isNotNull()).select(
        *lines.drop("line").columns, "_verdict.*"
    )


def accepted_readings(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid readings from the output of ``read_lines``."""
    return parsed_lines.where(F.col("reject_reason").isNull()).drop(
        "reject_reason", "line"
    )


def select_series(readings: DataFrame, measure: Measure, *extra_cols: str) -> DataFrame:
    """Select one measure's series from mixed readings, along with any ``extra_cols``."""
    reading = F.col(f"`{measure.message}`")
    values = (reading[column].alias(column) for column in measure.columns)
    return readings.where(reading.isNotNull()).select(*SAMPLE_ID, *values, *extra_cols)


def read_series(
    lines: DataFrame, measure: Measure, *, strict_types: bool = False
) -> DataFrame:
    """Extract one measure's series from raw lines, like ``measures.extract`` without a separate decode step."""
    candidates_df = lines.where(may_be_message_type([measure.message]))
    return select_series(
        read_lines(candidates_df, [measure], strict_types=strict_types), measure
    )
