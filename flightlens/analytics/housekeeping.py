"""Build alarm, link counter and settings histories from flight controller status messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import elapsed, utc_date
from flightlens.functions.columns import deduplicate_array_by_key
from flightlens.functions.totals import row_count
from flightlens.functions.values import as_integer, as_number, as_text
from flightlens.operators.measures import numeric_fields
from flightlens.operators.runs import aggregate_runs
from flightlens.operators.slices import with_previous
from flightlens.plans.joins import may_exceed_group_limit
from flightlens.plans.staging import materialize
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID

# Names, units and limits, as the flight controller sends them.
ALARM_MESSAGE = "SystemAlarms"
ALARM_FIELD = "Alarm"
ALARM_CLEAR = "OK"
COUNTER_MESSAGE = "FlightTelemetryStats"
COUNTER_UNITS = ("bytes", "count")
COUNTER_MAX = 2**32 - 1


def _flat_map_field_values(
    fields: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(field, value)`` to every value of every field and flatten the results in message order."""
    per_field = F.transform(
        fields,
        lambda field: F.transform(field["values"], lambda item: func(field, item)),
    )
    return F.flatten(per_field)


def _explode_reports(
    messages: DataFrame, reports: Column, *extra_cols: str
) -> DataFrame:
    """Explode reports into rows. Large results are materialized so the skew check does not decode them again."""
    reports_df = messages.select(*SAMPLE_ID, *extra_cols, F.inline(reports))
    return (
        materialize(reports_df, "reports")
        if may_exceed_group_limit(reports_df)
        else reports_df
    )


def alarm_intervals(messages: DataFrame) -> DataFrame:
    """Return the intervals in which a drone's subsystem continuously reported the same non-OK state."""

    def build_report(field: Column, item: Column) -> Column:
        return F.struct(
            item["name"].alias("subsystem"), as_text(item["value"]).alias("state")
        )

    def is_same_flight(previous: Column, current: Column) -> Column:
        return elapsed(previous["ts_ms"], current["ts_ms"]) <= FLIGHT_GAP_MS

    raw_reports = _flat_map_field_values(
        F.filter("fields", lambda field: field["name"] == ALARM_FIELD), build_report
    )
    reports = deduplicate_array_by_key(
        F.filter(raw_reports, lambda r: r["state"].isNotNull()),
        lambda r: r["subsystem"],
    )
    intervals = aggregate_runs(
        _explode_reports(messages.where(F.col("message") == ALARM_MESSAGE), reports),
        ["state"],
        lambda previous, current: is_same_flight(previous, current)
        & (previous["state"] == current["state"]),
        by=["drone_id", "subsystem"],
        totals={"n_reports": row_count()},
        keep=F.col("first.state") != ALARM_CLEAR,
    )
    return intervals.select(
        "drone_id",
        "subsystem",
        F.col("first.seq").alias("first_seq"),
        "first.state",
        F.col("first.ts_ms").alias("start_ms"),
        F.col("last.ts_ms").alias("end_ms"),
        "n_reports",
        F.when(
            is_same_flight(F.col("last"), F.col("following")), F.col("following.state")
        ).alias("next_state"),
    )


def link_counter_totals(messages: DataFrame) -> DataFrame:
    """Sum in-flight increases of cumulative counters per drone, counter and UTC date, accounting for resets."""
    numbers = numeric_fields(F.col("fields"), COUNTER_UNITS, as_integer)
    counters = deduplicate_array_by_key(
        F.filter(numbers, lambda c: c["number"].between(0, COUNTER_MAX)),
        lambda c: c["name"],
    )
    readings = _explode_reports(
        messages.where(F.col("message") == COUNTER_MESSAGE), counters
    )
    curr = F.col("number")
    prev = F.col("previous.number")
    return (
        with_previous(
            readings, ["number"], by=["drone_id", "name"], reach_ms=FLIGHT_GAP_MS
        )
        .groupBy(
            "drone_id",
            F.col("name").alias("counter"),
            utc_date("ts_ms").alias("event_date"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(curr < prev).alias("n_resets"),
            F.sum(
                F.when(curr < prev, curr).when(curr >= prev, curr - prev).otherwise(0)
            ).alias("increase"),
        )
    )


def settings_history(messages: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each drone's settings, with a validity interval for each value."""

    def build_report(field: Column, item: Column) -> Column:
        return F.struct(
            field["name"].alias("field_name"),
            item["name"].alias("element"),
            as_number(item["value"]).alias("number_value"),
            as_text(item["value"]).alias("text_value"),
        )

    def is_unchanged(previous: Column, current: Column) -> Column:
        return (previous["number_value"] == current["number_value"]) | (
            previous["text_value"] == current["text_value"]
        )

    raw_reports = _flat_map_field_values(F.col("fields"), build_report)
    non_null_reports = F.filter(
        raw_reports,
        lambda r: r["number_value"].isNotNull() | r["text_value"].isNotNull(),
    )
    reports = deduplicate_array_by_key(
        non_null_reports, lambda r: F.array(r["field_name"], r["element"])
    )
    key_cols = ["drone_id", "message", "instance", "field_name", "element"]
    intervals = aggregate_runs(
        _explode_reports(messages.where("setting"), reports, "message", "instance"),
        ["number_value", "text_value"],
        is_unchanged,
        by=key_cols,
    )
    return intervals.select(
        *key_cols,
        "first.seq",
        "first.number_value",
        "first.text_value",
        F.col("first.ts_ms").alias("valid_from"),
        F.col("following.ts_ms").alias("valid_to"),
    )
