"""Decode self-describing JSON lines into typed, nested entries. Supports batch and streaming input.

A well-formed message is one JSON object::

    {"fields": [{"name": "x", "type": "float32", "unit": "m/s^2",
                 "values": [{"name": "0", "value": 0.26}]}],
     "gcs_timestamp_ms": 1740963997289, "id": "E6F32620", "instance": 0,
     "name": "AccelSensor", "setting": false}

Key order, extra keys, escaping and whitespace do not affect the result. A ``value`` may be any JSON type
or absent, and is stored as a VARIANT so that ``1``, ``1.0`` and ``"1"`` remain distinct.
"""

import re
from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.columns import all_of, built_once, is_true, let
from flightlens.functions.values import (
    as_flag,
    as_number,
    as_text,
    has_type,
    preserve_number_kinds,
)
from flightlens.operators import layout
from flightlens.operators.rejects import OnError, apply_error_policy
from flightlens.plans.shaping import with_column_evaluated_once

EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_TIMESTAMP = "bad_timestamp"
BAD_SHAPE = "bad_shape"

# Maps each scalar message key to its required SQL type and output column name.
_ENVELOPE = {
    "gcs_timestamp_ms": ("BIGINT", "ts_ms"),
    "id": ("STRING", "message_id"),
    "instance": ("BIGINT", "instance"),
    "name": ("STRING", "message"),
    "setting": ("BOOLEAN", "setting"),
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SUFFIX_BYTES = 64


def _fields_schema(text_type: str) -> str:
    values_type = f"ARRAY<STRUCT<name {text_type}, value VARIANT>>"
    return f"fields ARRAY<STRUCT<name {text_type}, type {text_type}, unit {text_type}, values {values_type}>>"


class DecodeLevel(Enum):
    """How much of ``fields`` to decode. Validation is always complete; building the structs is the main cost."""

    NONE = ""
    VALUES = "fields ARRAY<STRUCT<name STRING, unit STRING, values ARRAY<STRUCT<value VARIANT>>>>"
    FULL = _fields_schema("STRING")


def _is_single_json_object(line: Column) -> Column:
    """Check that the line is exactly one JSON object with no trailing content.

    Spark's parser stops after the first value and would accept two concatenated lines. To detect this,
    the line is parsed as the first element of an array whose second must be a sentinel, the line's hash.
    """
    sentinel = F.xxhash64(line).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]')),
        "ARRAY<STRING>",
        _STRICT_JSON,
    )
    return line.rlike(r"\A[ \t\r\n]*+\{") & is_true(
        F.slice(parsed, 2, 2) == F.array(sentinel)
    )


def _has_valid_fields(line: Column) -> Column:
    def all_match(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return is_true(F.forall(items, predicate))

    def is_valid_field(field: Column) -> Column:
        has_metadata = all_of(
            has_type(field[key], "STRING") for key in ("name", "type", "unit")
        )
        return has_metadata & all_match(
            field["values"], lambda value: has_type(value["name"], "STRING")
        )

    return all_match(
        F.from_json(line, _fields_schema("VARIANT"), _STRICT_JSON)["fields"],
        is_valid_field,
    )


@built_once
def _reject_reason() -> Column:
    """Type-check every key in ``line`` and return the reject reason, or null if it is well-formed."""
    line = F.col("line")

    def validate_schema(envelope: Column) -> Column:
        type_checks = {
            key: has_type(envelope[key], sql_type)
            for key, (sql_type, _) in _ENVELOPE.items()
        }
        has_timestamp = type_checks.pop("gcs_timestamp_ms")
        return F.when(~has_timestamp, BAD_TIMESTAMP).when(
            ~(all_of(type_checks.values()) & _has_valid_fields(line)), BAD_SHAPE
        )

    raw_envelope = F.from_json(
        line, ", ".join(f"{key} VARIANT" for key in _ENVELOPE), _STRICT_JSON
    )
    return (
        F.when(~is_true(line.rlike(r"[^ \t\r\n]")), EMPTY)
        .when(~_is_single_json_object(line), NOT_OBJECT)
        .otherwise(let(raw_envelope, validate_schema))
    )


@built_once
def _fast_path_envelope() -> Column:
    """Extract the envelope from a canonical-layout line, or return null. A match implies a well-formed line."""

    def cast_groups(groups: Column) -> Column:
        return F.struct(
            *(
                groups[i].try_cast(sql_type).alias(key)
                for i, (key, (sql_type, _)) in enumerate(_ENVELOPE.items())
            )
        )

    return layout.map_capture_groups(layout.message(), len(_ENVELOPE), cast_groups)


def decode_lines(
    lines: DataFrame,
    *,
    detail: DecodeLevel = DecodeLevel.FULL,
    only: Sequence[str] = (),
    on_error: OnError = "label",
) -> DataFrame:
    """Add ``reject_reason`` and the decoded columns to a DataFrame with a ``line`` column.

    The decoded columns are ``ts_ms``, ``message_id``, ``instance``, ``message``, ``setting`` and ``fields``,
    all null for a rejected line. If ``only`` lists message types, every line is still validated,
    but the decoded columns may also be null for other types.
    """
    schema = [f"{key} {sql_type}" for key, (sql_type, _) in _ENVELOPE.items()]
    columns = [f"_entry.{key} AS {column}" for key, (_, column) in _ENVELOPE.items()]
    if detail is not DecodeLevel.NONE:
        schema.append(detail.value)
        columns.append("_entry.fields AS fields")

    # Nearly every line has the canonical layout. Only the rest need the expensive full validation.
    reason = F.when(F.col("_envelope").isNull(), _reject_reason())
    with_envelope = with_column_evaluated_once(
        lines, "_envelope", _fast_path_envelope()
    )
    validated = apply_error_policy(
        with_column_evaluated_once(with_envelope, "reject_reason", reason), on_error
    )

    should_parse = F.col("reject_reason").isNull()
    if only:
        should_parse &= F.col("_envelope").isNull() | F.col("_envelope.name").isin(
            *only
        )
    json_text = F.when(
        F.col("_envelope").isNull(), preserve_number_kinds(F.col("line"))
    ).otherwise(F.col("line"))
    entry = F.when(should_parse, F.from_json(json_text, ", ".join(schema)))
    if detail is DecodeLevel.NONE:
        entry = F.coalesce("_envelope", entry)
    return (
        with_column_evaluated_once(validated, "_entry", entry)
        .selectExpr("*", *columns)
        .drop("_envelope", "_entry")
    )


def may_be_message_type(names: Sequence[str]) -> Column:
    """Return a prefilter that is false only for lines that cannot be one of the given message types.

    The canonical layout puts the name near the end, so checking the suffix is enough and far cheaper than parsing.
    """
    suffix = F.substring(
        F.col("line").cast("binary"), -_SUFFIX_BYTES, _SUFFIX_BYTES
    ).cast("string")
    names_pattern = "|".join(map(re.escape, names))
    return ~suffix.rlike(
        rf',"name":"(?!(?:{names_pattern})")[^"\\]*+","setting":(?:true|false)\}}\z'
    )


def may_be_setting() -> Column:
    """Return a prefilter that is false only for lines whose ``setting`` flag cannot be true."""
    return ~F.col("line").endswith(',"setting":false}')


def messages(
    lines: DataFrame, *names: str, detail: DecodeLevel = DecodeLevel.FULL
) -> DataFrame:
    """Decode the well-formed messages of the given types, or of all types if none are given."""
    candidates = lines.where(may_be_message_type(names)) if names else lines
    predicate = (
        F.col("message").isin(*names) if names else F.col("reject_reason").isNull()
    )
    return (
        decode_lines(candidates, detail=detail).where(predicate).drop("reject_reason")
    )


def with_typed_values(entries: DataFrame) -> DataFrame:
    """Expand each VARIANT value into ``number``, ``text`` and ``flag`` for tools without VARIANT support."""

    def expand_variant(item: Column) -> Column:
        def build_struct(number: Column) -> Column:
            return F.struct(
                item["name"].alias("name"),
                number.alias("number"),
                F.when(number.isNull(), as_text(item["value"])).alias("text"),
                F.when(number.isNull(), as_flag(item["value"])).alias("flag"),
            )

        return let(as_number(item["value"]), build_struct)

    fields = F.transform(
        "fields",
        lambda field: field.withField(
            "values", F.transform(field["values"], expand_variant)
        ),
    )
    return entries.withColumn("fields", fields)
