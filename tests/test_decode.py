"""Tests for decoding JSON lines. The malformed lines here are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flightlens.functions.values import FRACTION, INTEGER, as_number, kind_of
from flightlens.operators.decode import decode_lines, messages, with_typed_values
from tests.builders import acceleration, attitude, feed, field, message

VALID_LINE = acceleration(1000, -9.8)

REJECT_REASON_CASES = [
    (VALID_LINE, None),
    (f" \t{VALID_LINE}\r\n", None),
    (VALID_LINE.replace('"instance":0', '"instance":"stale","instance":0'), None),
    (message("Empty", -(2**63)), None),
    (message("Extra", 2**63 - 1, relay={"name": 1}), None),
    (None, "empty"),
    (" \t\r\n", "empty"),
    ("\u00a0", "not_object"),
    (VALID_LINE[:-1], "not_object"),
    (VALID_LINE + VALID_LINE, "not_object"),
    (VALID_LINE + "," + VALID_LINE, "not_object"),
    (VALID_LINE + "]", "not_object"),
    (VALID_LINE + ',"0"]', "not_object"),
    (f"[{VALID_LINE}]", "not_object"),
    ("\ufeff" + VALID_LINE, "not_object"),
    (VALID_LINE.replace('"', "'"), "not_object"),
    (VALID_LINE.replace("-9.8", "NaN"), "not_object"),
    (VALID_LINE.replace("-9.8", "-09.8"), "not_object"),
    (VALID_LINE.replace("0A", "0\tA"), "not_object"),
    (VALID_LINE[:-1] + ",}", "not_object"),
    ("null", "not_object"),
    ("{}", "bad_timestamp"),
    (VALID_LINE.replace("1000", "1000.0"), "bad_timestamp"),
    (VALID_LINE.replace("1000", "1e3"), "bad_timestamp"),
    (VALID_LINE.replace("1000", '"1000"'), "bad_timestamp"),
    (VALID_LINE.replace("1000", str(2**63)), "bad_timestamp"),
    (message("A", 1, instance=0.0), "bad_shape"),
    (message("A", 1, id=7), "bad_shape"),
    (message("A", 1, setting="false"), "bad_shape"),
    (message("A", 1, fields=""), "bad_shape"),
    (message("A", 1, fields=field("x", "", 1)), "bad_shape"),
    (message("A", 1, None), "bad_shape"),
    (message("A", 1, field("x", "", 1), 3), "bad_shape"),
    (message("A", 1, [field("x", "", 1)]), "bad_shape"),
    (message("A", 1, field("x", None, 1)), "bad_shape"),
    (message("A", 1, field("x", "") | {"values": {"name": "0"}}), "bad_shape"),
    (message("A", 1, field("x", "") | {"values": [{"value": 1}]}), "bad_shape"),
    (message("A", 1, field("x", "") | {"values": [{"name": "0"}, 1]}), "bad_shape"),
]


def test_assigns_first_matching_reject_reason(spark):
    decoded = (
        decode_lines(feed(spark, *(line for line, _ in REJECT_REASON_CASES)))
        .orderBy("seq")
        .collect()
    )
    assert [(row.line, row.reject_reason) for row in decoded] == REJECT_REASON_CASES
    assert all(
        (row.ts_ms is None and row.fields is None) == bool(row.reject_reason)
        for row in decoded
    )


def test_preserves_envelope_and_field_order(spark):
    reordered_field = {
        "values": [{"value": -153.25, "name": "0"}],
        "unit": "degrees",
        "type": "float32",
        "name": "Yaw",
    }
    line = message(
        "AttitudeState",
        1459438530387,
        field("q1", "", 0.25),
        reordered_field,
        id="D7E0",
        instance=2,
    )
    record = with_typed_values(decode_lines(feed(spark, line))).first()
    assert (record.ts_ms, record.message_id, record.instance, record.setting) == (
        1459438530387,
        "D7E0",
        2,
        False,
    )
    assert record.fields == [
        ("q1", "float32", "", [("0", 0.25, None, None)]),
        ("Yaw", "float32", "degrees", [("0", -153.25, None, None)]),
    ]


def test_preserves_json_value_types(spark):
    line = message(
        "A", 1, field("f", "", 4294967295, "1.5", True, None, [1], "huge")
    ).replace('"huge"', "1e999")
    values = (
        with_typed_values(decode_lines(feed(spark, line))).first().fields[0]["values"]
    )
    all_null = (None, None, None)
    assert [value[1:] for value in values] == [
        (4294967295.0, None, None),
        (None, "1.5", None),
        (None, None, True),
        *[all_null] * 3,
    ]


def test_message_filter_matches_decoded_top_level_name(spark):
    escaped_line = VALID_LINE.replace("AccelSensor", "\\u0041ccelSensor")
    relayed_line = message(
        "AccelSensor", 1, relay={"id": "1", "name": "Mast", "setting": False}
    )
    lines_df = feed(
        spark,
        VALID_LINE,
        escaped_line,
        relayed_line,
        attitude(1),
        message("A", 1, id="AccelSensor"),
    )
    assert sorted(row.seq for row in messages(lines_df, "AccelSensor").collect()) == [
        0,
        1,
        2,
    ]


def test_fail_mode_raises_on_rejected_line_despite_column_pruning(spark):
    assert decode_lines(feed(spark, VALID_LINE), on_error="fail").count() == 1
    with pytest.raises(
        SparkRuntimeException, match="row 1 of drone a rejected: not_object"
    ):
        decode_lines(feed(spark, VALID_LINE, "link lost"), on_error="fail").count()


def _reference_decode(line: str) -> tuple:
    """Return the expected reject reason and fields, using Python's built-in JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_long(value):
        return type(value) is int and -(2**63) <= value < 2**63

    def matches_schema(item, **schema):
        return type(item) is dict and all(
            type(item.get(key)) is expected_type
            for key, expected_type in schema.items()
        )

    def to_typed_value(item):
        value = item.get("value")
        number = (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
        return (
            item["name"],
            number,
            value if type(value) is str else None,
            value if type(value) is bool else None,
        )

    if not line.strip(" \t\r\n"):
        return "empty", None
    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "not_object", None
    if not matches_schema(record):
        return "not_object", None
    if not is_long(record.get("gcs_timestamp_ms")):
        return "bad_timestamp", None
    if not (
        matches_schema(record, id=str, name=str, setting=bool, fields=list)
        and is_long(record.get("instance"))
    ):
        return "bad_shape", None
    fields = record["fields"]
    if not all(
        matches_schema(f, name=str, type=str, unit=str, values=list) for f in fields
    ):
        return "bad_shape", None
    if not all(matches_schema(item, name=str) for f in fields for item in f["values"]):
        return "bad_shape", None
    return None, [
        (f["name"], f["type"], f["unit"], list(map(to_typed_value, f["values"])))
        for f in fields
    ]


_numbers = st.integers(-(2**70), 2**70) | st.floats(allow_nan=False)
_scalars = st.none() | st.booleans() | _numbers | st.text(max_size=4)
_json_values = (
    _scalars
    | st.lists(_scalars, max_size=2)
    | st.dictionaries(st.just("name"), _scalars)
)


@st.composite
def _lines(draw) -> str:
    """Generate a message line, optionally replacing one member with arbitrary JSON and/or mutating one character."""
    values = st.lists(_numbers | _json_values, max_size=2)
    fields = [field("f", "u", *draw(values)) for _ in range(draw(st.integers(0, 2)))]
    record = json.loads(message("A", 5, *fields))
    containers = [
        record,
        record["fields"],
        *record["fields"],
        *(f["values"] for f in record["fields"]),
    ]
    targets = [
        (c, key)
        for c in containers
        for key in (c if isinstance(c, dict) else range(len(c)))
    ]
    if draw(st.booleans()):
        container, key = targets[draw(st.integers(0, len(targets) - 1))]
        container[key] = draw(_json_values)
    line = json.dumps(
        record,
        separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])),
        ensure_ascii=False,
    )
    if draw(st.booleans()):
        pos = draw(st.integers(0, len(line)))
        line = (
            line[:pos]
            + draw(st.sampled_from(["", *'{}[]",:0.e-\\ \n']))
            + line[pos + draw(st.integers(0, 1)) :]
        )
    return line


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_lines(), min_size=100, max_size=100))
def test_decoding_matches_reference_json_parser(spark, lines):
    decoded = sorted(with_typed_values(decode_lines(feed(spark, *lines))).collect())
    assert [(row.line, row.reject_reason, row.fields) for row in decoded] == [
        (line, *_reference_decode(line)) for line in lines
    ]


def test_large_numbers_are_typed_by_their_json_literal(spark):
    expected_kinds = {
        f"{10**19}.0": FRACTION,
        str(10**19): INTEGER,
        str(-(10**39)): INTEGER,
        f"{10**39}.0": FRACTION,
    }
    lines = (
        message("A", 1, field("f", "", "huge")).replace('"huge"', literal)
        for literal in expected_kinds
    )
    value_col = F.col("fields")[0]["values"][0]["value"]
    result_df = (
        messages(feed(spark, *lines))
        .sort("seq")
        .select(kind_of(value_col), as_number(value_col))
    )
    assert result_df.collect() == [
        (kind, float(literal)) for literal, kind in expected_kinds.items()
    ]
