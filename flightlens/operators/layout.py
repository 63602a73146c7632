"""Regex patterns for messages in the *canonical layout*: compact JSON, ordered keys, plain ASCII text.

Ground stations write nearly every line this way, and regex matching is much cheaper than parsing
and type-checking. The patterns are only a fast path: any line they match is a well-formed message, and
all other lines fall back to the JSON parser.
"""

import re
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import let

# Java matches explicitly listed characters with a lookup table, which is much faster than ranges or a negated class.
_PLAIN_CHARS = string.ascii_letters + string.digits + re.escape(" %()*+,-./:^_")

TEXT = f'"[{_PLAIN_CHARS}]*"'
INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
NUMBER = INTEGER + r"(?:\.[0-9]{1,40}+|)(?:[eE][+-]?[0-9]{1,2}|)"
FLOAT_LITERAL = r"(?=-?[0-9]+[.eE])" + NUMBER


def one_of(literals: Iterable[str]) -> str:
    """Build a pattern matching any of the given strings in quotes, skipping those that are not plain text."""
    alternatives = [
        re.escape(literal) for literal in literals if re.fullmatch(TEXT, f'"{literal}"')
    ]
    return f'"(?:{"|".join(alternatives)})"' if alternatives else "(?!)"


def _comma_separated(item: str) -> str:
    return f"(?:{item}(?:,{item})*+|)"


def _value_pattern(value: str = f"(?:{NUMBER}|{TEXT})") -> str:
    return rf'\{{"name":{TEXT},"value":{value}\}}'


def field(name: str = TEXT, unit: str = TEXT, first_value: str | None = None) -> str:
    """Build a field pattern. If ``first_value`` is given, the first value must match it and is captured."""
    values = (
        _comma_separated(_value_pattern())
        if first_value is None
        else f"{_value_pattern(f'({first_value})')}(?:,{_value_pattern()})*+"
    )
    return rf'\{{"name":{name},"type":{TEXT},"unit":{unit},"values":\[{values}\]\}}'


def fields_subsequence_pattern(fields: Sequence[str], units: Iterable[str]) -> str:
    """Build a pattern matching ``fields`` in order, allowing extra fields whose unit is not in ``units``."""
    extra_field = field(unit=f"(?!{one_of(units)}){TEXT}")
    return (
        ",".join(f"(?:{extra_field},)*+{required}" for required in fields)
        + f"(?:,{extra_field})*+"
    )


def message(name: str = TEXT, fields: str | None = None) -> str:
    """Build a full-line pattern capturing any field groups, then timestamp, id, instance, name and setting."""
    text_group = f'"([{_PLAIN_CHARS}]*)"'
    envelope = f'"gcs_timestamp_ms":({INTEGER}),"id":{text_group},"instance":({INTEGER}),"name":(?={name}){text_group}'
    return rf'\A\{{"fields":\[{fields or _comma_separated(field())}\],{envelope},"setting":(true|false)\}}\z'


def map_capture_groups(
    pattern: str, n_groups: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the first ``n_groups`` capture groups in ``line``, or return null if there is no match."""
    replacement = '"'.join(f"${group + 1}" for group in range(n_groups))
    captures = F.split(F.regexp_replace("line", f"{pattern}|(?s:.+)", replacement), '"')
    return let(captures, lambda groups: F.when(groups[0] != "", func(groups)))
