"""Strictly typed accessors for JSON values stored as VARIANT.

Spark's variant casts are lenient: ``true`` becomes 1.0 and ``"1.5"`` becomes 1.5. These accessors
check the original JSON type and return null on a mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import is_finite, let

INTEGER = "integer"
FRACTION = "fraction"
TEXT = "text"
OTHER = "other"

# Key and schema of the object that ``preserve_number_kinds`` wraps oversized integers in.
_WIDE_INTEGER_KEY = "wide_integer_literal"
_WIDE_INTEGER_TYPE = f"OBJECT<{_WIDE_INTEGER_KEY}: DOUBLE>"


def preserve_number_kinds(line: Column) -> Column:
    """Rewrite large numbers in a JSON line so VARIANT parsing still distinguishes integers from fractions.

    ``10000000000000000000.0`` would parse as a zero-scale decimal, so an exponent is appended. An integer of
    over 38 digits would parse as a double, so it is wrapped in an object that this module's accessors unwrap.
    """
    prefix = r'("value"\s*:\s*)'
    suffix = r"(?=\s*[,}])"
    with_exponent = F.regexp_replace(
        line, rf"{prefix}(-?\d{{19,}}\.0+){suffix}", "$1$2e0"
    )
    return F.regexp_replace(
        with_exponent,
        rf"{prefix}(-?\d{{39,308}}){suffix}",
        f'$1{{"{_WIDE_INTEGER_KEY}":$2}}',
    )


def has_type(value: Column, sql_type: str) -> Column:
    """Check whether the variant has the given type (STRING, BOOLEAN or BIGINT). Never returns null."""
    return F.schema_of_variant(value).eqNullSafe(sql_type)


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(has_type(value, sql_type), value.try_cast(sql_type))


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_flag(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer literal with no fraction or exponent; ``4.0`` returns null."""
    return _cast_if_type(value, "BIGINT")


def kind_of(value: Column) -> Column:
    """Classify the JSON literal as INTEGER, FRACTION (including exponent notation), TEXT or OTHER."""

    def classify(variant_type: Column) -> Column:
        overflows_bigint = (
            variant_type.endswith(",0)") & value.try_cast("bigint").isNull()
        )
        return (
            F.when(
                variant_type.startswith("DECIMAL"),
                F.when(overflows_bigint, INTEGER).otherwise(FRACTION),
            )
            .when(variant_type.isin("BIGINT", _WIDE_INTEGER_TYPE), INTEGER)
            .when(variant_type == "STRING", TEXT)
            .when(
                (variant_type == "DOUBLE") & is_finite(value.try_cast("double")),
                FRACTION,
            )
            .otherwise(OTHER)
        )

    return let(F.schema_of_variant(value), classify)


def as_number(value: Column, *, integers: bool = True) -> Column:
    """Return a JSON number that fits a DOUBLE, otherwise null. ``integers=False`` also rejects integer literals."""
    if not integers:
        return F.when(kind_of(value) == FRACTION, value.try_cast("double"))
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    parsed = F.coalesce(
        value.try_cast("double"),
        F.try_variant_get(value, f"$.{_WIDE_INTEGER_KEY}", "double"),
    )
    return F.when(
        is_number, let(parsed, lambda number: F.when(is_finite(number), number))
    )
