"""General helpers for writing column expressions."""

import operator
import sys
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expensive expression builder per SparkContext. Its arguments must be hashable.

    Every expression node requires a JVM call, which adds up to seconds for the decoders.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args, **kwargs) -> Column:
        return builder(*args, **kwargs)

    return wraps(builder)(
        lambda *args, **kwargs: build_cached(
            SparkContext.getOrCreate(), *args, **kwargs
        )
    )


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside array lambdas or conditional branches.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deduplicate_array_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate array elements by key, keeping the last occurrence. The result is in reverse order."""

    def keep_first_occurrences(reversed_items: Column) -> Column:
        return let(
            F.transform(reversed_items, lambda item: key(item)),
            lambda keys: F.filter(
                reversed_items,
                lambda item, i: F.array_position(keys, key(item)) == i + 1,
            ),
        )

    return let(F.reverse(items), keep_first_occurrences)
