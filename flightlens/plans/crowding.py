"""Detect and handle skewed groups that are too large for a single task.

A drone's window or time slice normally holds a few dozen to a few thousand rows, and sorting each in
one task is by far the cheapest plan. However, a stuck clock or a burst of retransmissions can put any
fraction of the rows into one group. Operators use this module to route such groups to a slower plan
that has no size limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flightlens.plans.joins import find_skewed_keys, choose_join_strategy
from flightlens.plans.shaping import union_all
from flightlens.plans.staging import materialize


def _find_skewed_groups(
    keys: Sequence[str], dfs: Sequence[DataFrame]
) -> DataFrame | None:
    return find_skewed_keys(union_all(df.select(*keys) for df in dfs))


def is_skewed(keys: Sequence[str], *dfs: DataFrame) -> bool:
    """Return whether any key's estimated row count across the DataFrames exceeds the group limit."""
    return _find_skewed_groups(keys, dfs) is not None


def apply_skew_aware_plan(
    plan: Callable[..., DataFrame],
    keys: Sequence[str],
    *dfs: DataFrame,
    measured: Sequence[DataFrame] = ()
) -> DataFrame:
    """Apply ``plan(*dfs, crowded=...)`` to skewed and non-skewed groups separately and union the results.

    Group sizes are estimated from the ``measured`` DataFrames if given, otherwise from all of ``dfs``.
    """
    skewed_keys = _find_skewed_groups(keys, measured or dfs)
    if skewed_keys is None:
        return plan(*dfs, crowded=False)
    skewed_keys = materialize(skewed_keys.select(*keys), "crowds")
    join = choose_join_strategy(skewed_keys)
    return union_all(
        plan(*(join(df, skewed_keys, keys, how) for df in dfs), crowded=skewed)
        for how, skewed in (("left_anti", False), ("left_semi", True))
    )
