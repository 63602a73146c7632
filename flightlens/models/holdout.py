"""Time-based train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName

HOLDOUT_WINDOW_MS = 2000
HOLDOUT_EVERY = 3


def is_held_out(ts_ms: ColumnOrName) -> Column:
    """Return whether a timestamp is in the holdout set, which is every third two-second window.

    Whole windows are held out to limit leakage, since adjacent samples are near-duplicates.
    """
    return F.pmod(ts_ms, F.lit(HOLDOUT_EVERY * HOLDOUT_WINDOW_MS)) < HOLDOUT_WINDOW_MS
