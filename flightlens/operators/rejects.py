"""Error handling for rows that fail validation."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OnError = Literal["label", "fail"]


def apply_error_policy(labelled_df: DataFrame, on_error: OnError) -> DataFrame:
    """Keep ``reject_reason`` as a label, or fail the job on the first rejected row.

    The assertion runs in a filter, so it is evaluated regardless of which columns the caller selects.
    """
    if on_error == "label":
        return labelled_df
    if on_error != "fail":
        raise ValueError(f"on_error must be 'label' or 'fail', not {on_error!r}")
    error_message = F.format_string(
        "row %s of drone %s rejected: %s", "seq", "drone_id", "reject_reason"
    )
    return labelled_df.where(
        F.assert_true(F.col("reject_reason").isNull(), error_message).isNull()
    )
