"""Isolate input columns from an operator's internal ones, and build document keys that handle null or duplicate IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_RANK = 2**63 - 1

# Composite key for wrapped rows. Rows that match on both columns are duplicates of the same document.
DOCUMENT_KEY = ["rank", "text_hash"]


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each new column replaces the column of the same name, or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in new_columns.items()}
        ).values()
    )


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def content_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text, treating null as an empty string."""
    return F.unhex(F.sha2(or_empty(text), 256))


def id_rank(doc_id: Column | str) -> Column:
    """Convert an ID to a numeric sort key for ordering duplicates, with nulls last."""
    return F.coalesce(doc_id, F.lit(NULL_ID_RANK)).cast("long")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add the non-null ``DOCUMENT_KEY`` columns."""
    return wrap_rows(docs).select(
        "row",
        id_rank("row.doc_id").alias("rank"),
        F.xxhash64("row.text").alias("text_hash"),
    )
