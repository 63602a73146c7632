"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last preserve the input columns, regardless of their names, and modify only ``text`` and
``n_chars``. Texts are processed without truncation, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.corpus import (
    read_documents,
    build_packing_plan,
    resample_by_labels,
    table,
)
from flightlens.llm.decontamination import (
    drop_rejoined_leaks,
    remove_benchmark_passages,
)
from flightlens.llm.line_chunks import remove_repeated_lines
from flightlens.llm.near_duplicates import drop_near_duplicates
from flightlens.llm.rows import wrap_rows, unwrap_rows
from flightlens.plans.staging import materialize

# A document with a higher fraction of contaminated words is essentially a benchmark item and is dropped.
MAX_LEAKED_SHARE = 0.5


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in ``row`` so operators cannot overwrite them."""
    return wrap_rows(docs).select(
        F.col("row").withField("text", F.lit("")).alias("row"), "row.doc_id", "row.text"
    )


def _apply_cleaned_text(cleaned: DataFrame, is_changed: Column) -> DataFrame:
    """Restore the original columns with the cleaned text, updating ``n_chars`` (if present) for changed rows."""
    updates = {"text": F.col("text")}
    row_schema = cleaned.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = F.length("text").cast(row_schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_changed, n_chars).otherwise(F.col("row.n_chars"))
    return unwrap_rows(cleaned, **updates)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled as high quality.

    Null and blank texts have a neutral weight. Duplicate rows are kept or dropped together. If there
    are no labels, all rows are kept.
    """
    resampled = resample_by_labels(
        _wrap_documents(docs), table(spark, sf_dir, "labels")
    )
    return unwrap_rows(resampled.where("keep"), text=F.col("text"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and drop documents with no lines left.

    Null ids sort last. Null, empty and single-line texts are unchanged, and duplicate rows are not
    deduplicated against each other.
    """
    cleaned = remove_repeated_lines(_wrap_documents(docs)).where(
        F.col("n_removed_lines") < F.col("n_lines")
    )
    return _apply_cleaned_text(cleaned, F.col("n_removed_lines") > 0)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Null, empty and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, dropping documents that are mostly contaminated or still leak after removal.

    Each row is evaluated on its text alone. Null and empty texts are unchanged.
    """
    benchmark = table(spark, sf_dir, "benchmark")
    cleaned = remove_benchmark_passages(_wrap_documents(docs), benchmark)
    within_threshold = cleaned.where(
        F.col("n_hit") <= MAX_LEAKED_SHARE * F.col("n_words")
    )
    return _apply_cleaned_text(
        drop_rejoined_leaks(within_threshold, benchmark), F.col("n_hit") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence of at most 2048 tokens.

    A null or empty text yields one chunk with only the end token. Duplicate rows are packed separately.
    The only input column returned is ``doc_id``, which may be null.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
