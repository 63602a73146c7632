"""Predefined queries that take ``(spark, folder)`` and apply each operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import fingerprints
from flightlens.llm.corpus import (
    read_documents,
    build_packing_plan,
    resample_by_labels,
    table,
)
from flightlens.llm.decontamination import remove_benchmark_passages
from flightlens.llm.licenses import scan_licenses
from flightlens.llm.line_chunks import remove_repeated_lines
from flightlens.llm.near_duplicates import near_duplicate_classes
from flightlens.llm.substrings import remove_repeated_passages
from flightlens.llm.token_counts import TokenCountCache, count_tokens
from flightlens.llm.tokenizing import TokenizerFile
from flightlens.llm.warc import extract_page_id, read_archives, write_archives
from flightlens.plans.staging import new_staging_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document, starting from an empty cache, and flag documents that exceed the context window."""
    cache = TokenCountCache(
        spark,
        new_staging_path(spark, "token-counts"),
        TokenizerFile.load(COUNTING_TOKENIZER),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(table(spark, folder, "documents"), cache).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document and identify the most restrictive one."""
    scanned = scan_licenses(table(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "license", "category", "licenses", "unmatched_sentences"
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to those labeled high quality, and flag the sampled documents."""
    sample = resample_by_labels(
        read_documents(spark, folder), table(spark, folder, "labels")
    )
    return sample.select("doc_id", "log_weight", "sample_key", "keep")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement."""
    return build_packing_plan(read_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a similarity fingerprint and an estimated distinct shingle count for each document."""
    sketches = read_documents(spark, folder).select(
        "doc_id", fingerprints.sketch("text").alias("sketch")
    )
    return sketches.select(
        "doc_id",
        fingerprints.sketch_to_hex(F.col("sketch")).alias("fingerprint"),
        fingerprints.estimate_distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select(
        "doc_id",
        "has_repeats",
        "n_repeated_bytes",
        "n_removed_bytes",
        "removed_spans",
        "text",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matching items."""
    return remove_benchmark_passages(
        read_documents(spark, folder), table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_id, is_item, id, least(len(words), 10) AS width, unnest(words) AS word,
              generate_subscripts(words, 1) AS place
          FROM worded)
), item_windows AS (
    SELECT id AS item_id, width, ahead AS phrase FROM phrases WHERE is_item AND len(ahead) = width
), doc_windows AS (
    SELECT id, place, ahead[1:widths.width] AS phrase
    FROM phrases JOIN (SELECT DISTINCT width FROM item_windows) widths ON widths.width <= len(ahead) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes, and flag the first of each class to keep."""
    classes = near_duplicate_classes(read_documents(spark, folder))
    return classes.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back and return the validated records."""
    archive_path = new_staging_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), archive_path)
    headers = F.col("headers")
    error_msg = F.concat_ws(" ", "error", F.lit("in"), "path", F.lit("at"), "offset")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_path).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), declared_digest).alias("payload_digest"),
        F.when(F.col("error").isNull(), F.col("record_type"))
        .otherwise(F.raise_error(error_msg))
        .alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""
