"""Select documents by importance resampling (Xie et al., "Data Selection via Importance Resampling", 2023).

Two bag-of-n-grams models over hashed features describe the target text and the raw corpus. A document's
importance weight is the ratio of its likelihoods under them. Adding Gumbel noise to the log weights and
keeping the top k samples k documents without replacement, in proportion to their weights.

Each word yields four features: a word unigram and bigram, and a word-shape unigram and bigram. A shape
encodes case, digits, punctuation and repetition, so the model can recognise low-quality text even when
its words appear in no labelled document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import wrap_rows, unwrap_rows
from flightlens.llm.words import (
    GOLDEN_GAMMA,
    hash_ngrams,
    hash_words,
    mix64,
    segment_ids,
    split_words,
)
from flightlens.llm.workers import (
    apply_text_udf,
    iter_batch_slices,
    to_utf8_buffers,
    sanitize_text,
)
from flightlens.plans.staging import materialize

BUCKET_BITS = 12
N_FAMILIES = 4
N_BUCKETS = N_FAMILIES << BUCKET_BITS

MAX_TARGET_DOCS = 200_000

# Pseudocount added to every feature in both models. It shrinks the ratios of rare features towards 1;
# their noise would otherwise penalise every good document that is not in the target set.
PRIOR_COUNT = 50.0

# Number of histogram bins per pass when searching for the k-th largest key.
SEARCH_BINS = 4096


def _byte_class(char: str) -> str:
    """Map lower-case and non-ASCII characters to "a", upper-case to "A" and digits to "0"; leave others unchanged."""
    return (
        "a"
        if char.islower() or not char.isascii()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


BYTE_CLASSES = np.array([ord(_byte_class(chr(byte))) for byte in range(256)], np.uint64)


def _hash_word_shapes(
    words: pa.Array, hashes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash the classes of each word's first byte and last two bytes, plus repeated-word and repeated-trigram flags."""
    data, offsets = to_utf8_buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(words), np.uint64)
    for positions in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 8 | BYTE_CLASSES[data[positions]]
    text_salts = segment_ids(sizes).astype(np.uint64) * GOLDEN_GAMMA
    is_repeated_word = np.diff(hashes + text_salts, prepend=np.uint64(0)) == 0
    is_repeated_trigram = (
        pd.Series(hash_ngrams(hashes, sizes, 3) + text_salts).duplicated().to_numpy()
    )
    return mix64((shapes << 1 | is_repeated_word) << 1 | is_repeated_trigram)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a matrix of the words' hash buckets, with one row per feature family."""
    words, sizes = split_words(texts)
    hashes = hash_words(words)
    shapes = _hash_word_shapes(words, hashes, sizes)
    families = np.stack(
        [hashes, hash_ngrams(hashes, sizes, 2), shapes, hash_ngrams(shapes, sizes, 2)]
    )
    family_offsets = np.arange(N_FAMILIES)[:, None] << BUCKET_BITS
    return (
        segment_ids(sizes),
        (families >> (64 - BUCKET_BITS)).view(np.int64) + family_offsets,
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of target text to raw text."""

    log_ratios: np.ndarray

    @classmethod
    def from_counts(
        cls, target_counts: np.ndarray, raw_counts: np.ndarray
    ) -> "ImportanceModel":
        """Build a model from smoothed ratios of bucket counts. Without any target text, every ratio is 1."""
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + PRIOR_COUNT) / (expected + PRIOR_COUNT)))

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Return the log importance weight of each text, or 0 for a text without words."""
        text_indices, buckets = hashed_features(texts)
        return np.bincount(
            text_indices, self.log_ratios[buckets].sum(axis=0), len(texts)
        ).astype(np.float64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts = np.zeros(N_BUCKETS, np.int64)
    target_counts = np.zeros(N_BUCKETS, np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for batch_slice in iter_batch_slices(batch["text"]):
            text_indices, buckets = hashed_features(batch["text"][batch_slice])
            raw_counts += np.bincount(buckets.ravel(), minlength=N_BUCKETS)
            target_counts += np.bincount(
                buckets[:, is_target[batch_slice][text_indices]].ravel(),
                minlength=N_BUCKETS,
            )
    seen = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {"bucket": seen, "target": target_counts[seen], "raw": raw_counts[seen]}
    )


def fit_importance_model(
    docs: DataFrame, targets: DataFrame, max_target_docs: int = MAX_TARGET_DOCS
) -> ImportanceModel:
    """Count the features of all ``docs`` (the raw model) and of those whose ``doc_id`` is in ``targets``.

    The target model is fitted on a random sample of at most ``max_target_docs`` ids. This bounds the
    broadcast size, so both models are fitted in one pass without shuffling text. Null and unknown ids
    match no document.
    """
    ids = (
        targets.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_target_docs)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    flagged = texts.join(
        F.broadcast(ids.withColumn("mark", F.lit(True))), "doc_id", "left"
    )
    partition_counts = flagged.select(
        "text", F.col("mark").isNotNull().alias("is_target")
    ).mapInArrow(_count_features, "bucket long, target long, raw long")
    target_counts = np.zeros(N_BUCKETS)
    raw_counts = np.zeros(N_BUCKETS)
    for bucket, n_target, n_raw in (
        partition_counts.groupBy("bucket").sum("target", "raw").collect()
    ):
        target_counts[bucket], raw_counts[bucket] = n_target, n_raw
    return ImportanceModel.from_counts(target_counts, raw_counts)


def kth_largest(keys: DataFrame, k: int) -> float:
    """Find the exact k-th largest value using a few histogram passes instead of a sort.

    ``keys`` must be a materialised column of finite numbers.
    """
    key = F.col(keys.columns[0])
    low, high = keys.agg(F.min(key), F.max(key)).first()
    while low < high:
        bin_index = F.floor((key - low) / (high - low) * SEARCH_BINS)
        bins = (
            keys.where(key.between(low, high))
            .groupBy(bin_index)
            .agg(F.count("*"), F.min(key), F.max(key))
        )
        for _, size, bin_min, bin_max in sorted(bins.collect(), reverse=True):
            if size >= k:
                low, high = bin_min, bin_max
                break
            k -= size
    return high


def _gumbel_noise(*columns: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def estimate_good_rows(scores: DataFrame, labels: DataFrame) -> int:
    """Estimate the number of good rows in ``scores`` from ``labels`` (``doc_id``, ``is_good``) for a subset.

    Rows are stratified by the sign and binary magnitude of their ``log_weight``, which gives under 130
    strata. Each stratum's size is weighted by its fraction of good labels, falling back to the nearest
    labelled stratum. Most strata are all good or all bad, so this has much lower variance than using the
    overall fraction. Without labels, every row counts as good.
    """
    stratum = (
        (F.signum("log_weight") * F.floor(F.log2(F.abs("log_weight") + 1)))
        .cast("int")
        .alias("stratum")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("is_good").cast("int")).alias("good")
    )
    strata = (
        scores.join(doc_labels, "doc_id", "left")
        .groupBy(stratum)
        .agg(F.count("*"), F.avg("good"))
        .collect()
    )
    good_rates = {stratum: rate for stratum, _, rate in strata if rate is not None} or {
        0: 1.0
    }
    nearest = {
        stratum: min(good_rates, key=lambda other: (abs(other - stratum), -other))
        for stratum, _, _ in strata
    }
    return round(
        math.fsum(size * good_rates[nearest[stratum]] for stratum, size, _ in strata)
    )


def importance_resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | Callable[[DataFrame], int],
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``keep``, which is true for the ``k`` rows with the top keys.

    ``k`` may be a function of all rows' ``doc_id`` and ``log_weight``. The noise is a hash of seed, id and
    text, so results are deterministic across retries and partitionings. Duplicate rows tie and are kept or
    rejected together; only then can more than ``k`` be kept. A null or blank text has a log weight of 0.
    Texts are scored twice, for the threshold and for the result, to avoid a shuffle join with their scores.
    """
    log_weight = apply_text_udf(
        lambda texts: pa.array(model.log_weights(texts)), "double", "row.text"
    )
    scored = wrap_rows(docs).select("row", log_weight.alias("log_weight"))
    key = F.col("log_weight") + _gumbel_noise(
        F.lit(seed), F.col("row.doc_id"), F.col("row.text")
    )
    scores = materialize(
        scored.select("row.doc_id", "log_weight", key.alias("key")), "scores"
    )
    sample_size = min(k(scores) if callable(k) else k, scores.count())
    threshold = (
        kth_largest(scores.select("key"), sample_size) if sample_size > 0 else math.inf
    )
    return unwrap_rows(
        scored, log_weight=F.col("log_weight"), sample_key=key, keep=key >= threshold
    )
