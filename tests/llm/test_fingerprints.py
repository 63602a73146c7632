"""Tests for bottom-k sketches, using exact shingle sets as the reference."""

import math

import pytest
from pyspark.sql import functions as F

from flightlens.llm import fingerprints, queries
from flightlens.llm.fingerprints import SKETCH_SIZE, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_texts_df,
    random_text,
    random_words,
    write_corpus,
)


def get_shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def estimate_similarity(spark, pairs) -> list:
    text_pair = F.split("text", "\x01")
    sketches_df = make_texts_df(
        spark, [f"{left}\x01{right}" for left, right in pairs]
    ).select(
        "doc_id", sketch(text_pair[0]).alias("one"), sketch(text_pair[1]).alias("other")
    )
    left, right = F.col("one"), F.col("other")
    metrics = fingerprints.estimate_jaccard(
        left, right
    ), fingerprints.estimate_containment(left, right)
    return [
        row[1:]
        for row in collect_sorted_by_id(
            sketches_df.select(
                "doc_id", *metrics, fingerprints.estimate_distinct_shingles(left)
            )
        )
    ]


def compute_exact_similarity(left_text: str, right_text: str) -> tuple:
    left = get_shingles(left_text)
    right = get_shingles(right_text)
    n_shared = len(left & right)
    return (
        n_shared / len(left | right) if left | right else 1.0,
        n_shared / len(left) if left else 1.0,
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = random_text(0, 40)
    pairs = [
        (text, text.upper()),
        (text, f"{text} more words"),
        ("a b", "a  b"),
        ("a b", "a b c"),
        ("", ""),
        ("", "a"),
    ]
    pairs += [("a " * 500, "a " * 7), (text, random_text(1, 40))]
    assert estimate_similarity(spark, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    pairs = [
        (
            random_text(s, 3000),
            " ".join(random_words(s, 3000)[: 150 * s] + random_words(f"new {s}", 1000)),
        )
        for s in range(21)
    ]
    tolerance = 3.5 / math.sqrt(SKETCH_SIZE)
    for pair, (jaccard, containment, n_shingles) in zip(
        pairs, estimate_similarity(spark, pairs), strict=True
    ):
        exact_jaccard, exact_containment, exact_count = compute_exact_similarity(*pair)
        assert (jaccard, containment) == pytest.approx(
            (exact_jaccard, exact_containment), abs=tolerance / 2
        )
        assert n_shingles == pytest.approx(exact_count, rel=tolerance)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_words(0, 4000)
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 4000, 100)]
    texts = " ".join(words), " ".join(words[:2004]), " ".join(words[2000:])
    full, first, second = (sketch(F.lit(text)) for text in texts)
    sketches_df = spark.range(1).select(
        full.alias("own"), first.alias("first"), second.alias("second")
    )
    expected, merged = sketches_df.select(
        "own", fingerprints.merge(F.col("first"), F.col("second"))
    ).first()

    source = F.when(F.col("text").isNull(), "blank").alias("source")
    chunk_sketches_df = make_texts_df(spark, [*chunks, *chunks, None]).select(
        source, sketch("text").alias("sketch")
    )
    assert dict(
        fingerprints.merge_sketches_by_group(chunk_sketches_df, ["source"]).collect()
    ) == {None: expected, "blank": []}
    assert merged == expected and len(expected) == SKETCH_SIZE


def test_sketch_round_trips_through_hex(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 500)]
    fingerprints_df = queries.document_fingerprints(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    decoded = collect_sorted_by_id(
        fingerprints_df.select(
            "doc_id", fingerprints.sketch_from_hex(F.col("fingerprint"))
        )
    )
    assert decoded == collect_sorted_by_id(
        make_texts_df(spark, texts).select("doc_id", sketch("text"))
    )
    assert all(hashes == sorted(set(hashes)) for _, hashes in decoded)
