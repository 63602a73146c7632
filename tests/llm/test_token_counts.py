"""Tests that token counts match SentencePiece and the cache avoids re-encoding duplicate texts."""

import os

import pytest
import sentencepiece

from flightlens.llm import queries
from flightlens.llm.token_counts import TokenCountCache, count_tokens
from flightlens.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_texts_df,
    random_text,
    read_table_rows,
    write_corpus,
)


def test_token_counts_match_sentencepiece(spark, sample_fleet, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "<s> special </s><unk>",
        "  two  spaces ",
        "two spaces",
        random_text(1, 5000),
    ]
    rows = [
        *read_table_rows(sample_fleet, "documents"),
        *enumerate(edge_cases, -len(edge_cases)),
    ]
    model = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.COUNTING_TOKENIZER}"
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    actual = queries.token_counts(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(actual, [(*row, row[2] > 4096) for row in expected_counts])


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer_version(
    spark, tmp_path
):
    cache = TokenCountCache(
        spark, str(tmp_path), TokenizerFile.load("piece_bpe_32k.model")
    )
    first_run = collect_sorted_by_id(
        count_tokens(make_texts_df(spark, ["old text"] * 50 + [None, ""]), cache)
    )
    assert cache.read().count() == 2 and not any(row.cache_hit for row in first_run)

    second_run = collect_sorted_by_id(
        count_tokens(make_texts_df(spark, ["old text", "new text"]), cache)
    )
    assert cache.read().count() == 3
    assert [(row.n_tokens, row.cache_hit) for row in second_run] == [
        (2, True),
        (2, False),
    ]

    other_cache = TokenCountCache(
        spark, str(tmp_path), TokenizerFile.load("byte_bpe_50k.json")
    )
    assert (
        not count_tokens(make_texts_df(spark, ["old text"]), other_cache)
        .first()
        .cache_hit
    )


def test_deduplicates_cache_entries_from_concurrent_runs(spark, tmp_path):
    cache = TokenCountCache(
        spark, str(tmp_path), TokenizerFile.load("piece_bpe_32k.model")
    )
    # Seed a deliberately wrong entry to verify that the cached count is used and the text is not re-encoded.
    cache.add(
        spark.range(2).selectExpr(
            "unhex(sha2('word', 256)) AS digest", "'one two three' AS text"
        )
    )
    assert_rows_equal(
        count_tokens(make_texts_df(spark, ["word"]), cache), [(0, 4, 3, True)]
    )


def test_rejects_non_vocabulary_file():
    with pytest.raises(ValueError, match="vocabulary"):
        TokenizerFile.load("README.md")
