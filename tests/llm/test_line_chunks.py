"""Tests that line chunking is shift-resistant and only byte-identical duplicate chunks are removed."""

import pytest
from pyspark.sql import functions as F

from flightlens.llm import line_chunks as module
from flightlens.llm.corpus import table
from flightlens.llm.line_chunks import (
    MAX_CHUNK_LINES,
    line_chunks,
    remove_repeated_lines,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    make_texts_df,
    random_text,
)


def lines(seed: str, count: int) -> str:
    return "\n".join(random_text(f"{seed} {line}", 6) for line in range(count))


def collect_chunks(docs) -> list:
    return collect_sorted_by_id(
        docs.select("doc_id", "text", line_chunks("text").alias("chunks"))
    )


def compute_expected_sequentially(docs) -> list[tuple]:
    seen, expected = set(), []
    for row in collect_chunks(docs):
        retained = []
        for chunk in row.chunks:
            if chunk not in seen or "\n" not in chunk or not chunk.strip():
                retained.append(chunk)
            seen.add(chunk)
        n_lines = row.text.count("\n") + 1
        expected.append(
            (
                row.doc_id,
                "\n".join(retained),
                n_lines,
                n_lines - sum(c.count("\n") + 1 for c in retained),
            )
        )
    return expected


def test_chunks_reconstruct_text_and_span_multiple_lines(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(lines("any", count) for count in range(1, 30)),
        "same\n" * 40,
    ]
    for row in collect_chunks(make_texts_df(spark, texts)):
        assert "\n".join(row.chunks) == (row.text or "")
        assert "\n" not in (row.text or "") or all(
            1 <= chunk.count("\n") <= MAX_CHUNK_LINES for chunk in row.chunks
        )


def test_removes_duplicate_block_at_any_offset(spark):
    block = lines("block", 40)
    texts = [
        f"{lines(f'head {n}', n + 1)}\n{block}\n{lines(f'tail {n}', 3)}"
        for n in range(12)
    ]
    first, *others = collect_sorted_by_id(
        remove_repeated_lines(make_texts_df(spark, texts))
    )
    assert first.text == texts[0]
    for row in others:
        removed_lines = set(texts[row.doc_id].split("\n")) - set(row.text.split("\n"))
        assert len(removed_lines) == row.n_removed_lines >= 30 and removed_lines <= set(
            block.split("\n")
        )


def test_deduplication_matches_sequential_reference(spark, sample_fleet):
    docs = table(spark, sample_fleet, "documents").select("doc_id", "text")
    assert_rows_equal(remove_repeated_lines(docs), compute_expected_sequentially(docs))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        module, "_digest", lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(2))
    )
    docs = make_texts_df(
        spark,
        [lines(f"text {n % 4}", 9) for n in range(10)]
        + ["\n\n\n\n\n"] * 2
        + ["same\n" * 40],
    )
    assert_rows_equal(remove_repeated_lines(docs), compute_expected_sequentially(docs))


def test_tied_ids_keep_text_and_null_ids_sort_last(spark):
    text = lines("one", 7)
    other_text = lines("other", 7)
    rows = [
        (None, text),
        (None, other_text),
        (5, text),
        (5, text),
        (6, text),
        (6, None),
        (7, "alone"),
        (8, "alone"),
    ]
    actual = remove_repeated_lines(make_corpus_df(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        actual, [(None, ""), rows[1], rows[2], rows[3], (6, ""), *rows[5:]]
    )


def test_rejects_single_line_chunk_size(spark):
    with pytest.raises(ValueError, match="two lines"):
        line_chunks("text", 1)
