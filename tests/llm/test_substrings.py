"""Tests that content-defined chunking is shift-resistant and passage deduplication keeps the first occurrence."""

from itertools import groupby

import numpy as np

from flightlens.llm.corpus import table
from flightlens.llm.substrings import (
    GEAR_TABLE,
    MIN_SPAN_BYTES,
    gear_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    make_texts_df,
    random_text,
)


def collect_chunks(docs) -> list:
    return collect_sorted_by_id(
        docs.select("doc_id", "text", gear_chunks("text").alias("chunks"))
    )


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(random_text(0, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_on_character_boundaries_regardless_of_adjacent_rows(spark):
    cjk_text = "".join(
        chr(0x4E00 + code) for code in np.random.default_rng(0).integers(900, size=800)
    )
    texts = [*EDGE_CASE_TEXTS, cjk_text, random_text(0, 300)]
    rows = collect_chunks(make_texts_df(spark, texts + texts[::-1]))
    for row, duplicate_row in zip(rows, rows[::-1], strict=True):
        data = (row.text or "").encode()
        assert "".join(
            data[chunk.start : chunk.stop].decode() for chunk in row.chunks
        ) == (row.text or "")
        assert row.chunks == duplicate_row.chunks
    assert len(rows[len(EDGE_CASE_TEXTS)].chunks) > 30


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(0, 2000)
    original, edited = collect_chunks(
        make_texts_df(spark, [text, f"x{text[:5000]} inserted words{text[5000:]}"])
    )
    assert (
        len(
            {chunk.digest for chunk in original.chunks}
            - {chunk.digest for chunk in edited.chunks}
        )
        <= 5
    )


def test_deduplicates_passages_over_fifty_words_and_keeps_common_sentences(spark):
    common_sentence = random_text("common", 14)
    texts = [
        f"{random_text(n, n % 70)} {random_text(f'passage {n % 300}', 51)} {random_text(f'end {n}', n % 9)}"
        for n in range(600)
    ]
    clean = [
        f"{random_text(f'clean {n}', 80)} {common_sentence} {random_text(f'rest {n}', 30)}"
        for n in range(200)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_texts_df(spark, texts + clean))
    )
    assert all(
        row.has_repeats and row.text == text
        for row, text in zip(rows[:300], texts, strict=False)
    )
    assert all(row.n_removed_bytes >= MIN_SPAN_BYTES for row in rows[300:600])
    assert [(row.text, row.has_repeats) for row in rows[600:]] == [
        (text, False) for text in clean
    ]


def test_deduplicates_passage_of_single_repeated_word(spark):
    texts = [
        f"{random_text(n, 9 + n)} {'échō ' * (60 + n)}{random_text(f'end {n}', 9)}"
        for n in range(4)
    ]
    rows = remove_repeated_passages(make_texts_df(spark, texts)).collect()
    assert all(row.n_removed_bytes >= MIN_SPAN_BYTES for row in rows)


def test_deduplication_matches_sequential_reference(spark, sample_fleet):
    docs = table(spark, sample_fleet, "documents")
    seen = set()
    expected = []

    def is_duplicate(chunk: bytes) -> bool:
        return chunk in seen or bool(seen.add(chunk))

    for row in collect_chunks(docs):
        data = row.text.encode()
        runs = groupby(
            (data[chunk.start : chunk.stop] for chunk in row.chunks), is_duplicate
        )
        spans = [(duplicated, b"".join(run)) for duplicated, run in runs]
        expected.append(
            b"".join(
                span
                for duplicated, span in spans
                if not duplicated or len(span) < MIN_SPAN_BYTES
            ).decode()
        )
    assert [
        row.text for row in collect_sorted_by_id(remove_repeated_passages(docs))
    ] == expected


def test_tied_ids_keep_text_and_null_ids_sort_last(spark):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    rows = [
        (None, text),
        (None, other_text),
        (5, text),
        (5, text),
        (6, text),
        (6, None),
    ]
    actual = (
        remove_repeated_passages(make_corpus_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (None, ""),
        (None, other_text),
        (5, text),
        (5, text),
        (6, ""),
        (6, None),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
