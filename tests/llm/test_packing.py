"""Tests that pieces match the reference tokenizer and sequence packing is contiguous and near-optimal."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightlens.llm import queries, tokenizing
from flightlens.llm.corpus import PACKING_TOKENIZER
from flightlens.llm.packing import (
    assemble_sequences,
    cut_into_pieces,
    match_and_fill,
    pack,
)
from flightlens.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    random_text,
    read_table_rows,
    write_corpus,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85 　́'.,!1aBsΣİß文🙂",
    "'re",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def ids_of():
    """Return a reference encoder that gets a full text's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(spark):
    """Return an encoder that caches token IDs per word."""
    return TokenizerFile.load(PACKING_TOKENIZER).encoder(spark, by_word=True)


def assert_contiguous(placements, capacity: int) -> int:
    """Assert (sequence, offset, length) triples are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_token_ids_are_correct_after_cache_eviction(encode, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    for text in [random_text(seed % 3, 60) for seed in range(9)]:
        assert encode(pa.array([text])).to_pylist() == [ids_of(text)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_per_word_encoding_rejects_whitespace_preserving_tokenizers(spark, name):
    with pytest.raises(ValueError, match="white space"):
        TokenizerFile.load(name).encoder(spark, by_word=True)


def test_pairs_large_items_then_places_small_items_by_best_fit():
    assert match_and_fill([7, 5, 6, 5, 9, 3, 1, 4], 12) == (
        [1, 2, 2, 1, 0, 0, 2, 3],
        [0, 6, 0, 7, 0, 9, 11, 0],
    )


@given(st.lists(st.integers(1, 30)))
def test_at_most_one_bin_is_half_empty(lengths):
    bins, offsets = match_and_fill(lengths, 30)
    assert_contiguous(zip(bins, offsets, lengths, strict=True), 30)
    assert (np.bincount(np.array(bins, int), lengths) <= 15).sum() <= 1


def test_splits_and_packs_all_documents_within_one_percent_of_optimal(
    spark, sample_fleet, tmp_path, ids_of
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (2046, 2047, 2048, 4095)),
    ]
    rows = [
        *read_table_rows(sample_fleet, "documents"),
        *enumerate(edge_cases, -len(edge_cases)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    actual = queries.packed_sequences(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    n_sequences = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert n_sequences <= 1.01 * math.ceil(sum(row.length for row in actual) / 2048)


def test_multi_shard_packing_preserves_every_document(spark, encode, ids_of):
    texts = [random_text(seed, seed % 9) for seed in range(120)]
    packed = pack(
        cut_into_pieces(make_texts_df(spark, texts), encode, 64), 64, shard_pieces=20
    )
    actual = []
    for sequence in assemble_sequences(packed).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += zip(
            sequence.doc_ids, (piece.tolist() for piece in pieces), strict=True
        )
    assert_rows_equal(
        actual, [(doc_id, [*ids_of(text), 0]) for doc_id, text in enumerate(texts)]
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.sql("VALUES (9), (NULL), (8) AS pieces(length)"), 8)
