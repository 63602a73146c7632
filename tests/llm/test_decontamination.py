"""Test suffix automaton decontamination against a brute-force n-gram search."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlens.llm import decontamination, queries
from flightlens.llm.bloom import build_bloom_filter, probe_bloom_filter
from flightlens.llm.corpus import table
from flightlens.llm.decontamination import remove_benchmark_passages
from flightlens.llm.suffix_automaton import SuffixAutomaton
from flightlens.plans.staging import materialize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    make_texts_df,
    random_text,
    read_table_rows,
    random_words,
    write_corpus,
)

TOKENS = st.lists(st.integers(0, 2), max_size=15).map(bytes)


@given(st.lists(TOKENS, max_size=5), TOKENS)
def test_automaton_finds_longest_match_at_each_position(sequences, tokens):
    def find_longest_match(end: int) -> int:
        match_lengths = (
            n
            for n in range(end + 1)
            if any(tokens[end - n : end] in sequence for sequence in sequences)
        )
        return max(match_lengths, default=0)

    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.longest_matches(tokens)] == list(
        map(find_longest_match, range(1, len(tokens) + 1))
    )
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


def random_binary_text(seed: str, n_words: int) -> str:
    """Generate text from a two-word vocabulary, so n-grams overlap and repeat frequently."""
    return " ".join(
        "Heads," if word < "n" else "tails" for word in random_words(seed, n_words)
    )


def test_contamination_matches_sql_on_sample_corpus(spark, sample_fleet):
    result_df = queries.benchmark_contamination(spark, sample_fleet)
    assert not result_df.where("contaminated").isEmpty()
    assert_matches_sql(result_df, queries.BENCHMARK_CONTAMINATION_SQL, sample_fleet)


def test_contamination_matches_sql_on_overlapping_short_and_edge_case_items(
    spark, tmp_path
):
    items = [
        *(random_binary_text(f"item {n}", 6 + n) for n in range(20)),
        *EDGE_CASE_TEXTS,
        "?!",
        "ÉA",
        "one",
        "b c",
    ]
    docs = [
        *(random_binary_text(f"doc {n}", n) for n in range(80)),
        *EDGE_CASE_TEXTS,
        "éa",
        "Éa_one@[b`c{",
        "b",
        "c",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=enumerate(docs),
        benchmark=[*enumerate(items), (3, "one"), (None, "b")],
    )
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries.BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )


def test_removes_only_contaminated_spans(spark):
    item = random_words("item", 30)
    leaked_span = " ".join(item[5:20])
    near_miss = " ".join(item[:9])
    docs = make_texts_df(
        spark,
        [
            f"Größe: “ {leaked_span.upper().replace(' ', ', ')}. Ende {leaked_span}",
            f"{near_miss} end",
        ],
    )
    cleaned, unchanged = collect_sorted_by_id(
        remove_benchmark_passages(
            docs, make_corpus_df(spark, [(7, " ".join(item))], "benchmark")
        )
    )
    assert (cleaned.text, cleaned.n_hit, cleaned.longest_match, cleaned.item_ids) == (
        "Größe: “ . Ende ",
        30,
        15,
        ["7"],
    )
    assert (unchanged.text, unchanged.n_hit, unchanged.removed_spans) == (
        f"{near_miss} end",
        0,
        [],
    )


def test_flags_short_match_that_meets_item_coverage(spark):
    docs = make_texts_df(spark, ["x b c d x", "x b c x"])
    benchmark = make_texts_df(spark, ["a b c d"], "benchmark")
    assert [
        row.n_hit
        for row in collect_sorted_by_id(
            remove_benchmark_passages(docs, benchmark, item_coverage=0.75)
        )
    ] == [3, 0]
    with pytest.raises(ValueError, match="coverage"):
        remove_benchmark_passages(docs, benchmark, item_coverage=0)


def test_sharded_benchmark_matches_single_broadcast(spark):
    benchmark = make_texts_df(
        spark, [random_binary_text(f"item {n}", 8 + n) for n in range(12)], "benchmark"
    )
    docs = make_texts_df(
        spark,
        [
            *(random_binary_text(f"doc {n}", n) for n in range(60)),
            None,
            random_text(0, 20),
        ],
    )
    assert_rows_equal(
        remove_benchmark_passages(docs, benchmark, shard_bytes=400),
        remove_benchmark_passages(docs, benchmark),
    )


@pytest.mark.parametrize(
    ("item_coverage", "filter_bytes"), [(1.0, 4096), (0.6, 4096), (1.0, 8)]
)
def test_bloom_prefilter_keeps_short_and_edge_case_items_at_any_size(
    spark, item_coverage, filter_bytes
):
    items = [*(random_text(f"item {n}", n) for n in range(14)), *EDGE_CASE_TEXTS]
    padded_items = (
        f"{random_text(n, n % 3)} {item} {random_text(-n, n % 2)}".upper()
        for n, item in enumerate(items)
    )
    docs = make_texts_df(spark, [*items, *padded_items, random_text("clean", 30)])
    benchmark = make_texts_df(spark, items, "benchmark")
    sharded_df = remove_benchmark_passages(
        docs, benchmark, 10, item_coverage, shard_bytes=4000, filter_bytes=filter_bytes
    )
    assert_rows_equal(
        sharded_df, remove_benchmark_passages(docs, benchmark, 10, item_coverage)
    )


def test_sharded_benchmark_without_words_matches_nothing(spark):
    docs = make_texts_df(spark, ["a b", None])
    benchmark = make_texts_df(spark, ["?!", None, "..."], "benchmark")
    result_df = remove_benchmark_passages(docs, benchmark, shard_bytes=5)
    assert_rows_equal(
        result_df.select("text", "n_words", "n_hit"), [("a b", 2, 0), (None, 0, 0)]
    )


def test_materializes_only_contaminated_documents_between_shards(
    spark, sample_fleet, monkeypatch
):
    materialized = {}

    def materialize_spy(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs, benchmark = (
        table(spark, sample_fleet, name) for name in ("documents", "benchmark")
    )
    half_benchmark_size = (
        sum(len(text) for _, text in read_table_rows(sample_fleet, "benchmark")) // 2
    )
    unsharded_df = remove_benchmark_passages(docs, benchmark)
    assert_rows_equal(
        remove_benchmark_passages(docs, benchmark, shard_bytes=half_benchmark_size),
        unsharded_df,
    )
    assert_rows_equal(
        materialized["leaks"].select("row.doc_id"),
        unsharded_df.where("n_hit > 0").select("doc_id"),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(5000).selectExpr("xxhash64(id) AS own")
    members = hashes_df.toArrow()["own"].to_numpy().view(np.uint64)
    non_members = np.random.default_rng(0).integers(
        2**64, size=1_000_000, dtype=np.uint64
    )
    default_filter = build_bloom_filter(hashes_df)
    small_filter = build_bloom_filter(hashes_df, max_bytes=1024)
    assert (
        len(probe_bloom_filter(default_filter, members))
        == len(probe_bloom_filter(small_filter, members))
        == len(members)
    )
    assert (
        len(probe_bloom_filter(default_filter, non_members)) <= 2
        and small_filter.nbytes == 1024
    )
