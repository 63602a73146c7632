"""Tests that BagMinHash is unbiased and near-duplicate classes match a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from flightlens.llm import bag_minhash
from flightlens.llm.bag_minhash import bag_signatures
from flightlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from flightlens.llm.words import Bags, mix64
from flightlens.plans.joins import GROUP_LIMIT_SETTING
from tests.builders import configured
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_corpus_df, random_text, read_table_rows, random_words


def make_bags(weights: list[int], n_trials: int) -> Bags:
    """Build one bag per trial, each with the same weights but different elements."""
    nonzero_indices = np.flatnonzero(weights)
    elements = mix64(
        (np.arange(n_trials)[:, None] * len(weights) + nonzero_indices + 1)
        .ravel()
        .astype(np.uint64)
    )
    return Bags(
        np.full(n_trials, len(nonzero_indices)),
        elements,
        np.tile(np.array(weights)[nonzero_indices], n_trials),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3], [4]),
        ([700], [1000]),
        ([5, 0, 9, 1], [6, 2, 3, 1]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([10**9, 1], [3 * 10**8, 50]),
        ([4, 0], [0, 4]),
    ],
)
def test_signature_slots_match_independently_with_weighted_jaccard_probability(
    one, other
):
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    match_rates = (
        bag_signatures(make_bags(one, 400), 64)
        == bag_signatures(make_bags(other, 400), 64)
    ).mean(axis=1)
    variance = similarity * (1 - similarity) / 64
    assert match_rates.mean() == pytest.approx(
        similarity, abs=4 * math.sqrt(variance / 400)
    )
    assert match_rates.var() == pytest.approx(variance, rel=0.3)


def test_signatures_do_not_depend_on_slack(monkeypatch):
    bags = make_bags([1, 2, 7, 40], 30)
    baseline = bag_signatures(bags, 32)
    monkeypatch.setattr(bag_minhash, "SLACK", -3.0)
    assert (bag_signatures(bags, 32) == baseline).all()


def compute_classes_brute_force(rows: list[tuple]) -> list[tuple]:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = text.lower().split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in bags}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if right not in classes[left]:
            overlap = sum(
                min(bags[left][key], bags[right][key])
                for key in bags[left].keys() & bags[right].keys()
            )
            if 5 * overlap >= 4 * (bags[left].total() + bags[right].total() - overlap):
                merged = classes[left] | classes[right]
                classes.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(group), len(group)) for doc_id, group in classes.items()]


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of hard cases for near-duplicate detection.

    It has many edited copies on both sides of the similarity threshold, a long transitive chain of
    near duplicates, documents that share a passage, and documents made of one repeated word.
    """
    rng = random.Random(3)
    base_words = random_words("base", 120)
    chain_words = random_words("road", 400)
    texts = []
    for copy_index in range(150):
        edited = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, 4)):
            edited[position] = f"edit{copy_index}"
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{random_text('quoted', 60)} {random_text(n, 5 + n)}" for n in range(40)]
    texts += ["la " * count for count in (44, 54, 68, 200)] + [texts[0]] * 40
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_classes_match_brute_force_on_sample_corpus(spark, sample_fleet):
    rows = read_table_rows(sample_fleet, "documents")
    assert_rows_equal(
        near_duplicate_classes(make_corpus_df(spark, rows)),
        compute_classes_brute_force(rows),
    )


def test_classes_match_brute_force_with_multi_tile_groups_and_split_keys(spark):
    rows = make_adversarial_corpus()
    with configured(spark, {GROUP_LIMIT_SETTING: "30"}):
        assert_rows_equal(
            near_duplicate_classes(make_corpus_df(spark, rows), tile_bytes=20_000),
            compute_classes_brute_force(rows),
        )


def test_keeps_exactly_one_row_per_class(spark):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    rows = [
        (None, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (9, text.upper()),
        (None, other_text),
        (None, other_text),
    ]
    rows += [(4, "short"), (2, None), (1, " "), (3, "")]
    assert_rows_equal(
        drop_near_duplicates(make_corpus_df(spark, rows)),
        [(4, f"{text} more"), (None, other_text), (4, "short"), (1, " ")],
    )
