"""Tests for importance resampling against held-out labels and expected sampling probabilities."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm.corpus import resample_by_labels, table
from flightlens.llm.importance import (
    N_BUCKETS,
    ImportanceModel,
    fit_importance_model,
    hashed_features,
    importance_resample,
    kth_largest,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_texts_df,
    random_text,
)

UNIFORM_MODEL = ImportanceModel(np.zeros(N_BUCKETS))


def count_features(texts) -> np.ndarray:
    return np.bincount(
        hashed_features(pa.array([text or "" for text in texts]))[1].ravel(),
        minlength=N_BUCKETS,
    )


def test_resampling_filters_held_out_documents_by_quality(spark, sample_fleet):
    labels = table(spark, sample_fleet, "labels")
    sample = resample_by_labels(
        table(spark, sample_fleet, "documents"), labels.where("doc_id % 2 = 0")
    )
    held_out = sample.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_fits_raw_model_on_all_documents_and_target_model_on_target_ids(spark):
    texts = [*(random_text(seed, 50) for seed in range(20)), *EDGE_CASE_TEXTS]
    model = fit_importance_model(
        make_texts_df(spark, texts),
        spark.sql("VALUES (0), (1), (1), (NULL), (999) AS t(doc_id)"),
    )
    assert np.allclose(
        model.log_ratios,
        ImportanceModel.from_counts(
            count_features(texts[:2]), count_features(texts)
        ).log_ratios,
    )


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(N_BUCKETS)
    log_ratios[hashed_features(pa.array(["heavy"]))[1][0]] = math.log(3)
    sample = importance_resample(
        make_texts_df(spark, ["heavy", "light"] * 10_000),
        ImportanceModel(log_ratios),
        600,
    )
    sample_counts = dict(sample.where("keep").groupBy("text").count().collect())
    assert sum(sample_counts.values()) == 600 and sample_counts[
        "heavy"
    ] == pytest.approx(450, abs=35)


def test_sample_depends_on_seed_not_partitioning_and_duplicate_rows_tie(spark):
    docs = make_corpus_df(spark, [(doc_id, "same") for doc_id in range(40)] * 2)

    def get_sampled_ids(df, seed):
        return sorted(
            row.doc_id
            for row in importance_resample(df, UNIFORM_MODEL, 9, seed)
            .where("keep")
            .collect()
        )

    baseline_ids = get_sampled_ids(docs, 0)
    assert (
        baseline_ids == get_sampled_ids(docs.coalesce(1), 0) != get_sampled_ids(docs, 1)
    )
    assert len(baseline_ids) == 10 and baseline_ids[::2] == baseline_ids[1::2]


def test_keeps_all_documents_when_labels_are_missing(spark):
    sample = resample_by_labels(
        make_texts_df(spark, EDGE_CASE_TEXTS),
        make_corpus_df(spark, [(0, None)], "labels"),
    )
    assert [(row.log_weight, row.keep) for row in sample.collect()] == [
        (0.0, True)
    ] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("k", [1, 150, 303])
def test_kth_largest_is_exact_with_ties_and_outliers(spark, k):
    keys = [
        *np.random.default_rng(0).normal(size=300).round(2).tolist(),
        -1e9,
        1e6,
        1e-300,
    ]
    assert (
        kth_largest(spark.createDataFrame(pa.table({"key": keys})), k)
        == sorted(keys)[-k]
    )
