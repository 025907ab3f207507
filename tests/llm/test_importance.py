"""Test hashed n-gram models and Gumbel top-k sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from ordermart.llm import jobs
from ordermart.llm.importance import compute_log_ratios, resample
from ordermart.llm.text_features import hash_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import assert_rows_equal, collect_rows, require_supplied_data_dir


def extract_ngrams_reference(text):
    tokens = regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+", text or "")
    tokens = [token.lower() for token in tokens]
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_match_ngram_log_likelihood_ratio(spark):
    rng = random.Random(11)
    n_buckets = 1 << 22
    prior = 1e-5
    texts = [
        *EDGE_CASE_TEXTS,
        "Ba BA ba!!",
        *(generate_text(rng, 12) for _ in range(10)),
    ]
    raw_counts = Counter(
        ngram for text in texts for ngram in extract_ngrams_reference(text)
    )
    target_counts = Counter(
        ngram for text in texts[-4:] for ngram in extract_ngrams_reference(text)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        smoothed_count = target_counts[ngram] + prior * n_buckets * raw_prob
        return math.log(
            smoothed_count / (target_counts.total() + prior * n_buckets) / raw_prob
        )

    docs = create_documents_df(spark, enumerate(texts))
    log_ratios = compute_log_ratios(
        docs.where(f"doc_id >= {len(texts) - 4}"), docs, n_buckets, prior
    )
    log_weights = [
        row.log_weight
        for row in resample(docs, log_ratios, 0.5).orderBy("doc_id").collect()
    ]
    assert log_weights == pytest.approx(
        [sum(map(log_ratio, extract_ngrams_reference(text))) for text in texts]
    )


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    log_ratios = np.zeros(100)
    log_ratios[hash_ngrams(["heavy"], 100)[1]] = math.log(4)
    rows = [(doc_id, ["light", "heavy"][doc_id % 2]) for doc_id in range(20_000)]

    def draw_sample(n_partitions, seed):
        resampled = resample(
            create_documents_df(spark, rows, n_partitions), log_ratios, 0.05, seed
        )
        return collect_rows(
            resampled.where("selected").select("doc_id", "text", "draw")
        )

    sample = draw_sample(2, seed=0)
    assert sorted(row[2] for row in sample) == list(range(1, 1001))
    assert np.mean([row[1] == "heavy" for row in sample]) == pytest.approx(
        0.8, abs=0.04
    )
    assert_rows_equal(draw_sample(7, seed=0), sample)
    assert len(set(draw_sample(2, seed=1)) & set(sample)) < 100


def test_duplicate_rows_share_a_draw_and_empty_target_gives_uniform_weights(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "long text " * 50_000)]
    docs = create_documents_df(spark, rows)
    resampled = resample(docs, compute_log_ratios(docs.limit(0), docs), 0.5).collect()
    assert len(resampled) == 5 and {row.log_weight for row in resampled} == {0}
    assert {(row.draw, row.selected) for row in resampled} == {
        (n, n <= 2) for n in (1, 2, 3, 4)
    }


def test_job_filters_held_out_documents_by_quality(spark):
    labels = read_supplied_table(spark, "labels", "sf0.1").where(jobs.is_held_out())
    rows = (
        jobs.quality_selection(spark, require_supplied_data_dir("sf0.1"))
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.95
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.15
