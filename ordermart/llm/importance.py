"""Select documents similar to a target corpus by importance resampling (Xie et al. 2023).

Two generative models are fitted over hashed unigrams and bigrams, one to the target texts and one
to the whole raw corpus. A document's weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents without replacement
in proportion to their weights, which preserves more diversity than taking the top ``k`` by weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from ordermart.llm.documents import join_document_results, document_key, valid_utf8_text
from ordermart.llm.text_features import hash_ngrams
from ordermart.llm.workers import ship_library, sliced_udf, slice_by_size
from ordermart.operators.numbering import number_rows
from ordermart.session import scratch_table

_UNIFORM_BITS = 52


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket over all texts. Each task emits one partial sum per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for batch_slice in slice_by_size(batch["text"]):
                _, buckets = hash_ngrams(
                    batch["text"][batch_slice].to_pylist(), n_buckets
                )
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ship_library(docs.sparkSession)
    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), n_buckets)


def compute_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 10_000, prior: float = 10.0
) -> np.ndarray:
    """Compute each bucket's log probability ratio of ``target`` to ``raw``.

    The target model is smoothed with an average of ``prior`` pseudocounts per bucket, following the
    raw distribution. The ratio therefore stays near one where target data is sparse, and all
    weights are equal if the target is empty.
    """
    raw_counts = count_ngrams(raw, n_buckets) + 1
    target_counts = count_ngrams(target, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed = target_counts / raw_probs + prior * n_buckets
    return np.log(smoothed / (target_counts.sum() + prior * n_buckets))


def resample(
    docs: DataFrame, ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``draw`` (the 1-based sampling rank) and a ``selected`` flag.

    Selects exactly ``fraction`` of the documents, rounded. A text with no tokens has log weight 0.
    The noise is a hash of id, text and seed, so task retries and reruns produce the same sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to select lies between 0 and 1")
    log_weight_udf = sliced_udf(
        docs.sparkSession, partial(_compute_log_weights, ratios=ratios), "double"
    )
    log_weight = log_weight_udf(valid_utf8_text()).alias("log_weight")
    weighted_docs = docs.select(document_key().alias("document"), log_weight)
    weights = scratch_table(weighted_docs.distinct(), "weights")
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "document"), 64 - _UNIFORM_BITS
    )
    gumbel_noise = -log(-log((random_bits + 0.5) / 2**_UNIFORM_BITS))
    sorted_docs = weights.orderBy((col("log_weight") + gumbel_noise).desc(), "document")
    ranked_docs, next_rank = number_rows(sorted_docs, "draw")
    is_selected = (col("draw") <= round(fraction * (next_rank - 1))).alias("selected")
    return join_document_results(
        docs, ranked_docs.select("document", "log_weight", "draw", is_selected)
    )


def _compute_log_weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    text_indices, buckets = hash_ngrams(texts.to_pylist(), len(ratios))
    return np.bincount(text_indices, ratios[buckets], len(texts))
