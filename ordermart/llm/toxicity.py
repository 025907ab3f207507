"""Document toxicity scoring with sentence-level attribution.

Labels are document-level, although most sentences in a toxic document are harmless. Each document
is therefore modelled as a bag of sentences whose scores are combined by noisy-or (see `noisy_or`).
Training attributes toxicity to the sentences that occur in toxic documents but not in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
)

from ordermart.llm import noisy_or
from ordermart.llm.arrays import (
    mark_run_starts,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from ordermart.llm.documents import sample_labelled_docs, valid_utf8_text, expand_struct
from ordermart.llm.noisy_or import Bags, NoisyOr
from ordermart.llm.text_features import Sentences, extract_sentence_features
from ordermart.llm.workers import ship_library, sliced_udf, slice_by_size
from ordermart.session import scratch_table

THRESHOLD = 0.7
# Critical value of the G statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_COUNT_SLICE_BYTES = 1 << 20
_BAG_SCHEMA = "n_sentences int, sentences array<int>, features array<int>"
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected words and stems, and a classifier trained on them."""

    features: np.ndarray
    classifier: NoisyOr

    def score(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = _extract_known_features(texts, self.features)
        weights = np.ones(len(sentences.texts))
        bags = Bags(
            len(texts),
            sentences.texts,
            weights,
            sentences.feature_sentences,
            sentences.features,
        )
        sentence_scores, doc_scores = self.classifier.probabilities(bags)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.texts, sentence_scores)
        is_offending = (doc_scores >= threshold)[sentences.texts] & (
            sentence_scores >= max_scores[sentences.texts] / 2
        )
        offending = struct_array(
            start=sentences.starts, end=sentences.ends, score=sentence_scores
        ).filter(is_offending)
        counts = np.bincount(sentences.texts[is_offending], minlength=len(texts))
        return struct_array(score=doc_scores, offending=list_array(counts, offending))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 4096,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents with a ``label`` of 0 or 1.

    Spark selects the ``max_features`` words and stems most associated with toxic documents. Only
    their occurrences are collected to the driver for fitting. Duplicate texts count once, as toxic
    if any copy is. With no toxic examples, the model flags nothing as toxic.
    """
    ship_library(docs.sparkSession)
    sample = sample_labelled_docs(docs, labels, max_examples)
    distinct = sample.groupBy(valid_utf8_text().alias("text")).agg(
        F.max("label").alias("label")
    )
    examples = scratch_table(distinct, "examples")
    features = _select_features(examples, max_features)
    featurize_udf = sliced_udf(
        docs.sparkSession, partial(_featurize, features=features), _BAG_SCHEMA
    )
    featurized = examples.withColumns(
        {"order": xxhash64("text"), "bag": featurize_udf("text")}
    )
    rows = featurized.select("order", "label", "bag.*").toArrow().sort_by("order")
    is_toxic = rows["label"].to_numpy() == 1
    return ToxicityModel(
        features, noisy_or.fit(_build_bags(rows), is_toxic, len(features), penalty)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on the text. Texts with no words score 0.

    At or above ``threshold``, ``offending`` lists the sentences with at least half the document's
    highest sentence score, along with their code-point ranges. Otherwise the list is empty.
    """
    return expand_struct(docs, _score_column(docs, model, threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.where(_score_column(docs, model, threshold)["score"] < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, threshold: float) -> Column:
    score = partial(model.score, threshold=threshold)
    return sliced_udf(docs.sparkSession, score, _SCORES_SCHEMA)(valid_utf8_text())


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select features at least twice as frequent in toxic documents, ranked by G statistic."""
    toxic_rate = examples.agg(avg("label")).first()[0] or 0.0
    toxic, clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, prior: float) -> Column:
        return coalesce(
            2 * observed * log(try_divide(observed, (toxic + clean) * prior)), lit(0)
        )

    top_features = (
        examples.mapInArrow(
            _count_document_frequencies, "feature long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic * (1 - toxic_rate) >= 2 * clean * toxic_rate)
        .withColumn(
            "g", g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
        )
        .where(col("g") >= _CHI_SQUARED_THRESHOLD)
        .orderBy(desc("g"), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each feature, one slice at a time."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _COUNT_SLICE_BYTES):
            sentences = extract_sentence_features(batch["text"][row_slice].to_pylist())
            labels = batch["label"][row_slice].to_numpy()
            features = pa.array(sentences.features).dictionary_encode()
            codes = features.indices.to_numpy().astype(np.int64)
            pair_keys = np.sort(
                codes * len(labels) + sentences.texts[sentences.feature_sentences]
            )
            codes, text_ids = np.divmod(
                pair_keys[mark_run_starts(pair_keys)], len(labels)
            )
            counts = np.bincount(
                2 * codes + labels[text_ids], minlength=2 * len(features.dictionary)
            )
            yield pa.record_batch(
                {
                    "feature": features.dictionary,
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }
            )


def _extract_known_features(texts: pa.Array, features: np.ndarray) -> Sentences:
    """Extract all sentences, keeping only the model's features as indices into ``features``."""
    sentences = extract_sentence_features(texts.to_pylist())
    indices = (
        pc.index_in(sentences.features, pa.array(features)).fill_null(-1).to_numpy()
    )
    is_known = indices >= 0
    return sentences._replace(
        features=indices[is_known],
        feature_sentences=sentences.feature_sentences[is_known],
    )


def _featurize(texts: pa.Array, features: np.ndarray) -> pa.Array:
    sentences = _extract_known_features(texts, features)
    order = np.argsort(sentences.feature_sentences, kind="stable")
    sentence_ids = sentences.feature_sentences[order]
    n_sentences = np.bincount(sentences.texts, minlength=len(texts))
    n_features = np.bincount(sentences.texts[sentence_ids], minlength=len(texts))
    return struct_array(
        n_sentences=n_sentences,
        sentences=list_array(
            n_features,
            sentence_ids
            - lengths_to_offsets(n_sentences)[sentences.texts[sentence_ids]],
        ),
        features=list_array(n_features, sentences.features[order]),
    )


def _build_bags(rows: pa.Table) -> Bags:
    """Build bags with one instance per sentence with features, and one per document for the rest."""
    n_sentences = rows["n_sentences"].to_numpy()
    sentence_ids = rows["sentences"].combine_chunks()
    bag_ids = pc.list_parent_indices(sentence_ids).to_numpy()
    is_instance_start = mark_run_starts(bag_ids) | mark_run_starts(
        sentence_ids.flatten().to_numpy()
    )
    n_featureless = n_sentences - np.bincount(
        bag_ids[is_instance_start], minlength=len(rows)
    )
    return Bags(
        n_bags=len(rows),
        owners=np.append(bag_ids[is_instance_start], np.arange(len(rows))),
        copies=np.append(np.ones(is_instance_start.sum()), n_featureless),
        instances=np.cumsum(is_instance_start) - 1,
        features=rows["features"].combine_chunks().flatten().to_numpy(),
    )
