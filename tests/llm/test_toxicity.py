"""Test the multiple-instance toxicity classifier on held-out documents. Insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ordermart.llm import jobs
from ordermart.llm.documents import sample_labelled_docs
from ordermart.llm.noisy_or import Bags, NoisyOr, fit
from ordermart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from ordermart.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import (
    assert_rows_equal,
    column,
    collect_rows,
    require_supplied_data_dir,
)

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_TEXTS = ["Ba grobnik co", "Di fu SNARGLE"]


def example(rng, is_toxic):
    sentence = rng.choice(TOXIC_TEXTS) if is_toxic else "Ba co di fu"
    return f"{generate_text(rng, 60)}. {sentence}! {generate_text(rng, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [(doc_id, example(rng, is_toxic)) for doc_id, is_toxic in labels]
    rows += [*rows[:5], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 1000)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (1000, 1), (1001, 0), (5000, 1)]
    return train_toxicity(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_bag_probability_is_noisy_or_of_instance_probabilities():
    bags = Bags(3, *map(np.array, ([0, 0, 2], [1.0, 2.0, 1.0], [0, 2, 2], [0, 0, 1])))
    instance_probs, bag_probs = NoisyOr(np.array([1.0, 2.0]), -1.0, 0.0).probabilities(
        bags
    )
    assert instance_probs == pytest.approx(1 / (1 + np.exp([0, 1, -2])))
    assert bag_probs == pytest.approx(
        [
            1 - (1 - instance_probs[0]) * (1 - instance_probs[1]) ** 2,
            0,
            instance_probs[2],
        ]
    )


@pytest.mark.parametrize(
    "n_doubled", [0, 15], ids=["offences come alone", "or together"]
)
def test_learns_rare_cooccurring_feature_only_when_bags_have_multiple_positives(
    n_doubled,
):
    # Each of the 300 bags has two instances. In the 30 positive bags, the first has feature 0.
    # The second has feature 1 in six of those bags, and feature 0 in `n_doubled` others.
    instances = np.append(2 * np.arange(6 + n_doubled) + 1, 2 * np.arange(30))
    features = (np.arange(len(instances)) < 6).astype(int)
    bags = Bags(300, np.arange(600) // 2, np.ones(600), instances, features)
    rare_feature_bag = Bags(1, *map(np.array, ([0, 0], [1.0, 1.0], [0], [1])))
    [score] = fit(bags, np.arange(300) < 30, 2, 0.2).probabilities(rare_feature_bag)[1]
    assert (score >= 0.7) == (n_doubled > 0)


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(9)
    rows = [(doc_id, example(rng, doc_id % 2)) for doc_id in range(60)]
    for row in score_toxicity(create_documents_df(spark, rows), model).collect():
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert (row.score >= 0.7) == row.doc_id % 2 == len(flagged_sentences)
        assert set(flagged_sentences) <= set(TOXIC_TEXTS)


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(10), 80_000)
    clean = [
        (1, long_text),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = create_documents_df(
        spark, [(2, long_text + f". {TOXIC_TEXTS[0]}" * 200), *clean]
    )
    assert_rows_equal(drop_toxic(docs, model), clean)
    assert column(score_toxicity(docs.where("doc_id IN (10, 11)"), model), "score") == [
        0,
        0,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "none toxic"])
def test_keeps_all_documents_when_trained_without_positive_labels(spark, labels):
    docs = create_documents_df(spark, [(1, "Some words."), (2, TOXIC_TEXTS[0])])
    assert (
        drop_toxic(
            docs,
            train_toxicity(docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)),
        ).count()
        == 2
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "'text' AS text", "int(id % 2) AS label"
    )
    first, second = (
        collect_rows(sample_labelled_docs(docs, docs.repartition(n), 40))
        for n in (1, 5)
    )
    assert len(first) == 40
    assert_rows_equal(first, second)


def test_job_is_accurate_on_held_out_documents(spark):
    scores = jobs.toxicity_scores(spark, require_supplied_data_dir("sf0.1"))
    rows = scores.join(
        read_supplied_table(spark, "labels", "sf0.1"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_supplied_table(spark, "documents", "sf0.1").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.toxic is not None]
    assert np.mean([row.predicted for row in eval_rows if row.toxic]) >= 0.8
    assert np.mean([row.toxic for row in eval_rows if row.predicted]) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = read_supplied_table(spark, "labels", "sf0.01")
    flipped_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_supplied_table(spark, "documents", "sf0.01").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_model, flipped_model = (
        jobs.build_toxicity_model(spark, data_dir)
        for data_dir in (require_supplied_data_dir("sf0.01"), str(tmp_path))
    )
    assert baseline_model.features.tolist() == flipped_model.features.tolist() != []
    assert (
        baseline_model.classifier.weights.tolist()
        == flipped_model.classifier.weights.tolist()
    )
