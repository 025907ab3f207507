"""Test the pipeline end to end on synthetic data, and each stage and operator on edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ordermart.llm.bpe import Vocabulary, encode
from ordermart.llm.decontamination import mark_contaminated
from ordermart.llm.exact_copies import mark_exact_duplicates
from ordermart.llm.importance import resample
from ordermart.llm.jobs import VOCABULARY_FILE, read_table, build_toxicity_model
from ordermart.llm.personal_data import mark_pii
from ordermart.llm.repeated_passages import remove_repeated_passages
from ordermart.llm.simhash import mark_near_duplicates
from ordermart.llm.toxicity import score_toxicity
from ordermart.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    assert_rows_equal,
    column,
    collect_rows,
    run_checks_concurrently,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    """document kept keep_id group_size fingerprint component_id score offending leaks
    contaminated label variant removed n_bytes draw selected token_ids decoded identifiers pieces
    hash first count bucket a.b""".split()
)

OPERATORS = {
    "exact copies": lambda spark, docs, _: mark_exact_duplicates(docs),
    "near copies": lambda spark, docs, _: mark_near_duplicates(docs),
    "repeated passages": lambda spark, docs, _: remove_repeated_passages(docs),
    "leaks": lambda spark, docs, data_dir: mark_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ),
    "scores": lambda spark, docs, data_dir: score_toxicity(
        docs, build_toxicity_model(spark, data_dir)
    ),
    "resampling": lambda spark, docs, _: resample(docs, np.zeros(10), 0.5),
    "tokens": lambda spark, docs, _: encode(
        docs, Vocabulary.load(spark, VOCABULARY_FILE)
    ),
    "personal data": lambda spark, docs, _: mark_pii(docs),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic input tables. IDs below 300 are originals; every tenth has a made-up insult."""
    rng = random.Random(17)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {
        doc_id: generate_text(rng, 150) + " Ba grobnik co." * (doc_id % 10 == 0)
        for doc_id in range(300)
    }
    benchmark_text = generate_text(rng, 30)
    texts |= {
        301: texts[1],
        302: texts[1],
        303: texts[2].replace(" ", "  "),
        304: texts[10],
    }
    texts |= {305: f"{generate_text(rng, 200)} {benchmark_text.upper()}", 306: None}
    tables = {
        "documents": create_documents_df(spark, texts.items()).withColumn(
            "lang", lit("xx")
        ),
        "labels": spark.range(250).selectExpr(
            "id AS doc_id", "int(id % 10 = 0) AS toxic"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, planted, dest):
    tokens = corpus_pipeline.run(spark, planted, dest)
    remaining_ids = set(column(read_table(spark, planted, "documents"), "doc_id"))
    expected_removals = [{*range(0, 300, 10), 304}, {1, 301}, {303}, {305}]
    for stage_number, (name, removed_ids) in enumerate(
        zip(STAGES, expected_removals), 1
    ):
        stage_output = spark.read.parquet(f"{dest}/{stage_number}_{name}")
        remaining_ids -= removed_ids
        assert stage_output.columns == ["doc_id", "text", "lang"]
        assert sorted(column(stage_output, "doc_id")) == sorted(remaining_ids)
    actual = tokens.selectExpr(
        "doc_id", "n_tokens > 0", "n_tokens = size(token_ids)", "round_trip"
    )
    assert_rows_equal(
        actual, [(doc_id, doc_id != 306, True, True) for doc_id in remaining_ids]
    )


@pytest.fixture(scope="module")
def awkward_runs(request, spark, planted):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "sent twice"),
        (20, "sent twice"),
    ]
    rows += [
        (21, "one id"),
        (21, "for two texts"),
        (22, generate_text(random.Random(18), 60_000)),
    ]
    docs = create_documents_df(spark, rows)
    conflicting_docs = docs.select(
        "*", *(lit(None).cast("date").alias(name) for name in CONFLICTING_COLUMNS)
    )

    def check_transform(name):
        transform = {**OPERATORS, **STAGES}[name]
        baseline = transform(spark, docs, planted)
        conflicting_result = transform(spark, conflicting_docs, planted)
        assert_rows_equal(
            conflicting_result.select(*baseline.columns), collect_rows(baseline)
        )
        if name in OPERATORS:
            assert_rows_equal(baseline.select("doc_id", "text"), rows)
            assert sorted(conflicting_result.columns) == sorted(
                {*conflicting_docs.columns, *baseline.columns}
            )
        elif transform is not corpus_pipeline.tokenize:
            assert conflicting_result.dtypes == conflicting_docs.dtypes
            assert set(rows[-6:]) <= set(collect_rows(baseline)) <= set(rows)
        empty_result = transform(spark, create_documents_df(spark, []), planted)
        assert empty_result.dtypes == baseline.dtypes and empty_result.collect() == []

    return run_checks_concurrently(request, check_transform)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(awkward_runs, name):
    awkward_runs[name].result()
