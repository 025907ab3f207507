"""Test exact deduplication against a reference that groups by full text."""

import random
from collections import defaultdict

import pytest

from ordermart.llm import jobs
from ordermart.llm.exact_copies import (
    ChunkingConfig,
    chunk_documents,
    drop_exact_duplicates,
    mark_exact_duplicates,
    build_chunk_signatures,
)
from ordermart.session import session_settings
from ordermart.specs import get_spec_query
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    get_executed_plan,
    require_supplied_data_dir,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a. b. ",
        "b. a. ",
        "A. b. ",
        "a. b. a. b. ",
        "same line\n" * 900,
    ]
    texts += [generate_text(rng, rng.choice([3, 40, 600])) for _ in range(25)]
    texts += [text[:-1] for text in texts[-10:]]
    base_rows = [(doc_id, rng.choice(texts)) for doc_id in range(-5, 150)]
    return [
        *base_rows,
        *base_rows[:4],
        (7, "another text"),
        (None, "only here"),
        (None, texts[-1]),
    ]


def compute_expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max({*ids} - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(2, 3, hash_bits=1)]
)
def test_groups_by_full_text_despite_hash_collisions(spark, rows, chunking):
    groups = compute_expected_groups(rows)
    expected = [
        (doc_id, text, *groups[text or ""], doc_id == groups[text or ""][0])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        mark_exact_duplicates(create_documents_df(spark, rows), chunking), expected
    )


def test_keeps_one_row_per_text(spark, rows):
    deduplicated = drop_exact_duplicates(create_documents_df(spark, rows)).fillna(
        "", "text"
    )
    assert_rows_equal(
        deduplicated,
        [
            (keep_id, text)
            for text, (keep_id, _) in compute_expected_groups(rows).items()
        ],
    )


def test_deduplication_shuffles_rows_once(spark, rows):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_exact_duplicates(create_documents_df(spark, rows))
        )
    assert "Window" in plan and "Exchange" not in plan.split("Window")[0]


def test_distinguishes_texts_differing_in_invalid_utf8_bytes(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, X'61FE'), (2, X'61FF'), (3, X'61FF') t(doc_id, raw)"
    )
    marked = mark_exact_duplicates(docs.selectExpr("doc_id", "string(raw) AS text"))
    assert_rows_equal(marked.select("doc_id", "keep_id"), [(1, 1), (2, 3), (3, 3)])


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    text = generate_text(random.Random(2), 4000)
    texts = [text, f"A new beginning. {text}", "😀" * 100_000]
    chunks_by_id = defaultdict(list)
    for row in (
        chunk_documents(create_documents_df(spark, enumerate(texts)))
        .orderBy("position")
        .collect()
    ):
        chunks_by_id[row.document.doc_id].append(row.chunk)
    assert ["".join(chunks_by_id[doc_id]) for doc_id in range(3)] == texts
    assert len(chunks_by_id[0]) > 10 and set(chunks_by_id[0][1:]) <= set(
        chunks_by_id[1]
    )
    assert max(map(len, chunks_by_id[2])) <= 256 * ChunkingConfig().max_pieces


def test_chunk_signatures_avoid_python_udfs_and_split_each_text_once(spark, rows):
    plan = get_executed_plan(build_chunk_signatures(create_documents_df(spark, rows)))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_job_matches_spec_query(spark):
    data_dir = require_supplied_data_dir("sf0.01")
    result = jobs.exact_copy_groups(spark, data_dir)
    assert_matches_sql(result, data_dir, get_spec_query("exact_copy_groups"))
    assert not all(column(result, "kept"))
