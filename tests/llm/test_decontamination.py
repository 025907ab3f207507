"""Test the q-gram filter and banded alignment against a full edit distance computation."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from ordermart.llm import jobs, qgrams
from ordermart.llm.decontamination import drop_contaminated, mark_contaminated
from ordermart.llm.qgrams import MatchingConfig, PassageIndex
from ordermart.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    require_supplied_data_dir,
)

ITEMS_SCHEMA = "item_id long, text string"


def plain(text):
    return " ".join(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def find_leaks_reference(text, items, config):
    for item_id, item in enumerate(map(plain, items)):
        size = min(len(item), config.passage_chars)
        starts = {*range(0, len(item) - size, config.stride), len(item) - size}
        distances = [
            substring_edit_distance(item[start : start + size], plain(text))
            for start in starts
        ]
        if match_distances := [
            distance for distance in distances if distance <= config.edit_budget(size)
        ]:
            yield item_id, len(match_distances), len(starts), min(match_distances)


def add_typos(rng, text, n_edits):
    characters = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(characters) + 1)
        characters[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
    return "".join(characters)


@pytest.mark.parametrize("hits_at_once", [1 << 19, 50])
@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(), MatchingConfig(20, 7, 3, 4), MatchingConfig(12, 1, 0, 5)],
)
def test_index_search_matches_brute_force_alignment(
    monkeypatch, matching, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(matching.passage_chars)
    items = [
        "",
        "tiny",
        "ab" * 40,
        *(generate_text(rng, n_words) for n_words in (4, 8, 14, 25)),
    ]
    texts = ["", "?", "ab" * 200, items[-1][:40], items[-1][40:80]]
    for _ in range(40):
        item = rng.choice(items)[rng.choice([0, 0, 9]) :]
        mutated = add_typos(rng, item, rng.choice([0, 2, 5, 7, 12]))
        padding = [generate_text(rng, rng.choice([0, 6])) for _ in range(2)]
        texts.append(rng.choice([mutated, mutated.upper()]).join(padding))

    actual = PassageIndex(list(range(len(items))), items, matching).search(
        pa.array(texts)
    )
    expected = [list(find_leaks_reference(text, items, matching)) for text in texts]
    assert [
        [tuple(leak.values())[:4] for leak in leaks] for leaks in actual.to_pylist()
    ] == expected
    assert 5 < sum(map(bool, expected)) < len(texts) - 5


@pytest.mark.parametrize("block_chars", [1_000_000, 150])
def test_locates_leaks_regardless_of_block_size(spark, block_chars):
    rng = random.Random(7)
    first, second, null_id_text = (
        generate_text(rng, 20).strip(",.\n") for _ in range(3)
    )
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    long_prefix = "filler " * 60_000
    contaminated = [
        (1, f"{second} !! {first}"),
        (None, long_prefix + null_id_text),
        (2, first),
        (2, first),
    ]
    clean = [(2, generate_text(rng, 300)), *enumerate(EDGE_CASE_TEXTS, 10)]
    docs = create_documents_df(spark, contaminated + clean)
    benchmark = create_small_dataframe(spark, items, ITEMS_SCHEMA)

    marked = mark_contaminated(docs, benchmark, block_chars=block_chars).collect()
    actual = [
        (
            row.doc_id,
            row.contaminated,
            [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks],
        )
        for row in marked
    ]
    expected = [(1, [(1, first), (2, second)]), (None, [(None, null_id_text)])]
    expected += [(2, [(1, first)])] * 2 + [(doc_id, []) for doc_id, _ in clean]
    assert_rows_equal(
        actual, [(doc_id, bool(leaks), leaks) for doc_id, leaks in expected]
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark, block_chars=block_chars), clean
    )


def test_empty_benchmark_keeps_all_rows_and_single_block_avoids_shuffle(spark):
    docs = read_supplied_table(spark, "documents")
    clean_docs = drop_contaminated(
        docs, create_small_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert clean_docs.count() == docs.count() and "Exchange" not in get_executed_plan(
        clean_docs
    )


def test_rejects_edit_budget_above_qgram_lemma_bound():
    with pytest.raises(ValueError):
        MatchingConfig(passage_chars=40, max_edits=5)


def test_job_flags_documents_containing_benchmark_items(spark):
    items = [
        plain(row.text)
        for row in read_supplied_table(spark, "benchmark", "sf0.01").collect()
    ]
    doc_rows = collect_rows(
        read_supplied_table(spark, "documents", "sf0.01").select("doc_id", "text")
    )
    counts = [
        (doc_id, sum(map(plain(text).__contains__, items))) for doc_id, text in doc_rows
    ]
    assert any(count for _, count in counts)
    result = jobs.benchmark_leaks(spark, require_supplied_data_dir("sf0.01")).drop(
        "leaks"
    )
    assert_rows_equal(result, [(doc_id, count > 0, count) for doc_id, count in counts])
